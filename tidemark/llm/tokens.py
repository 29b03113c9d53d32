"""Token ids of texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.texts import use_cache

KNOWN_WORDS = 1_500_000
WORDS_AT_ONCE = 10_000

# Latin letters that normalization and lower-casing keep as single letters, and one mark at most.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?")


class TextEncoder:
    """Encodes texts to ids without adding special tokens.

    When the tokenizer marks word ends and drops white space, no token spans white space and the
    ids of a text are those of its words in a row. Words repeat a lot, so each is encoded once
    and remembered; other tokenizers encode whole texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))
        self.known: dict[bytes, bytes] = {}
        if self.by_word:
            suffix = self.tokenizer.model.end_of_word_suffix
            self.ends_part = np.zeros(self.vocabulary_size, dtype=bool)
            self.ends_part[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    @property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; none for NULL."""
        if not self.by_word:
            return [np.frombuffer(ids, dtype="<u4") for ids in self._ids([t or b"" for t in texts])]
        words = [t.split() if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in set().union(*words) if w not in self.known]
        plain = [w for w in new if _PLAIN_WORD.fullmatch(w.decode())]
        for start in range(0, len(plain), WORDS_AT_ONCE):
            self._learn_plain(plain[start : start + WORDS_AT_ONCE])
        rest = [w for w in new if w not in self.known]
        self.known.update(zip(rest, self._ids(rest), strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), dtype="<u4") for w in words]

    def _learn_plain(self, words: list[bytes]) -> None:
        """Encode plain words as one text and cut its ids where the words end.

        A plain word is one part for the tokenizer, or two with a mark, and the last token of a
        part shows that it ends. Nothing is learned where the number of parts is another.
        """
        ids = np.frombuffer(self._ids([b" ".join(words)])[0], dtype="<u4")
        ends = np.flatnonzero(self.ends_part[ids]) + 1
        parts = np.cumsum([1 + w.endswith((b".", b",")) for w in words])
        if len(ends) != parts[-1]:
            return
        cuts = (4 * ends[parts - 1]).tolist()
        data = ids.tobytes()
        self.known.update((w, data[a:b]) for w, a, b in zip(words, [0, *cuts], cuts, strict=False))

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]


_encoder = lru_cache(maxsize=2)(TextEncoder)


def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept between the tasks of one Python worker."""
    use_cache(_encoder.cache_clear)
    return _encoder(path)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
