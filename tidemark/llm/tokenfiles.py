"""Token files: a tokenized corpus in document order, cut into equal-length sequences.

A file is in the Arrow IPC file format. Each record batch holds ``input_ids`` and ``mask`` as
fixed-size lists, so sequence i of a batch lies at a known place and is read from the mapped
file without copying. Documents follow each other without gaps; ``mask`` is false only for the
padding after a file's last document. A second Arrow file beside it lists where each document
starts and how long it is.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.files import mapped_file, new_file
from tidemark.llm.texts import text_parts
from tidemark.llm.tokens import text_encoder, tokenizer_file
from tidemark.session import materialize, work_dir

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
END_ID = 2
MANIFEST = "part int, path string, documents bigint, tokens bigint"


class TokenFileWriter:
    """Writes one token file and its document index."""

    def __init__(self, path: str, id_type: pa.DataType, wide: bool, length: int = SEQUENCE_LENGTH):
        self.length, self.dtype = length, np.dtype("<u4" if wide else "<u2")
        self.schema = pa.schema({"input_ids": pa.list_(pa.from_numpy_dtype(self.dtype), length), "mask": pa.list_(pa.bool_(), length)})
        self.index_schema = pa.schema({"doc_id": id_type, "start": pa.int64(), "n_tokens": pa.int64()})
        self.files = new_file(path), new_file(path + ".index")
        self.sequences, self.index = (pa.ipc.new_file(f, s) for f, s in zip(self.files, (self.schema, self.index_schema), strict=True))
        self.waiting: list[np.ndarray] = []
        self.held = self.tokens = self.documents = 0

    def add(self, doc_ids: pa.Array, documents: list[np.ndarray]) -> None:
        lengths = np.array([len(d) for d in documents], dtype=np.int64)
        starts = self.tokens + np.cumsum(lengths) - lengths
        self.index.write_batch(pa.record_batch([doc_ids, pa.array(starts), pa.array(lengths)], schema=self.index_schema))
        self.waiting += [d.astype(self.dtype) for d in documents]
        self.held += int(lengths.sum())
        self.tokens += int(lengths.sum())
        self.documents += len(documents)
        if self.held >= self.length * BATCH_SEQUENCES:
            self._write(self.held - self.held % self.length)

    def _write(self, count: int) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(max(0, count - self.held), self.dtype)])
        for start in range(0, count, self.length * BATCH_SEQUENCES):
            part = ids[start : min(count, start + self.length * BATCH_SEQUENCES)]
            mask = np.arange(start, start + len(part)) < self.held
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in (part, mask)]
            self.sequences.write_batch(pa.record_batch(lists, schema=self.schema))
        self.waiting, self.held = [ids[count:]], max(0, self.held - count)

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length) * self.length)
        for part in (self.sequences, self.index, *self.files):
            part.close()


class TokenFile:
    """Random access to a written token file through a memory map."""

    def __init__(self, path: str):
        self.sequences, self.index = (pa.ipc.open_file(mapped_file(p)) for p in (path, path + ".index"))
        self.length = self.sequences.schema.field("input_ids").type.list_size
        sizes = [self.sequences.get_batch(i).num_rows for i in range(self.sequences.num_record_batches)]
        self.first = np.cumsum([0, *sizes])

    def ids_of_batch(self, batch: int) -> np.ndarray:
        return self.sequences.get_batch(batch).column("input_ids").flatten().to_numpy()

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids (a view of the mapped file) and mask of the i-th sequence."""
        batch = int(np.searchsorted(self.first, i, side="right")) - 1
        row = i - int(self.first[batch])
        return self.ids_of_batch(batch)[row * self.length : (row + 1) * self.length], self.sequences.get_batch(batch).column("mask")[row].values

    def documents(self):
        """Per index batch: ids of the documents, their starts, and their token ids in pieces."""
        ends = self.first[1:] * self.length
        for i in range(self.index.num_record_batches):
            rows = self.index.get_batch(i)
            starts, lengths = rows.column("start").to_numpy(), rows.column("n_tokens").to_numpy()
            batches = np.searchsorted(ends, starts, side="right")
            pieces, at, ids = [], -1, None
            for start, length, batch in zip(starts.tolist(), lengths.tolist(), batches.tolist(), strict=True):
                document = []
                while length:
                    if batch != at:
                        at, ids = batch, self.ids_of_batch(batch)
                    offset = start - int(self.first[batch]) * self.length
                    document.append(ids[offset : offset + length])
                    start, length, batch = start + len(document[-1]), length - len(document[-1]), batch + 1
                pieces.append(document)
            yield rows.column("doc_id"), starts, lengths, pieces


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize ``docs`` in ascending id order into token files; returns the manifest.

    The corpus is the files in the order of ``part``. Each document is the ids of its whole text
    (none for NULL) and ``end_id``. NULL ids sort first, and rows with equal ids by text. A file
    takes its final name from the task attempt that wrote it and the manifest lists only files of
    successful tasks, so lost executors and repeated attempts leave nothing wrong behind.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(partitions, "id").sortWithinPartitions("id", "text").withColumn("part", F.spark_partition_id())

    def write(batches):
        encoder, writer, path, part = text_encoder(tokenizer), None, f"{folder}/{uuid.uuid4().hex}.arrow", 0
        for rows, texts in text_parts(batches, "text"):
            if writer is None:
                part = rows.column("part")[0].as_py()
                writer = TokenFileWriter(path, rows.column("id").type, encoder.vocabulary_size > 1 << 16)
            writer.add(rows.column("id"), [np.append(ids, np.uint32(end_id)) for ids in encoder.encode(texts)])
        if writer:
            writer.close()
            yield pa.record_batch([pa.array([part], pa.int32()), [path], [writer.documents], [writer.tokens]], names=["part", "path", "documents", "tokens"])

    return materialize(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_documents(manifest: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Per document of the token files: id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""
    placed = manifest.withColumn("base", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))
    partitions = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(batches):
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist(), strict=True):
                for ids, starts, lengths, pieces in TokenFile(path).documents():
                    sums = [_crc32(p) for p in pieces]
                    yield pa.record_batch([ids, pa.array(starts + base), pa.array(lengths), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.select("path", "base").repartition(partitions).mapInArrow(read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def _crc32(pieces: list[np.ndarray]) -> int:
    value = 0
    for piece in pieces:
        value = zlib.crc32(piece.astype("<u4"), value)
    return value


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents into token files and check them in by reading every document back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    manifest = write_token_files(docs, work_dir(spark, "token-files"), tokenizer_file("word_bpe_49k.json"))
    return read_token_documents(manifest, docs.schema["doc_id"].dataType.simpleString())
