"""Repairing the turn structure of conversations with the cheapest edits.

A well-formed conversation is an optional system row and then pairs of a user and an assistant
row, or nothing at all. Rows may be kept, given another role, deleted, or inserted without text.
The cheapest edits are found by depth-first branch and bound over the rows' faults and roles.

A conversation may hold any share of all rows. Its rows are therefore classified in sorted
ranges by many tasks, which leaves one byte a row for the search (its result, the audit, is no
shorter). The texts then stream past the finished audit in order and are never held together.

NULL roles and texts count as one space, and rows without a turn come first. Rows of one turn
are ordered by role and by a fingerprint of their text.
"""

from __future__ import annotations

import hashlib
from array import array
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

TRUNCATED_COST = 3
REROLE_COST = 3
DELETE_COST = 4
INSERT_COST = 3

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLES = "sua"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# States between rows: nothing yet, after a system row, after a user row, after an assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_NEXT = (USER, USER, ASSISTANT, USER)
_UNREACHED = 1 << 60


def _choices(code: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a row in a state: (edit, cost, state after it).

    A row's code is its fault plus four times the place of its role in " sua".
    """
    role, fault = code // 4, code % 4
    choices = [("D", DELETE_COST, state)]
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if role and (state, ROLES[role - 1]) in _KEPT:
            choices.append(("K", extra, _KEPT[state, ROLES[role - 1]]))
        choices.append(("R", REROLE_COST + extra, _NEXT[state]))
    return choices


# All edits at a row as (edit, cost, rows used, state after it), the last in ASCII order first.
_EDITS = [[sorted([*((e, c, 1, s) for e, c, s in _choices(code, state)), ("I", INSERT_COST, 0, _NEXT[state])], reverse=True) for state in range(4)] for code in range(16)]
_EDITS_AT_END = [[("I", INSERT_COST, 0, _NEXT[state])] for state in range(4)]


def suffix_bounds(codes: bytes) -> array:
    """Lower bounds of the cost of all rows from each one on, by state; four values a row.

    They are the least costs if a conversation could also end with a system or a user row.
    """
    bounds = array("q", bytes(32 * (len(codes) + 1)))
    after = [0, 0, 0, 0]
    for i in range(len(codes) - 1, -1, -1):
        edits = _EDITS[codes[i]]
        user, assistant = (min([cost + after[then] for _, cost, used, then in edits[s] if used]) for s in (USER, ASSISTANT))
        user, assistant = min(user, assistant + INSERT_COST), min(assistant, user + INSERT_COST)
        start, system = (min([cost + (after[then] if used else user) for _, cost, used, then in edits[s]]) for s in (START, SYSTEM))
        after = [start, system, user, assistant]
        bounds[4 * i : 4 * i + 4] = array("q", after)
    return bounds


def _first_repair(codes: bytes, bounds: array) -> tuple[int, bytes]:
    """A good repair to start from: always the edit with the least bound."""
    row, state, cost, audit = 0, START, 0, bytearray()
    while row < len(codes) or state not in (START, ASSISTANT):
        edits = _EDITS[codes[row]][state] if row < len(codes) else _EDITS_AT_END[state]
        _, edit, price, used, then = min((c + bounds[4 * (row + n) + s], e, c, n, s) for e, c, n, s in edits)
        audit += edit.encode()
        row, state, cost = row + used, then, cost + price
    return cost, bytes(audit)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The cost and the audit of the cheapest repair of rows with these codes.

    The audit has one initial per edit, in order: Delete, Insert, Keep, Rerole. Among equally
    cheap repairs it is the least in ASCII order. The search walks prefixes of repairs in that
    order, with an explicit stack. It leaves a prefix when its cost and the bound of what follows
    exceed the best repair so far, or when an earlier prefix came to the same row and state at no
    higher cost. The bounds are at most two insertions too low, so the costs at which a row and
    state are visited are few, and the work grows in proportion to the rows.
    """
    bounds = suffix_bounds(codes)
    best = _first_repair(codes, bounds)
    reached = array("q", [_UNREACHED]) * len(bounds)
    audit = bytearray()
    stack = [(0, 0, START, "")]  # cost, row, state, and all edits but the last are in the audit
    depths = [0]
    while stack:
        cost, row, state, edit = stack.pop()
        depth = depths.pop()
        node = 4 * row + state
        if cost + bounds[node] > best[0] or cost >= reached[node]:
            continue
        reached[node] = cost
        if edit:
            audit[depth - 1 :] = edit.encode()
        if row == len(codes):
            if state in (START, ASSISTANT):
                best = min(best, (cost, bytes(audit[:depth])))
                continue
            edits = _EDITS_AT_END[state]
        else:
            edits = _EDITS[codes[row]][state]
        for letter, price, used, then in edits:
            if cost + price + bounds[4 * (row + used) + then] <= best[0]:
                stack.append((cost + price, row + used, then, letter))
                depths.append(depth + 1)
    return best[0], best[1].decode()


def _ordered(rows: DataFrame) -> DataFrame:
    """The rows without NULLs in role and text, with a ``mark`` that orders texts."""
    text = F.coalesce("text", F.lit(" "))
    return rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("mark"))


def _same(left: DataFrame, right: DataFrame, *columns: str) -> Column:
    condition = F.lit(True)
    for column in columns:
        condition &= left[column].eqNullSafe(right[column])
    return condition


def _row_codes(rows: DataFrame) -> DataFrame:
    """Different rows with their number of copies ``n``, and the codes of the first and the others."""
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    runs = _ordered(rows).select("conv_id", "turn", "role", "mark", fault.alias("fault")).groupBy("conv_id", "turn", "role", "mark", "fault").agg(F.count("*").alias("n"))
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    first = runs.groupBy("conv_id", "role", "mark").agg(F.min(place).alias("first"))
    joined = runs.join(first, _same(runs, first, "conv_id", "role", "mark")).select(runs["*"], "first")
    role = 4 * F.when(F.col("role") != "", F.instr(F.lit(ROLES), F.substring("role", 1, 1))).otherwise(0)
    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    own = F.when(place.eqNullSafe(F.col("first")), F.col("fault")).otherwise(again)
    return joined.select("conv_id", "turn", "role", "mark", "n", (role + own).cast("int").alias("code"), (role + again).cast("int").alias("again"))


def _range_codes(batches):
    """Each conversation's codes within one sorted range, with the turns they cover."""
    part = TaskContext.get().partitionId()
    names = ["conv_id", "part", "codes", "first", "last", "turns"]
    open_id, codes, first, last, turns = None, bytearray(), None, None, 0
    for batch in batches:
        done = []
        for conv_id, rows in groupby(zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "n", "code", "again")), strict=True), lambda r: r[0]):
            if codes and conv_id != open_id:
                done.append((open_id, part, bytes(codes), first, last, turns))
                codes, first, last, turns = bytearray(), None, None, 0
            open_id = conv_id
            for _, turn, n, code, again in rows:
                codes.append(code)
                codes += bytes([again]) * (n - 1)
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
        yield _batch(done, names, batch.schema)
    if codes:
        yield _batch([(open_id, part, bytes(codes), first, last, turns)], names, batch.schema)


def _batch(rows: list[tuple], names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as an Arrow batch; columns take their types from the schema where it has them."""
    types = {"conv_id": schema.field("conv_id").type, "part": pa.int32(), "codes": pa.binary(), "position": pa.int64(), "role": pa.string(), "text": pa.string(), "audit": pa.string(), "sha256": pa.string()}
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.record_batch([pa.array(list(c), types.get(n, pa.int64())) for c, n in zip(columns, names, strict=True)], names=names)


_FACTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _repair(ranges: list[dict]) -> tuple:
    """The facts and the audit of a conversation from its ranges, in order."""
    codes = b"".join(r["codes"] for r in ranges)
    covered = [r for r in ranges if r["turns"]]
    turns = sum(r["turns"] for r in covered) - sum(a["last"] == b["first"] for a, b in zip(covered, covered[1:], strict=False))
    gaps = covered[-1]["last"] - covered[0]["first"] + 1 - turns if covered else 0
    role, fault = np.divmod(np.frombuffer(codes, dtype=np.uint8), 4)
    pairs = 4 * role[:-1] + role[1:]
    legal = np.isin(pairs, [4 * ROLES.index(a) + ROLES.index(b) + 5 for a, b in ("su", "ua", "au")])
    counts = np.bincount(fault, minlength=4)
    cost, audit = cheapest_edits(codes)
    return gaps, *(int(counts[f]) for f in (BLANK, DUPLICATE, TRUNCATED)), int((~legal).sum()), cost, audit


def conversation_repairs(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and the ``cost`` and ``audit`` of its cheapest repair.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``gaps`` counts turn numbers missing
    between the first and the last. Each row has one fault at most: it is ``blank``, a
    ``duplicate`` of an earlier row, or ``truncated``, without a final mark. ``illegal`` counts
    neighbours whose roles cannot follow each other. ``conversations`` may name further ids;
    without rows they have nothing wrong and an empty audit.
    """
    order = ("conv_id", F.asc_nulls_first("turn"), "role", "mark")
    kind = rows.schema["conv_id"].dataType.simpleString()
    ranges = _row_codes(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = ranges.mapInArrow(_range_codes, f"conv_id {kind}, part int, codes binary, first bigint, last bigint, turns bigint")
    ranges = ranges.select("conv_id", F.struct("part", "codes", "first", "last", "turns").alias("range"))
    if conversations is not None:
        ranges = ranges.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)

    def repair(batches):
        for batch in batches:
            found = [(conv_id, *_repair(of)) for conv_id, of in zip(batch.column("conv_id").to_pylist(), batch.column("ranges").to_pylist(), strict=True)]
            yield _batch(found, ["conv_id", *_FACTS, "audit"], batch.schema)

    together = ranges.groupBy("conv_id").agg(F.array_sort(F.collect_list("range")).alias("ranges"))
    return together.mapInArrow(repair, f"conv_id {kind}, {', '.join(f'{name} bigint' for name in _FACTS)}, audit string")


class _Editor:
    """Applies an audit to the rows of a conversation as they come."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state, self.written = audit, 0, START, 0

    def insertions(self):
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._written(_NEXT[self.state], "")

    def edited(self, role: str, text: str):
        yield from self.insertions()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            yield self._written(_KEPT[self.state, role[0]], text, role)
        elif edit == "R":
            yield self._written(_NEXT[self.state], text)

    def _written(self, state: int, text: str, role: str | None = None) -> tuple[int, str, str]:
        self.state = state
        self.written += 1
        return self.written - 1, role or ("assistant" if state == ASSISTANT else "user"), text


def repaired_conversations(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The rows of the repaired conversations: ``conv_id``, ``position`` from 0, ``role``, ``text``.

    ``repairs`` comes from :func:`conversation_repairs` on the same rows. The rows of one
    conversation follow each other in order, within one partition.
    """
    texts = _ordered(rows)
    both = repairs.select("conv_id", "audit").unionByName(texts, allowMissingColumns=True)
    order = ("conv_id", F.desc_nulls_last("audit"), F.asc_nulls_first("turn"), "role", "mark")
    both = both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")

    def edit(batches):
        names, open_id, editor = ["conv_id", "position", "role", "text"], None, None
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part, done = batch.slice(start, 1000), []
                for conv_id, audit, role, text in zip(*(part.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
                    if audit is not None:
                        if editor:
                            done += [(open_id, *row) for row in editor.insertions()]
                        open_id, editor = conv_id, _Editor(audit)
                    else:
                        done += [(conv_id, *row) for row in editor.edited(role, text)]
                yield _batch(done, names, batch.schema)
        if editor:
            yield _batch([(open_id, *row) for row in editor.insertions()], names, batch.schema)

    kind = rows.schema["conv_id"].dataType.simpleString()
    return both.mapInArrow(edit, f"conv_id {kind}, position bigint, role string, text string")


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation, its rows as ``role:text`` joined by line ends."""

    def digest(batches):
        open_id, sha = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text")), strict=True):
                if position == 0:
                    if sha:
                        done.append((open_id, sha.hexdigest()))
                    open_id, sha = conv_id, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            yield _batch(done, ["conv_id", "sha256"], batch.schema)
        if sha:
            yield _batch([(open_id, sha.hexdigest())], ["conv_id", "sha256"], batch.schema)

    return repaired.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """:func:`conversation_repairs` with ``repaired_sha256``, the hash of each repaired conversation."""
    repairs = materialize(conversation_repairs(rows, conversations), "conversation-repairs")
    hashes = conversation_hashes(repaired_conversations(rows, repairs))
    joined = repairs.join(hashes, _same(repairs, hashes, "conv_id"), "left")
    return joined.select(repairs["*"], F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
