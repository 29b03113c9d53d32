"""Conversation repair against a search through all edits. All chat turns here are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.conversations import cheapest_edits, repair_report, repaired_conversations

FULL = {"u": "user", "a": "assistant"}


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Cost, audit and lines of the best repair of (role, text, fault) rows, cheapest paths first."""
    paths, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(paths)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(lines)
        node = at, roles[-1:]
        if node in done:
            continue
        done.add(node)
        new = "a" if roles[-1:] == "u" else "u"
        heapq.heappush(paths, (cost + 3, audit + "I", at, roles + new, (*lines, FULL[new] + ":")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(paths, (cost + 4, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                heapq.heappush(paths, (cost + 3 + extra, audit + "R", at + 1, roles + new, (*lines, f"{FULL[new]}:{text}")))
                if role[:1] and re.fullmatch("s?(ua)*u?", roles + role[:1]):
                    heapq.heappush(paths, (cost + extra, audit + "K", at + 1, roles + role[:1], (*lines, f"{role}:{text}")))


def expected(rows: list[tuple]) -> tuple:
    """The report of one conversation from its (turn, role, text) rows."""
    spaced = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    ordered = sorted(spaced, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in ordered:
        last = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit, lines = cheapest([(role, text, fault) for (_, role, text), fault in zip(ordered, faults, strict=True)])
    turns = {r[0] for r in rows if r[0] is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(ordered, ordered[1:], strict=False))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", "", "u"]), st.sampled_from(["", "blank", "duplicate", "truncated"])), max_size=9))
def test_search_finds_the_cheapest_edits(rows):
    codes = bytes(4 * (" sua".find(role[:1] or " ") if role[:1] in ("s", "u", "a") else 0) + ("", "blank", "duplicate", "truncated").index(fault) for role, fault in rows)
    assert cheapest_edits(codes) == cheapest([(role, "x", fault) for role, fault in rows])[:2]


def test_report_equals_a_search_through_all_edits(spark):
    draw = random.Random(4)
    texts = ["Fine.", "Yes!", "No?\n", "cut off", "", " \t", None, "Ünd …", "end. ", "A long answer. " * 20_000]
    rows = [(c, draw.choice([None, 0, 1, 2, 3, 4, 9]), draw.choice(["user", "assistant", "system", "tool", "", None]), draw.choice(texts)) for c in [None, *range(60)] for _ in range(draw.randint(1, 9))]
    rows += [(100, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3000) if t % 50]
    made = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id bigint, turn bigint, role string, text string, audit string").repartition(5)
    ids = spark.createDataFrame([(5,), (777,), (777,)], "conv_id bigint")
    got = {r[0]: tuple(r)[1:] for r in repair_report(made, ids).collect()}
    assert got == {c: expected([r[1:] for r in rows if r[0] == c]) for c in {*(r[0] for r in rows), 777}}
    assert got[777] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_repaired_rows(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes.")], "conv_id bigint, turn bigint, role string, text string")
    repairs = spark.createDataFrame([(1, "KIKK")], "conv_id bigint, audit string")
    assert [tuple(r)[1:] for r in repaired_conversations(rows, repairs).collect()] == [(0, "user", "Hi."), (1, "assistant", ""), (2, "user", "Hello?"), (3, "assistant", "Yes.")]


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).collect() == []
