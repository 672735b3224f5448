"""Conversation repair against a search through all edits, one conversation at a time."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from pricestats.llm import conversation_repair as repair

SOUND = {"0": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def plain_report(rows):
    """The report of one conversation by a best-first search over (cost, edits)."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "0", ())], set()
    while heap:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if at == len(rows) and state in "0a":
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        for to, name in (("u", "user"), ("a", "assistant")):
            if to in SOUND[state]:
                heapq.heappush(heap, (cost + 5, audit + "I", at, to, (*lines, f"{name}:")))
        if at == len(rows):
            continue
        _, role, text = rows[at]
        heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state, lines))
        if faults[at] in (None, "truncated"):
            more = 5 if faults[at] else 0
            if role[:1] in SOUND[state]:
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))
            for to, name in (("u", "user"), ("a", "assistant")):
                if to in SOUND[state]:
                    heapq.heappush(heap, (cost + more + 1, audit + "R", at + 1, to, (*lines, f"{name}:{text}")))
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("chunk", [4096, 3])
def test_reports_equal_a_plain_search(spark, chunk):
    # Turns made up for the test, with odd roles, blanks, repeats and cut texts.
    rng = random.Random(5)
    texts = ["Yes.", "No!", "cut off", " ", "", "Why?\n", *[f"Turn {i}." for i in range(20)]]
    talks = {c: [(rng.choice([None, *range(15)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(texts)) for _ in range(rng.randrange(1, 16))] for c in range(150)}
    talks[None] = [(1, "user", "No id.")]
    rows = [(c, *turn, 1) for c, turns in talks.items() for turn in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")
    audited = repair.repair(df, chunk)
    found = {r.conv_id: tuple(r)[1:] for r in repair.report(audited, bucket=4).collect()}
    assert found == {c: plain_report(turns) for c, turns in talks.items()}
    if chunk == 3:
        lines = {}
        for r in repair.repaired_turns(audited).orderBy("position", "part").collect():
            lines.setdefault(r.conv_id, []).append(r)
        for turns in lines.values():
            assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in turns))
        sums = {c: hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in turns).encode()).hexdigest() for c, turns in lines.items()}
        assert all(found[c][-1] == s for c, s in sums.items())


def test_nulls_and_an_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert repair.report(repair.repair(spark.createDataFrame([], schema))).count() == 0
    only = repair.report(repair.repair(spark.createDataFrame([(1, None, None, None)], schema))).collect()
    assert [tuple(r)[:8] for r in only] == [(1, 0, 1, 0, 0, 0, 2, "D")]


def test_a_second_run_ends_where_it_agrees_with_the_first():
    rng = random.Random(3)
    for _ in range(200):
        codes = "".join(rng.choices("suaoSUAO", k=rng.randrange(1, 30)))
        other = ",".join(map(str, (0, rng.randrange(9), rng.randrange(9), rng.randrange(9))))
        start = repair.costs_before(codes, other)
        assert repair.costs_before(codes, repair.END_COSTS, other, start) == repair.costs_before(codes, repair.END_COSTS)
