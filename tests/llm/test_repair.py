"""All turns here are made up for the tests."""

from __future__ import annotations

import heapq
import itertools
import random

from pyspark.sql import functions as F

from roadtally.llm.repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, signature string"
BLANKS = " \t\n\x0b\f\r"


def cheapest(turns):
    """Least cost, then least audit, by search over all edits."""
    seen, faults = set(), []
    for role, text in turns:
        body = text.rstrip(BLANKS)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    # Legal roles after each initial; an empty initial is the start.
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, last, out = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, list(out), faults
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in ("user", "assistant"):
            if role[0] in follows[last]:
                heapq.heappush(queue, (cost + 3, audit + "I", at, role[0], (*out, (role, ""))))
        if at == len(turns):
            continue
        heapq.heappush(queue, (cost + 4, audit + "D", at + 1, last, out))
        if faults[at] in ("blank", "duplicate"):
            continue
        extra, (own, text) = 3 * (faults[at] == "truncated"), turns[at]
        if own[:1] and own[0] in follows[last]:
            heapq.heappush(queue, (cost + extra, audit + "K", at + 1, own[0], (*out, (own, text))))
        for role in ("user", "assistant"):
            if role[0] in follows[last]:
                heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, role[0], (*out, (role, text))))


def test_repairs_match_a_search_over_all_edits(spark):
    draw = random.Random(5)
    roles, texts = ["system", "user", "assistant", "", "tool", "User"], ["Yes.", "No!", "so", " \n", "", "One. two", "Why? \t"]
    given = {i: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 9))] for i in range(300)}
    given[300] = [("system", "s."), *itertools.islice(itertools.cycle([("user", "a."), ("assistant", "b.")]), 6)]
    given[301] = [("user" if i % 2 else "assistant", f"{i}.") for i in range(5000)]
    rows = [(i, n, role, text, "x") for i, turns in given.items() for n, (role, text) in enumerate(turns)]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == given.keys()
    for i, turns in given.items():
        cost, audit, repaired, faults = cheapest(turns)
        assert (found[i].cost, found[i].audit, [tuple(t) for t in found[i].repaired]) == (cost, audit, repaired)
        assert [found[i].blank, found[i].duplicate, found[i].truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _ in turns]
        assert found[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_odd_rows_gaps_and_missing_conversations(spark):
    rows = [
        (1, 2, "user", "Hi.", None), (1, 9, "assistant", "Hello.", None), (1, 9, "assistant", "Hello.", None), (1, None, None, None, None),
        (None, None, "user", "Hi.", None), (None, None, "assistant", None, None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = turns.select("conv_id").union(spark.createDataFrame([(7,)], "conv_id long"))
    found = {r.conv_id: r for r in repair_report(repair_conversations(turns), ids).collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].audit, found[1].cost) == (6, 1, 1, "DKKD", 8)
    assert (found[None].gaps, found[None].blank, found[None].audit) == (0, 1, "DKI")
    assert (found[7].cost, found[7].audit) == (0, "")
    assert found[7].repaired_sha256 == spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
