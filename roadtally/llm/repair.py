"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation has at most one system turn, then user and assistant in
turn.  Each turn of a damaged one becomes a symbol, its role and fault, and the
conversation a signature.  What the rest of a conversation costs to repair
depends only on its remaining symbols and on the turn expected next.  So the
signatures of all conversations form an automaton that shares their endings,
and each of its nodes is worked out once for each state of the grammar.  For
this, the distinct signatures are sorted by their reversed text: neighbours
then share the nodes of their common ending, and only those of one signature
are kept at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.llm.common import stored
from roadtally.operators.joins import skew_join

# Costs of the edits Delete, Insert and Rerole, and of a cut-off turn that stays.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
BLANKS = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}
# States of the grammar: at the start, and after a turn of each role.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that an edit can give the next turn, and the state after it.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}


class Step(NamedTuple):
    """Cheapest way on from a node and state: its cost, the initial of its first edit, and the state after that."""

    cost: int
    edit: str
    state: int


def _with_insertions(steps: list[Step]) -> list[Step]:
    """``steps`` of a node by state, where a turn may be inserted first; ties go to the lesser initial."""
    for _ in NEXT:
        steps = [min(step, Step(INSERT + steps[after].cost, "I", after)) for step, (_, after) in zip(steps, NEXT.values())]
    return steps


NEVER = 1 << 60
END = _with_insertions([Step(0, "", START), Step(NEVER, "", SYSTEM), Step(NEVER, "", USER), Step(0, "", ASSISTANT)])


def node(symbol: str, rest: list[Step]) -> list[Step]:
    """The steps, by state, of a node with this symbol before the node ``rest``.

    Symbols are ``d`` for a turn that must go, or the role's initial (``x`` if
    no role of the grammar has it), as a capital if the turn is cut off.
    """
    steps, role, extra = [], symbol.lower(), TRUNCATED if symbol.isupper() else 0
    for state, (expected, after) in NEXT.items():
        ways = [Step(DELETE + rest[state].cost, "D", state)]
        if symbol != "d":
            ways.append(Step(REROLE + extra + rest[after].cost, "R", after))
            if role == expected:
                ways.append(Step(extra + rest[after].cost, "K", after))
            if role == "s" and state == START:
                ways.append(Step(extra + rest[SYSTEM].cost, "K", SYSTEM))
        steps.append(min(ways))
    return _with_insertions(steps)


def cheapest_edits(reversed_signature: str, nodes: list[list[Step]]) -> dict:
    """Cost and audit of a signature with these ``nodes`` (last turn first), and the turns that result.

    ``sources`` has the place of each resulting turn in the conversation, from
    1, or 0 if it is inserted; ``roles`` its new role, or null if it keeps its own.
    """
    at, state, audit, sources, roles = len(reversed_signature), START, [], [], []
    while step := nodes[at][state]:
        if not step.edit:
            break
        audit.append(step.edit)
        if step.edit != "D":
            sources.append(0 if step.edit == "I" else len(reversed_signature) - at + 1)
            roles.append(None if step.edit == "K" else ROLES[NEXT[state][0]])
        at, state = at - (step.edit != "I"), step.state
    return {"signature": reversed_signature[::-1], "cost": nodes[-1][START].cost, "audit": "".join(audit), "sources": sources, "roles": roles}


def edit_plans(signatures: DataFrame) -> DataFrame:
    """The cheapest edits of each distinct ``signature``: cost, audit, sources and roles."""

    def plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes, last = [END], ""
        for batch in batches:
            found = []
            for signature in batch.reversed:
                del nodes[len(commonprefix([last, signature])) + 1 :]
                for symbol in signature[len(nodes) - 1 :]:
                    nodes.append(node(symbol, nodes[-1]))
                found.append(cheapest_edits(signature, nodes))
                last = signature
            yield pd.DataFrame(found, columns=["signature", "cost", "audit", "sources", "roles"])

    ordered = signatures.select(F.reverse("signature").alias("reversed")).distinct().repartitionByRange("reversed").sortWithinPartitions("reversed")
    return ordered.mapInPandas(plans, "signature string, cost long, audit string, sources array<int>, roles array<string>")


def _count(items: Column | str, value: str) -> Column:
    return F.size(F.filter(items, lambda item: item == value)).cast("long")


def read_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its turns in order, counts of their faults, and its signature.

    A turn has one fault at most: ``blank`` if it holds no text, ``duplicate``
    if an earlier turn has the same role and text, ``truncated`` if it doesn't
    end a sentence.
    """
    given = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    body = F.rtrim("text", F.lit(BLANKS))
    initial = F.substring("role", 1, 1)
    # Dealt by conversation once, for the window and for the grouping.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(body == "", "blank").when(F.col("again"), "duplicate").when(~F.substring(body, -1, 1).isin(".", "!", "?"), "truncated").otherwise("")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    marked = given.repartition("conv_id").withColumn("again", earlier).withColumn("fault", fault)
    # Equal turns of one conversation stand together, the first before its repeats.
    whole = marked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "again", "fault", symbol.alias("symbol")))).alias("turns")
    )
    numbers = F.filter("turns.turn", lambda t: t.isNotNull())
    initials = F.transform("turns.role", lambda role: F.substring(role, 1, 1))
    pairs = F.zip_with(F.slice(initials, 1, F.size(initials) - 1), F.slice(initials, 2, F.size(initials)), lambda a, b: F.concat(a, b))
    return whole.select(
        "conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"),
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("long").alias("gaps"),
        *[_count("turns.fault", name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.array_join("turns.symbol", "").alias("signature"),
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation of ``turns`` (conv_id, turn, role, text) with the cheapest edits that make it sound.

    Returns conv_id, gaps (turn numbers missing between the first and last),
    turns counted by fault (blank, duplicate, truncated), illegal (neighbours
    whose roles may not follow each other), cost, audit (initials of Keep,
    Rerole, Delete and Insert, in order) and repaired (array of role, text).
    Of equally cheap edits, those whose audit sorts first are taken.

    Turns without a number come first; equal numbers are ordered by role and
    text.  A null role or text is empty, and other columns are ignored.  Rows
    without a conv_id are one conversation.  A conversation must fit one row.
    """
    conversations = stored(read_conversations(turns), "conversations")
    planned = skew_join(conversations, edit_plans(conversations), "signature")

    def turn(source: Column, role: Column) -> Column:
        own = F.get("turns", source - 1)
        return F.struct(F.coalesce(role, own.role).alias("role"), F.coalesce(own.text, F.lit("")).alias("text"))

    return planned.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.zip_with("sources", "roles", turn).alias("repaired")
    )


def repair_report(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was repaired in each conv_id of ``conversations``, with a digest of the outcome; zeros where no turn was left."""
    lines = F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text))
    digests = repaired.select(F.col("conv_id").alias("id"), "*", F.array_join(lines, "\n").alias("lines"))
    found = conversations.select("conv_id").distinct().join(digests.drop("conv_id"), F.col("conv_id").eqNullSafe(F.col("id")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("lines", F.lit("")), 256).alias("repaired_sha256"),
    )
