"""Chat transcripts as training windows: whole turns under a token budget, with a loss mask.

Prefix sums of turn tokens cut a conversation into windows at turn boundaries.
Every window begins with the conversation's system turn, then repeats the last
turns before it (a limited history), then holds its own turns.  The loss mask
covers the texts of its own assistant turns, so each is learned exactly once.

Template: ``[INST] role\\ntext [/INST]`` for turns that are read, and
``text</s>`` for assistant turns.  A control string inside a text gets a
backslash after its bracket (``[INST]`` becomes ``[\\INST]``, and one that has
backslashes there gets one more), which ``unescaped`` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tokens of a window, of which so many at most are repeated history.
WINDOW_TOKENS = 1024
HISTORY_TOKENS = 128
# Tokens that the template adds to a turn.
TURN_OVERHEAD = 4
# Turns of a conversation are summed in stretches of so many turn numbers.
STRETCH = 256
WORD_OR_SIGN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"


def escaped(text: Column) -> Column:
    """``text`` without control strings of the template; ``unescaped`` gives it back."""
    return F.regexp_replace(text, r"([<\[])(\\*)(/?(?:s>|INST\]))", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)(/?(?:s>|INST\]))", "$1$2$3")


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with ``idx`` from 1, ``end`` (tokens up to and with the turn), ``longs``, ``last`` (turns in all) and ``most``.

    ``most`` is the number of tokens of the conversation's longest turn that is not ``long``.

    Each stretch of a conversation is summed by itself and then shifted by
    the sums of the stretches before it, so a very long conversation is
    spread over many tasks.
    """
    sums = turns.groupBy("conv", "stretch").agg(
        F.count(F.lit(1)).alias("n"), F.sum("tokens").alias("t"), F.sum("long").alias("l"),
        F.max(F.when(F.col("long") == 0, F.col("tokens"))).alias("m"),
    )
    whole = Window.partitionBy("conv")
    earlier = whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select(
        "conv", "stretch", F.sum("n").over(whole).alias("last"), F.coalesce(F.max("m").over(whole), F.lit(0)).alias("most"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "ntl"],
    )
    order = Window.partitionBy("conv", "stretch").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return turns.join(shifts, ["conv", "stretch"]).select(
        "conv", "role", "text", "tokens", "long", "room", "last", "most",
        (F.row_number().over(order) + F.col("n0")).alias("idx"),
        (F.sum("tokens").over(upto) + F.col("t0")).alias("end"),
        (F.sum("long").over(upto) + F.col("l0")).alias("longs"),
    )


def format_windows(
    conversations: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS
) -> DataFrame:
    """One row per training window of ``conversations`` (conv_id, turn, role, text).

    Columns: ``conv_id``; ``window``, the number of its first own turn;
    ``formatted``; ``repeated_turns``, how many turns at its start stand in an
    earlier window too; ``loss``, spans (start from 1, length) in code points.

    Turns are ordered by turn, role and text, nulls first; repeated rows are
    repeated turns.  A null text or role is empty, and rows without conv_id
    form one conversation.  No turn is cut: one that exceeds half the room
    left by system turn and history stands in a window of its own, which
    alone may exceed the budget.  A system turn counts as such only as the
    first turn.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select(
        F.struct("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        (F.regexp_count(text, F.lit(WORD_OR_SIGN)) + TURN_OVERHEAD).cast("long").alias("tokens"),
        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))).alias("stretch"),
    )
    first = turns.groupBy("conv").agg(F.min(F.struct("turn", "role", "text", "tokens")).alias("first"))
    heads = first.select(
        "conv", F.when(F.col("first.role") == "system", F.col("first.text")).alias("system"),
        F.when(F.col("first.role") == "system", F.col("first.tokens")).otherwise(0).alias("system_tokens"),
    )
    room = F.greatest(F.lit(window_tokens - history_tokens) - F.col("system_tokens"), F.lit(2))
    sized = turns.join(heads.select("conv", "system_tokens"), "conv").withColumn("room", room)
    numbered = _numbered(sized.withColumn("long", (F.col("tokens") > F.col("room") / 2).cast("long")))

    # Turns that begin within a stretch of tokens exceed it by less than the longest turn, so they fit the room together.
    part = F.floor((F.col("end") - F.col("tokens")) / (F.col("room") - F.col("most")))
    cut = F.struct("longs", "long", F.when(F.col("long") == 0, part).alias("part"))
    window = Window.partitionBy("conv", "cut")
    placed = numbered.withColumn("cut", cut).select(
        "conv", "idx", "role", "text", "last", F.min("idx").over(window).alias("own"), F.max("idx").over(window).alias("to"),
        (F.max("end").over(window) - F.col("end") + F.col("tokens")).alias("back"),
    )
    # The system turn is added to every later window below, so it is no history.
    is_history = (F.col("back") <= history_tokens) & (F.col("to") < F.col("last")) & ~(
        (F.col("idx") == 1) & (F.col("role") == "system")
    )
    uses = F.array(
        F.struct(F.col("own").alias("window"), F.lit(1).alias("new")),
        F.when(is_history, F.struct((F.col("to") + 1).alias("window"), F.lit(0).alias("new"))),
    )
    items = placed.withColumn("use", F.explode(F.filter(uses, lambda u: u.isNotNull())))
    listed = items.groupBy("conv", F.col("use.window").alias("window")).agg(
        F.sort_array(F.collect_list(F.struct("idx", F.col("use.new").alias("new"), "role", "text"))).alias("items")
    )
    system = F.struct(F.lit(0).cast("long").alias("idx"), F.lit(0).alias("new"), F.lit("system").alias("role"), F.col("system").alias("text"))
    with_system = F.when((F.col("window") > 1) & F.col("system").isNotNull(), F.concat(F.array(system), "items"))
    full = listed.join(heads.select("conv", "system"), "conv").withColumn("items", F.coalesce(with_system, "items"))

    def render(item: Column) -> Column:
        answer = item.role == "assistant"
        body = escaped(item.text)
        shown = F.when(answer, F.concat(body, F.lit("</s>"))).otherwise(
            F.concat(F.lit("[INST] "), F.url_encode(item.role), F.lit("\n"), body, F.lit(" [/INST]"))
        )
        return F.struct(shown.alias("shown"), F.when(answer & (item.new == 1), F.length(body)).alias("learned"))

    rendered = full.select(
        "conv", "window", F.transform("items", render).alias("parts"),
        F.size(F.filter("items", lambda i: i.new == 0)).alias("repeated_turns"),
    )
    spans = F.aggregate(
        "parts",
        F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda acc, part: F.struct(
            (acc.at + F.length(part.shown)).alias("at"),
            F.when(part.learned.isNull(), acc.spans)
            .otherwise(F.concat(acc.spans, F.array(F.struct(acc.at.alias("start"), part.learned.alias("length")))))
            .alias("spans"),
        ),
        lambda acc: acc.spans,
    )
    return rendered.select(
        F.col("conv.conv_id").alias("conv_id"), "window", F.array_join("parts.shown", "").alias("formatted"),
        "repeated_turns", spans.alias("loss"),
    )


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted window shows, in order."""
    shown = F.regexp_extract_all(formatted, F.lit(r"(?s)\[INST\] .*? \[/INST\]|.*?</s>"), F.lit(0))

    def turn(item: Column) -> Column:
        read = F.regexp_extract(item, r"(?s)^\[INST\] ([^\n]*)\n(.*) \[/INST\]$", 1)
        answer = item.endswith("</s>")
        role = F.when(answer, F.lit("assistant")).otherwise(F.url_decode(read))
        text = F.when(answer, F.regexp_extract(item, r"(?s)^(.*)</s>$", 1)).otherwise(
            F.regexp_extract(item, r"(?s)^\[INST\] ([^\n]*)\n(.*) \[/INST\]$", 2)
        )
        return F.struct(role.alias("role"), unescaped(text).alias("text"))

    return F.transform(shown, turn)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What each conversation's windows say, read back from them, as counts and SHA-256 digests.

    A digest needs its conversation's texts in one row; windows themselves are
    never gathered beyond their budget.
    """
    own = F.slice(parsed_turns(F.col("formatted")), F.col("repeated_turns") + 1, F.lit(2**31 - 1))
    learned = F.transform("loss", lambda s: unescaped(F.col("formatted").substr(s.start, s.length)))
    read = windows.withColumn("own", own).select(
        "conv_id", "window", F.size("own").alias("n"), F.length("formatted").alias("chars"),
        F.array_join(F.transform("own", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "").alias("turns"),
        F.array_join(learned, "").alias("learned"),
    )
    joined = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("window", "turns", "learned"))).alias("all"),
    )
    learned_text = F.array_join("all.learned", "")
    return joined.select(
        "conv_id", "n_turns", F.sha2(F.array_join("all.turns", ""), 256).alias("turns_sha256"),
        F.length(learned_text).cast("long").alias("loss_chars"), F.sha2(learned_text, 256).alias("loss_sha256"), "formatted_chars",
    )
