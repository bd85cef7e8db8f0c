"""Removal of repeated line runs by a suffix array over line ids.

Every line gets an id, and every document is a sequence of ids.  Distributed
prefix doubling sorts the suffixes of all sequences: ranks by the first k
lines, looked up k lines further on, give the ranks by the first 2k.  It goes
as deep as the shortest run that counts, and a suffix leaves once no other
shares its beginning.  Suffixes of equal rank at that depth then form the
intervals of the array whose longest common prefix is long enough.  In each
interval the first suffix in corpus order is the original; the lines that the
others share with it are later copies and go.  Where such copies overlap or
touch, they add up to the maximal repeated run.

Short stretches recur without being copies: a closing brace before an empty line,
or a common import.  So a run goes only if it has enough words, however many
lines they are spread over.  One long line, such as a license notice, is a run by
itself, whatever stands around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.llm.common import read_table, stored

# Lines of the shortest run that the suffix order looks for; single lines are compared as they are.
MIN_LINES = 2
# Words of the shortest repeated run that is removed.
RUN_WORDS = 10
# Letters of scripts without spaces between words; up to four of them are taken as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"(?:[{UNSPACED}]{{1,4}}+|[^\s{UNSPACED}]++)\s*+"


# Join of positions x and y.
SAME_LINE = "x.doc_id <=> y.doc_id AND x.version = y.version AND x.line = y.line"


def _ranked(suffixes: DataFrame, *others: str) -> DataFrame:
    """Suffixes whose pair (a, b) another position shares, with the pair's rank and first position, and ``others``."""
    here = F.struct("doc_id", "version", "line")
    pairs = suffixes.groupBy("a", "b").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    # Increasing ids over a global sort keep the order of the pairs.
    ranks = pairs.where("first < last").select("a", "b", "first").orderBy("a", "b").withColumn("rank", F.monotonically_increasing_id())
    return stored(suffixes.join(stored(ranks, "ranks"), ["a", "b"]).select("doc_id", "version", "line", "rank", "first", *others), "suffixes")


def _later(ranked: DataFrame) -> DataFrame:
    """The suffixes that are not the first of their interval in corpus order."""
    return ranked.where(~F.struct("doc_id", "version", "line").eqNullSafe(F.col("first")))


def repeated_lines(documents: DataFrame, min_lines: int = MIN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """The lines (doc_id, version, line from 0) of ``documents`` that are later copies of a run.

    A run is one line or has ``min_lines`` lines or more, and has ``run_words`` words or more.

    ``version`` is a hash of the text: rows with equal doc_id and text are one document.
    """
    lines = documents.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    # Two hashes with different seeds make a 128-bit line id.
    words = F.regexp_count("text", F.lit(WORD))
    ids = lines.select("doc_id", "version", "line", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"), words.alias("words"))
    single = _ranked(ids, "words").distinct()
    long_copies = _later(single.where(F.col("words") >= run_words)).select("doc_id", "version", "line")
    ranked, depth = single.drop("words"), 1
    while depth < min_lines:
        step = min(depth, min_lines - depth)
        further = ranked.select("doc_id", "version", (F.col("line") - step).alias("line"), F.col("rank").alias("b"))
        here = ranked.select("doc_id", "version", "line", F.col("rank").alias("a"))
        ranked, depth = _ranked(here.alias("x").join(further.alias("y"), F.expr(SAME_LINE)).select("x.*", "y.b")), depth + step
    covered = F.explode(F.sequence("line", F.col("line") + min_lines - 1))
    copies = _later(ranked).select("doc_id", "version", covered.alias("line")).unionByName(long_copies).distinct()
    # Copies that touch are one run; its lines have equal differences between line and place among the copies.
    counted = copies.alias("x").join(single.alias("y"), F.expr(SAME_LINE)).select("x.*", "y.words")
    place = F.row_number().over(Window.partitionBy("doc_id", "version").orderBy("line"))
    in_run = F.sum("words").over(Window.partitionBy("doc_id", "version", "run"))
    return counted.withColumn("run", F.col("line") - place).withColumn("in_run", in_run).where(F.col("in_run") >= run_words).select("doc_id", "version", "line")


def drop_repeated_runs(documents: DataFrame, min_lines: int = MIN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """``documents`` (doc_id, text, ...) without later copies of line runs, and with ``removed_lines`` (int).

    Corpus order is by doc_id, then line.  Which lines are copies is judged
    on the input, so the first occurrence of every line always stays.  A text
    that loses all its lines becomes empty; a null text stays null.
    """
    gone = repeated_lines(documents, min_lines, run_words).groupBy("doc_id", "version").agg(F.sort_array(F.collect_list("line")).alias("gone"))
    # The given columns travel in one, so their names can't clash.
    given = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"), F.xxhash64("text").alias("own"))
    joined = given.join(gone, F.col("row.doc_id").eqNullSafe(gone.doc_id) & (F.col("own") == F.col("version")), "left")
    # Kept lines are the stretches between neighbouring removed ones.
    split = joined.withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("row.text", "\n")))
    cut = split.withColumn("edges", F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.size("lines"))))
    between = F.transform(
        F.sequence(F.lit(0), F.size("edges") - 2),
        lambda i: F.slice("lines", F.get("edges", i) + 2, F.get("edges", i + 1) - F.get("edges", i) - 1),
    )
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.flatten(between), "\n"))
    return cut.select(
        *[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in documents.columns if c != "removed_lines"],
        F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"),
    )


def deduplicated_lines(spark, data_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated line runs."""
    return drop_repeated_runs(read_table(spark, data_dir, "documents").select("doc_id", "text"))
