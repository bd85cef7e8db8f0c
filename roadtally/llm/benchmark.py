"""Search of training documents for benchmark passages.

Texts are compared as lower-case words.  Every run of ten words of a benchmark
item is a window (a shorter item is one window).  All windows are sent to every
task under a hash of their first words.  Each place of a document is looked up
among them by the hash of its next words, and at a hit the whole windows are
compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.common import ascii_lower, read_table, stored

WINDOW_WORDS = 10
# Words of a window that are hashed.
KEY_WORDS = 4
# A benchmark of more windows is joined by a shuffle instead of being sent to every task.
BROADCAST_WINDOWS = 1_000_000
# Words are of ASCII digits, lower-case letters, and everything beyond ASCII; this stands between them.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    # Only the first and last piece can be empty.
    return F.array_remove(F.split(ascii_lower(text), SEPARATOR), "")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows (item_id, window, key) of ``benchmark`` (item_id, text); items without words have none."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    windows = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW_WORDS))).alias("window"))
    return windows.distinct().withColumn("key", _key("window", F.lit(0), WINDOW_WORDS))


def _key(words: str, start: Column, length: int) -> Column:
    """Hash of the first words of the window at ``start``; those beyond the end do not count."""
    return F.xxhash64(*[F.get(words, start + k) for k in range(min(length, KEY_WORDS))])


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Occurrences (doc_id, version, item_id, start from 0, length in words) of benchmark windows in ``documents``.

    ``version`` is a hash of the text, to tell rows of equal doc_id apart.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    lengths = [r[0] for r in windows.select(F.size("window")).distinct().collect()]
    few = windows.count() <= BROADCAST_WINDOWS
    read = documents.select(
        "doc_id", F.xxhash64("text").alias("version"), words(F.col("text")).alias("words"), F.monotonically_increasing_id().alias("row")
    )
    # Filters do not move below a row number; below ``words`` they would split every text once more.
    placed = read.where("row >= 0 AND size(words) > 0").withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - 1)))
    keys = [F.struct(F.lit(n).alias("length"), _key("words", F.col("start"), n).alias("key")) for n in lengths or [WINDOW_WORDS]]
    placed = placed.withColumn("at", F.explode(F.array(*keys)) if len(keys) > 1 else keys[0]).select("*", "at.length", F.col("at.key").alias("_key"))
    # A window of another length can share the key.
    passage = F.slice("words", F.col("start") + 1, F.col("length"))
    same = (F.col("_key") == F.col("key")) & (F.size("window") == F.col("length"))
    if few:
        hits = placed.join(F.broadcast(windows), same & (passage == F.col("window")))
    else:
        # Only the words of the passage travel, not those of the whole document.
        passages = placed.select("doc_id", "version", "start", "length", "_key", passage.alias("passage"))
        hits = passages.join(windows, same & (F.col("passage") == F.col("window")))
    return stored(hits.select("doc_id", "version", "item_id", "start", "length"), "benchmark-hits")


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items that they come from."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = find_passages(documents, read_table(spark, data_dir, "benchmark"))
    key = ["doc_id", "version"]
    places = hits.select(*key, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word")).distinct()
    n_hit = places.groupBy(*key).agg(F.count(F.lit(1)).alias("n_hit"))
    items = hits.groupBy(*key).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    same = F.col("x.doc_id").eqNullSafe(F.col("y.doc_id")) & (F.col("x.version") == F.col("y.version"))
    found = n_hit.alias("x").join(items.alias("y"), same).select("x.*", "y.items")
    sizes = documents.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce(F.size(words(F.col("text"))), F.lit(0)).alias("n_words"))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sizes.alias("x").join(found.alias("y"), same, "left").select(
        "x.doc_id", F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"), n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` (doc_id, text, ...) in which no benchmark window occurs."""
    hits = find_passages(documents, benchmark).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct()
    same = documents.doc_id.eqNullSafe(hits._id) & (F.xxhash64(documents.text) == hits._version)
    return documents.join(hits, same, "left_anti")
