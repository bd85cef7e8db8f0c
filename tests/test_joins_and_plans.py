"""Join strategies, the salted heavy-key join, and the physical plans Spark picks."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from roadtally.operators.cleaning import CLEANERS, clean
from roadtally.operators.dedup import keep_first
from roadtally.operators.joins import heavy_keys, join_with_strategy, skew_join
from roadtally.plans import jobs, joined, reports
from roadtally.session import read_raw_tables
from roadtally.sources.parquet import read_table, write_table
from roadtally.tables import PERSONS, SPECS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _explain(df) -> str:
    import io
    import contextlib

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _heavy_frames(spark):
    big = [("H", i, i % 4) for i in range(600)] + [(f"K{i % 37}", i, i % 3) for i in range(300)] + [(None, 1, 1)]
    small = [("H", "h1"), ("H", "h2")] + [(f"K{i}", f"k{i}") for i in range(30)] + [(None, "n")]
    return (
        spark.createDataFrame(big, "k string, v long, w int"),
        spark.createDataFrame(small, "k string, s string"),
    )


def test_skew_join_equals_plain_join(spark):
    big, small = _heavy_frames(spark)
    want = Counter(tuple(r) for r in big.join(small, "k").collect())
    got_df = skew_join(big, small, "k", parts=7)
    assert Counter(tuple(r) for r in got_df.collect()) == want
    assert got_df.columns == ["k", "v", "w", "s"]
    assert [tuple(r) for r in heavy_keys(big, ["k"], 7).collect()] == [("H", 5)]


def test_all_equally_heavy_keys_are_split(spark):
    big = spark.range(100 * 50).select((F.col("id") % 100).alias("k"), "id")
    small = spark.range(100).select(F.col("id").alias("k"), (F.col("id") * 2).alias("s"))
    assert {r["_shares"] for r in heavy_keys(big, ["k"], 200).collect()} == {2}
    assert heavy_keys(big, ["k"], 200).count() == 100
    got = skew_join(big, small, "k", parts=200)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, big.join(small, "k").collect()))


def test_cleaning_reads_only_needed_columns(spark, sf0001):
    plan = _explain(jobs.accidents_by_department_road(spark, sf0001))
    assert "ReadSchema: struct<Num_Acc:string,catr:int>" in plan
    raw = read_raw_tables(spark, sf0001)
    for name, columns in (("accidents", ["heure", "lum"]), ("places", ["surf"]), ("vehicles", []), ("persons", ["grav", "catu"])):
        spec = SPECS[name]
        pruned = clean(raw[name], spec, columns)
        full = clean(raw[name], spec).select(*pruned.columns)
        assert Counter(map(tuple, pruned.collect())) == Counter(map(tuple, full.collect()))


def test_skewed_person_join_on_real_rows(spark, sf001):
    raw = read_raw_tables(spark, sf001)
    acc, per = CLEANERS["accidents"](raw["accidents"]), CLEANERS["persons"](raw["persons"])
    salted = joined.accidents_persons(acc, per, parts=16)
    plain = acc.join(per, "Num_Acc")
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0
    assert "Generate" in _plan(salted) or "explode" in _explain(salted).lower()


def test_join_strategies_pick_the_requested_operator(spark, sf0001):
    raw = read_raw_tables(spark, sf0001)
    acc, pl = CLEANERS["accidents"](raw["accidents"]), CLEANERS["places"](raw["places"])
    forced = _explain(join_with_strategy(acc, pl, "Num_Acc", strategy="broadcast"))
    assert "BroadcastHashJoin" in forced
    merged = _explain(join_with_strategy(acc, pl, "Num_Acc", strategy="merge"))
    assert "SortMergeJoin" in merged and "BroadcastHashJoin" not in merged
    too_big = _explain(join_with_strategy(acc, pl, "Num_Acc", strategy="broadcast", broadcast_max_rows=10))
    assert "SortMergeJoin" in too_big and "BroadcastHashJoin" not in too_big


def test_dedup_combines_map_side(spark):
    df = spark.createDataFrame([("a", 1, "x")] * 5 + [("b", None, "y")], "k string, x int, s string")
    plan = _explain(keep_first(df, ["k"]))
    assert "partial_min" in plan


def test_reports_stay_in_the_jvm(spark, sf0001):
    raw = read_raw_tables(spark, sf0001)
    acc, per = CLEANERS["accidents"](raw["accidents"]), CLEANERS["persons"](raw["persons"])
    ranking = reports.department_ranking(acc, per)
    ranking.collect()
    plan = _explain(ranking)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "isFinalPlan=true" in plan and "[codegen id" in plan


def test_partition_filter_reaches_silver_scan(spark, sf0001, scratch):
    raw = read_raw_tables(spark, sf0001)
    path = f"{scratch}/persons"
    write_table(CLEANERS["persons"](raw["persons"]), path, "grav")
    killed = read_table(spark, path, PERSONS.clean_schema).where(F.col("grav") == 2).select("Num_Acc")
    plan = _explain(killed)
    assert "PartitionFilters" in plan and "grav" in plan.split("PartitionFilters")[1].split("\n")[0]
    assert "ReadSchema: struct<Num_Acc:string>" in plan


def test_reused_join_releases_its_copy(spark, sf0001):
    raw = read_raw_tables(spark, sf0001)
    acc, per = CLEANERS["accidents"](raw["accidents"]), CLEANERS["persons"](raw["persons"])
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    got = joined.reused_join_counts(acc, per).collect()
    assert tuple(got[0]) == tuple(reports.segment_counts(acc, per).collect()[0])
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before


def test_salted_join_spreads_a_key_holding_a_third_of_the_rows(spark):
    # Made-up rows: key "H" holds a third of the large side.
    big = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("H")).otherwise(F.concat(F.lit("K"), (F.col("id") % 500).cast("string"))).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.range(500).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("k"), F.lit(1).alias("s"))
    small = small.unionByName(spark.createDataFrame([("H", 2)], "k string, s int"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        def hot_partitions(df):
            tagged = df.where(F.col("k") == "H").select(F.spark_partition_id().alias("pid"))
            return tagged.distinct().count()

        salted = skew_join(big, small, "k", parts=16)
        assert hot_partitions(big.join(small, "k")) == 1
        assert hot_partitions(salted) >= 4
        assert salted.count() == big.join(small, "k").count() == 30000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
