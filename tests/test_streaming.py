"""Streaming jobs: restarts, repeated keys across batches, and agreement with batch results."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from roadtally.operators.cleaning import CLEANERS
from roadtally.plans import reports
from roadtally.session import read_lines, read_raw
from roadtally.sources.delimited import parse_all_kinds
from roadtally.streaming.casualties import current_casualties, read_person_stream, start_casualty_changes, survivor_updates
from roadtally.streaming.ingest import (
    ingest_report,
    read_landing_lines,
    run_silver_ingest,
    start_bronze_ingest,
    start_silver_from_bronze,
)
from roadtally.tables import PERSONS, SPECS, TABLE_ORDER

from .fixture import raw_tables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _drain(queries):
    for q in queries:
        q.awaitTermination()


def test_ingest_restarts_and_writes_each_key_once(spark, sf0001, scratch):
    lines = read_lines(spark, sf0001)
    landing = f"{scratch}/landing"
    ordered = lines.repartitionByRange(4, "line_id").sortWithinPartitions("line_id")
    # First half of the files arrive, the ingest stops, the rest arrive, it restarts.
    ordered.where(F.col("line_id") < 120).write.parquet(f"{landing}/part1")
    paths = dict(bronze=f"{scratch}/bronze", silver=f"{scratch}/silver", ckpt=f"{scratch}/ckpt")
    stream = read_landing_lines(spark, f"{landing}/*", max_files_per_trigger=1)
    _drain(start_bronze_ingest(stream, paths["bronze"], paths["ckpt"]))
    _drain(start_silver_from_bronze(spark, paths["bronze"], paths["silver"], paths["ckpt"]))
    ordered.where(F.col("line_id") >= 120).write.parquet(f"{landing}/part2")
    report = run_silver_ingest(spark, f"{landing}/*", paths["bronze"], paths["silver"], paths["ckpt"], max_files_per_trigger=1)
    got = {r["table_name"]: (r["raw_rows"], r["clean_rows"]) for r in report.collect()}

    parsed = parse_all_kinds(lines)
    for name in TABLE_ORDER:
        want_clean = CLEANERS[name](parsed[name]).count()
        assert got[name] == (parsed[name].count(), want_clean), name
    silver = spark.read.parquet(f"{scratch}/silver/persons")
    keys = silver.groupBy(*PERSONS.key).count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert {f.name for f in silver.schema.fields} >= set(SPECS["persons"].columns)


def test_ingest_report_after_rerun_is_unchanged(spark, sf0001, scratch):
    lines = read_lines(spark, sf0001)
    lines.repartitionByRange(3, "line_id").write.parquet(f"{scratch}/landing")
    args = (spark, f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/ckpt")
    first = _rows(run_silver_ingest(*args))
    again = _rows(run_silver_ingest(*args))
    assert first == again
    assert _rows(ingest_report(spark, f"{scratch}/bronze", f"{scratch}/silver")) == first


def test_later_version_of_a_key_changes_earlier_counts(spark, scratch):
    raw = raw_tables(spark)
    accidents = CLEANERS["accidents"](raw["accidents"])
    persons = raw["persons"]
    # A later version of (A2, U4) sorts first (lower id_vehicule) and is a death.
    later = persons.where((F.col("Num_Acc") == "A2") & (F.col("id_usager") == "U4")).withColumn("grav", F.lit(2)) \
        .withColumn("id_vehicule", F.lit("V0"))
    landing = f"{scratch}/landing"
    persons.write.parquet(f"{landing}/batch1")
    query = start_casualty_changes(read_person_stream(spark, f"{landing}/*"), f"{scratch}/changes", f"{scratch}/ckpt")
    query.awaitTermination()
    before = {(r["dep"], r["mois"]): (r["nb_victimes"], r["nb_tues"]) for r in current_casualties(spark, f"{scratch}/changes", accidents).collect()}
    assert before[("75", 2)] == (2, 1)

    later.write.parquet(f"{landing}/batch2")
    query = start_casualty_changes(read_person_stream(spark, f"{landing}/*"), f"{scratch}/changes", f"{scratch}/ckpt")
    query.awaitTermination()
    after = current_casualties(spark, f"{scratch}/changes", accidents)
    assert {(r["dep"], r["mois"]): (r["nb_victimes"], r["nb_tues"]) for r in after.collect()}[("75", 2)] == (2, 2)
    batch = reports.casualties_by_department_month(accidents, CLEANERS["persons"](persons.unionByName(later)))
    assert _rows(after) == _rows(batch)


def test_stream_equals_batch_on_register_rows(spark, sf0001, scratch):
    accidents = CLEANERS["accidents"](read_raw(spark, sf0001, "accidents"))
    persons = read_raw(spark, sf0001, "persons")
    persons.repartition(3, F.xxhash64(*persons.columns)).write.parquet(f"{scratch}/landing")
    stream = read_person_stream(spark, f"{scratch}/landing", max_files_per_trigger=1)
    start_casualty_changes(stream, f"{scratch}/changes", f"{scratch}/ckpt").awaitTermination()
    got = current_casualties(spark, f"{scratch}/changes", accidents)
    want = reports.casualties_by_department_month(accidents, CLEANERS["persons"](persons))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_survivors_read_no_column_after_the_injury_code(spark, sf0001):
    plan = survivor_updates(read_raw(spark, sf0001, "persons"))._jdf.queryExecution().executedPlan().toString()
    later = PERSONS.columns[PERSONS.columns.index("grav") + 1 :]
    assert "grav#" in plan and not [c for c in later if f"{c}#" in plan]


def test_survivor_ties_up_to_the_injury_code_match_batch(spark, scratch):
    raw = raw_tables(spark)
    accidents = CLEANERS["accidents"](raw["accidents"])
    # Made-up repeats: alike up to the injury code, or different only in it.
    persons = raw["persons"]
    repeats = [persons.withColumn("sexe", F.lit(9)), persons.withColumn("grav", F.lit(2)), persons.withColumn("place", F.lit(None).cast("int"))]
    for i, rows in enumerate([persons, *repeats]):
        rows.write.parquet(f"{scratch}/landing/batch{i}")
        persons = persons if i == 0 else persons.unionByName(rows)
    stream = read_person_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=1)
    start_casualty_changes(stream, f"{scratch}/changes", f"{scratch}/ckpt").awaitTermination()
    want = reports.casualties_by_department_month(accidents, CLEANERS["persons"](persons))
    assert _rows(current_casualties(spark, f"{scratch}/changes", accidents)) == _rows(want)
