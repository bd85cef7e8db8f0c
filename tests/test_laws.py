"""Laws the jobs must keep: order independence, idempotence, agreement between reports, bounded estimates."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadtally.operators.cleaning import CLEANERS
from roadtally.operators.dedup import keep_first
from roadtally.plans import audits, jobs, reports
from roadtally.session import read_raw_tables
from roadtally.tables import SPECS, TABLE_ORDER


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return read_raw_tables(spark, sf0001)


@pytest.mark.parametrize("name", TABLE_ORDER)
def test_cleaning_does_not_depend_on_row_order(raw, name):
    df = raw[name]
    scrambled = df.repartition(5, F.xxhash64(*df.columns)).sortWithinPartitions(F.rand(7))
    assert _rows(CLEANERS[name](df)) == _rows(CLEANERS[name](scrambled))


@pytest.mark.parametrize("name", TABLE_ORDER)
def test_dedup_is_idempotent(raw, name):
    spec = SPECS[name]
    once = keep_first(raw[name], spec.key, spec.order_columns)
    assert _rows(keep_first(once, spec.key, spec.order_columns)) == _rows(once)


def test_an_invalid_repeat_never_evicts_a_valid_row(spark):
    # Made-up rows: the invalid version sorts first but must not win.
    rows = [("X1", 9, 6, "12:00"), ("X1", 0, 6, "11:00"), ("X2", 0, 6, "10:00")]
    df = spark.createDataFrame(rows, "Num_Acc string, jour int, mois int, hrmn string")
    full = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in
                       ((f.name, f.dataType) for f in SPECS["accidents"].schema.fields)])
    got = [(r["Num_Acc"], r["jour"]) for r in CLEANERS["accidents"](full).collect()]
    assert got == [("X1", 9)]


def test_reports_agree_on_total_deaths(spark, sf0001):
    row = jobs.death_totals_reconciliation(spark, sf0001).collect()[0]
    assert row["by_weather"] == row["by_department"] == row["by_segment"] == row["by_department_month"]
    assert row["by_road_light_per_person"] <= row["by_road_light"]


def test_per_person_deaths_bounded_by_per_vehicle(spark, sf0001):
    per_vehicle = {(r[0], r[1]): r[2] for r in jobs.fatalities_by_road_light(spark, sf0001).collect()}
    per_person = {(r[0], r[1]): r[2] for r in jobs.fatalities_by_road_light_per_person(spark, sf0001).collect()}
    assert per_vehicle.keys() == per_person.keys()
    assert all(per_person[k] <= per_vehicle[k] for k in per_vehicle)


def test_rejects_account_for_all_removed_rows(raw):
    clean = {n: CLEANERS[n](raw[n]) for n in TABLE_ORDER}
    removed = Counter()
    for t, _, n in audits.cleaning_rejects(raw, clean).collect():
        removed[t] += n
    for name in TABLE_ORDER:
        assert removed[name] == raw[name].count() - clean[name].count()


def test_approximate_counts_within_five_percent(spark, sf001, raw):
    big = read_raw_tables(spark, sf001)
    approx = {r[0]: r[1] for r in audits.raw_key_cardinality_approx(big).collect()}
    for name in TABLE_ORDER:
        exact = big[name].where(F.col("Num_Acc").isNotNull()).select("Num_Acc").distinct().count()
        assert abs(approx[name] - exact) <= 0.05 * exact
    ranked = {r["dep"]: r for r in jobs.department_ranking_approx(spark, sf001).collect()}
    exact_rank = {r["dep"]: r for r in jobs.department_ranking(spark, sf001).collect()}
    assert ranked.keys() == exact_rank.keys()
    for dep, r in exact_rank.items():
        assert abs(ranked[dep]["nb_accidents_approx"] - r["nb_accidents"]) <= 0.05 * r["nb_accidents"]
        assert ranked[dep]["nb_tues"] == r["nb_tues"]


def test_join_strategies_give_the_same_rows(spark, sf0001):
    a = CLEANERS["accidents"](read_raw_tables(spark, sf0001)["accidents"])
    p = CLEANERS["places"](read_raw_tables(spark, sf0001)["places"])
    results = [_rows(reports.accidents_by_department_road(a, p, s)) for s in ("auto", "broadcast", "merge")]
    assert results[0] == results[1] == results[2]
    assert sum(n for (_, _, n) in results[0].elements()) == a.join(p, "Num_Acc").count()
