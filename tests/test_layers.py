"""Silver and Gold layers: partition folders, overwrite on rerun, reads with declared schemas."""

from __future__ import annotations

import os
from collections import Counter

from roadtally.operators.cleaning import CLEANERS
from roadtally.plans import layers
from roadtally.session import read_raw_tables
from roadtally.sources.delimited import parse_all_kinds
from roadtally.sources.parquet import read_table, write_table
from roadtally.tables import ACCIDENTS, SPECS, TABLE_ORDER

from .test_delimited import _lines_df


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_silver_is_partitioned_and_reads_back_equal(spark, sf0001, scratch):
    raw = read_raw_tables(spark, sf0001)
    silver_dir = f"{scratch}/silver"
    report = {r["table_name"]: (r["raw_rows"], r["clean_rows"]) for r in layers.build_silver(raw, silver_dir).collect()}
    assert set(report) == set(TABLE_ORDER)
    assert sorted(d for d in os.listdir(f"{silver_dir}/accidents") if d.startswith("mois="))[0] == "mois=1"
    assert {d for d in os.listdir(f"{silver_dir}/persons") if d.startswith("grav=")} == {"grav=1", "grav=2", "grav=3", "grav=4"}
    silver = layers.read_silver(spark, silver_dir)
    for name in TABLE_ORDER:
        clean = CLEANERS[name](raw[name])
        assert silver[name].columns == clean.columns
        assert _rows(silver[name]) == _rows(clean)
        assert report[name] == (raw[name].count(), clean.count())


def test_rerun_replaces_partial_output(spark, sf0001, scratch):
    raw = read_raw_tables(spark, sf0001)
    silver_dir = f"{scratch}/silver"
    # Leftover of an interrupted run: a partition no clean run produces.
    stale = CLEANERS["accidents"](raw["accidents"]).limit(3).drop("mois")
    stale.write.parquet(f"{silver_dir}/accidents/mois=99")
    layers.build_silver(raw, silver_dir).collect()
    first = _rows(layers.read_silver(spark, silver_dir)["accidents"])
    assert not os.path.exists(f"{silver_dir}/accidents/mois=99")
    layers.build_silver(raw, silver_dir).collect()
    assert _rows(layers.read_silver(spark, silver_dir)["accidents"]) == first


def test_empty_partitioned_table_reads_as_zero_rows(spark, sf0001, scratch):
    raw = read_raw_tables(spark, sf0001)
    empty = CLEANERS["accidents"](raw["accidents"]).limit(0)
    write_table(empty, f"{scratch}/acc", ACCIDENTS.partition_column)
    back = read_table(spark, f"{scratch}/acc", ACCIDENTS.clean_schema)
    assert back.count() == 0 and back.schema == ACCIDENTS.clean_schema


def test_gold_tables_hold_the_reports(spark, sf0001, scratch):
    raw = read_raw_tables(spark, sf0001)
    summary = layers.run_all_layers(raw, f"{scratch}/silver", f"{scratch}/gold")
    got = {(r["layer"], r["dataset"]): r["rows"] for r in summary.collect()}
    assert len(got) == 9
    silver = layers.read_silver(spark, f"{scratch}/silver")
    for name, df in layers.gold_reports(silver).items():
        assert got[("gold", name)] == df.count()
        assert _rows(spark.read.parquet(f"{scratch}/gold/{name}")) == _rows(df)
    for name in TABLE_ORDER:
        assert got[("silver", name)] == CLEANERS[name](raw[name]).count()
    again = {(r["layer"], r["dataset"]): r["rows"] for r in layers.run_all_layers(raw, f"{scratch}/silver", f"{scratch}/gold").collect()}
    assert again == got


def test_silver_schema_is_declared(spark, sf0001, scratch):
    raw = read_raw_tables(spark, sf0001)
    layers.write_silver(raw, f"{scratch}/silver")
    for name, df in layers.read_silver(spark, f"{scratch}/silver").items():
        assert df.schema == SPECS[name].clean_schema


def test_silver_from_delivered_lines_round_trips(spark, scratch):
    lines = _lines_df(spark)
    report = {r["table_name"]: (r["raw_rows"], r["clean_rows"])
              for r in layers.build_silver_from_lines(lines, f"{scratch}/silver").collect()}
    parsed = parse_all_kinds(lines)
    silver = layers.read_silver(spark, f"{scratch}/silver")
    for name in TABLE_ORDER:
        clean = CLEANERS[name](parsed[name])
        assert report[name] == (parsed[name].count(), clean.count())
        assert _rows(silver[name]) == _rows(clean)
    summary = {(r["layer"], r["dataset"]): r["rows"]
               for r in layers.lines_to_gold(lines, f"{scratch}/silver2", f"{scratch}/gold").collect()}
    assert summary[("silver", "accidents")] == report["accidents"][1]
    assert len(summary) == 9
