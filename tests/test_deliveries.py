"""Further deliveries: keyed updates that survive a stop, comparison, and summaries of ages."""

from __future__ import annotations

from collections import Counter

import pytest

from roadtally.plans import deliveries, layers
from roadtally.tables import SPECS

from .fixture import raw_tables


def frame(spark, name, *rows):
    spec = SPECS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in spec.columns) for row in rows], spec.schema)


def delivery(spark):
    """A1 has one person now, A3 another month, A9 is new.  All made up for the test."""
    return {
        "accidents": frame(spark, "accidents", *[{"Num_Acc": i, "jour": 2, "mois": 3, "dep": "75"} for i in ("A3", "A9")], {"Num_Acc": "A2", "jour": 2, "mois": 13}),
        "places": frame(spark, "places", {"Num_Acc": "A9", "catr": 2}),
        "vehicles": frame(spark, "vehicles"),
        "persons": frame(spark, "persons", {"Num_Acc": "A1", "id_usager": "U1", "grav": 4}, {"Num_Acc": "A9", "id_usager": "U1", "grav": 2}),
    }


CHANGES = {("accidents", 6, 2, 1, 7), ("places", 5, 1, 0, 6), ("vehicles", 6, 0, 0, 6), ("persons", 8, 2, 2, 8)}


def contents(spark, scratch):
    silver = layers.read_silver(spark, f"{scratch}/silver")
    gold = [spark.read.parquet(f"{scratch}/gold/{name}") for name in layers.gold_reports(silver)]
    return [Counter(tuple(r) for r in df.collect()) for df in [*silver.values(), *gold]]


def apply(spark, scratch, name="spring"):
    found = deliveries.apply_delivery(delivery(spark), f"{scratch}/silver", f"{scratch}/gold", name)
    return {tuple(r) for r in found.collect()}


@pytest.fixture(scope="module")
def applied(spark, tmp_path_factory):
    scratch = str(tmp_path_factory.mktemp("applied"))
    layers.write_silver(raw_tables(spark), f"{scratch}/silver")
    return apply(spark, scratch), contents(spark, scratch), scratch


def test_delivery_replaces_accidents_sent_again(spark, applied):
    changes, (accidents, places, vehicles, persons, *_), scratch = applied
    assert changes == CHANGES
    assert {r[0]: r[2] for r in accidents} == {"A1": 1, "A2": 2, "A3": 3, "A4": 6, "A5": 6, "A6": 6, "A9": 3}
    assert sorted(r[6] for r in persons if r[0] == "A1") == [4]
    again = apply(spark, scratch, "spring, sent twice")
    assert {r[0]: r[1] for r in again} == {r[0]: r[4] for r in changes}
    assert contents(spark, scratch) == applied[1]


@pytest.mark.parametrize("writes", range(1, 14, 2))
def test_stopped_run_ends_as_a_clean_one(spark, scratch, applied, monkeypatch, writes):
    """The run stops at its n-th write of a table, having removed what was there before."""
    layers.write_silver(raw_tables(spark), f"{scratch}/silver")
    write, done = deliveries.write_table, []

    def stopping(df, path, partition_by=None):
        done.append(path)
        if len(done) >= writes:
            write(df.limit(0), path, partition_by)
            raise RuntimeError("stopped")
        write(df, path, partition_by)

    monkeypatch.setattr(deliveries, "run_together", lambda actions: [action() for action in actions.values()])
    monkeypatch.setattr(deliveries, "write_table", stopping)
    with pytest.raises(RuntimeError):
        apply(spark, scratch)
    monkeypatch.setattr(deliveries, "write_table", write)
    assert apply(spark, scratch) == CHANGES
    assert contents(spark, scratch) == applied[1]


@pytest.mark.parametrize("bits", [8, 1 << 27])
def test_accidents_on_the_map_are_compared_exactly(spark, monkeypatch, bits):
    monkeypatch.setattr(deliveries, "MAP_BITS", bits)
    table = spark.createDataFrame([(f"A{i % 500}", i) for i in range(1000)] + [(None, -1)], "Num_Acc string, n long")
    keys = spark.createDataFrame([(f"A{i}",) for i in range(0, 900, 3)], "Num_Acc string")
    found = deliveries.without_accidents(table, keys)
    assert sorted(r.n for r in found.collect()) == [-1, *(i for i in range(1000) if i % 500 % 3)]


def test_changes_between_deliveries(spark):
    base = {"jour": 1, "mois": 2, "dep": "75", "lat": 48.5, "long": 0.0078125}
    old = frame(spark, "accidents", *[{"Num_Acc": i, **base} for i in ("same", "gone", "moved")])
    new = frame(spark, "accidents", {"Num_Acc": "same", **base}, {"Num_Acc": "new"}, {"Num_Acc": "moved", **base, "long": -1.5, "dep": None, "adr": ""})
    want = {("gone", "withdrawn", None, None, None), ("new", "added", None, None, None), ("moved", "altered", "dep", "75", None),
            ("moved", "altered", "adr", None, ""), ("moved", "altered", "long", "0.007813", "-1.500000")}
    assert {tuple(r) for r in deliveries.delivery_changes(old, new).collect()} == want
    swap = {"added": "withdrawn", "withdrawn": "added", "altered": "altered"}
    assert {tuple(r) for r in deliveries.delivery_changes(new, old).collect()} == {(i, swap[c], n, b, a) for i, c, n, a, b in want}
    assert deliveries.delivery_changes(old, old).count() == 0


def test_ages_are_summarised_month_by_month(spark, scratch):
    def month(number, ages):
        accidents = frame(spark, "accidents", *[{"Num_Acc": f"{number}", "an": 2024, "mois": number, "dep": "01"}])
        persons = [{"Num_Acc": f"{number}", "id_usager": str(i), "grav": 2, "an_nais": 2024 - age} for i, age in enumerate(ages)]
        deliveries.summarise_ages(accidents, frame(spark, "persons", *persons, {"Num_Acc": f"{number}", "grav": 1, "an_nais": 2000}), number, scratch)

    month(2, [1, 2, 3])
    month(2, [30, 10, 20, 200, -3])
    month(4, [40, 50, 60, 70, 80, 90, 100])
    found = {r.mois: tuple(r)[2:] for r in deliveries.ages_of_killed_to_date(spark, scratch).collect()}
    assert found == {2: (3, 20, 30), 3: (3, 20, 30)} | dict.fromkeys(range(4, 13), (10, 50, 90))
