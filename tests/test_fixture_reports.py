"""Every report on the hand-checkable register, against results worked out by hand."""

import pytest

from roadtally.operators.cleaning import CLEANERS
from roadtally.plans import audits, reports
from roadtally.tables import TABLE_ORDER

from .fixture import raw_tables


@pytest.fixture(scope="module")
def raw(spark):
    return raw_tables(spark)


@pytest.fixture(scope="module")
def clean(raw):
    return {n: CLEANERS[n](raw[n]) for n in TABLE_ORDER}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_row_count_audit(raw, clean):
    got = sorted(rows(audits.row_count_audit(raw, clean)))
    assert got == sorted([("accidents", 10, 6), ("places", 7, 5), ("vehicles", 9, 6), ("persons", 11, 8)])


def test_cleaning_keeps_first_version(clean):
    places = {r["Num_Acc"]: r["catr"] for r in clean["places"].collect()}
    assert places == {"A1": 3, "A2": 4, "A3": 3, "A4": 1, "A6": 1}
    acc = {r["Num_Acc"]: r["heure"] for r in clean["accidents"].collect()}
    assert acc == {"A1": 7, "A2": 23, "A3": 0, "A4": None, "A5": None, "A6": 12}
    vehicles = sorted((r["Num_Acc"], r["id_vehicule"]) for r in clean["vehicles"].collect())
    assert vehicles == [("A1", "V1"), ("A1", "V2"), ("A2", "V3"), ("A3", "V4"), ("A4", None), ("A5", "V5")]


def test_severity_by_weather(clean):
    got = rows(reports.severity_by_weather(clean["accidents"], clean["persons"]))
    assert got == [(None, 1, 4.0, 0), (1, 4, 2.0, 2), (2, 2, 3.0, 1)]


def test_fatalities_by_road_light(clean):
    a, l, v, p = (clean[n] for n in TABLE_ORDER)
    assert rows(reports.fatalities_by_road_light(a, l, v, p)) == [(3, 1, 2), (4, 3, 1)]
    assert rows(reports.fatalities_by_road_light(a, l, v, p, per_person=True)) == [(3, 1, 1), (4, 3, 1)]


def test_department_ranking_ties_share_rank(clean):
    got = rows(reports.department_ranking(clean["accidents"], clean["persons"]))
    assert got == [("2A", 2, 0, 1, 0.0), ("75", 2, 2, 1, 100.0), ("01", 1, 1, 3, 100.0)]


def test_accidents_by_department_road_any_strategy(clean):
    want = [("01", 1, 1), ("2A", 1, 1), ("2A", 3, 1), ("75", 3, 1), ("75", 4, 1)]
    for strategy in ("auto", "broadcast", "merge"):
        got = reports.accidents_by_department_road(clean["accidents"], clean["places"], strategy)
        assert rows(got) == want
    small_limit = reports.accidents_by_department_road(clean["accidents"], clean["places"], "broadcast", 2)
    assert rows(small_limit) == want


def test_segment_counts(clean):
    assert rows(reports.segment_counts(clean["accidents"], clean["persons"])) == [(7, 3, 4)]


def test_segment_counts_on_empty_input(clean):
    empty = clean["persons"].limit(0)
    assert rows(reports.segment_counts(clean["accidents"], empty)) == [(0, 0, 0)]


def test_casualties_by_department_month(clean):
    got = rows(reports.casualties_by_department_month(clean["accidents"], clean["persons"]))
    assert got == [("75", 1, 2, 1), ("75", 2, 2, 1), ("01", 6, 1, 1), ("2A", 6, 1, 0), ("2A", 12, 1, 0)]


def test_cleaning_rejects_account_for_every_row(raw, clean):
    got = {(t, r): n for t, r, n in rows(audits.cleaning_rejects(raw, clean))}
    assert got == {
        ("accidents", "null_key"): 1, ("accidents", "invalid"): 2, ("accidents", "duplicate"): 1,
        ("places", "null_key"): 1, ("places", "duplicate"): 1,
        ("vehicles", "null_key"): 1, ("vehicles", "duplicate"): 2,
        ("persons", "null_key"): 1, ("persons", "invalid"): 1, ("persons", "duplicate"): 1,
    }


def test_orphans_and_conflicts(raw, clean):
    orphans = {t: (r, i) for t, r, i in rows(audits.orphan_rows(clean))}
    assert orphans == {"places": (0, 0), "vehicles": (0, 0), "persons": (1, 1)}
    conflicts = rows(audits.duplicate_conflicts(raw))
    assert conflicts == [("places", "A1", None, 2)]


def test_death_totals_agree(clean):
    a, l, v, p = (clean[n] for n in TABLE_ORDER)
    assert rows(reports.death_totals_reconciliation(a, l, v, p)) == [(3, 3, 3, 3, 3, 2)]


def test_busiest_accidents(clean):
    got = rows(reports.busiest_accidents(clean["vehicles"], clean["persons"]))
    assert got == [("A1", 2, 2), ("A2", 2, 1), ("A3", 1, 1), ("A4", 1, 1), ("A5", 1, 1), ("A7", 1, 0)]
