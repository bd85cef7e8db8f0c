"""Patterns among accidents and risks of persons, against direct computations.  All rows are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np

from roadtally.plans import patterns, risks

from .test_deliveries import frame


def test_pairs_match_a_comparison_of_all_records(spark):
    draw = random.Random(1)
    rows = [(f"{i:03}", draw.randrange(0, 60), 45 + draw.randrange(0, 40) / 2000, draw.randrange(-20, 20) / 2000) for i in range(400)]
    want = {
        (a[0], b[0], abs(a[1] - b[1])) for a, b in itertools.combinations(rows, 2)
        if abs(a[1] - b[1]) <= 10 and abs(a[2] - b[2]) <= 0.005 and abs(a[3] - b[3]) <= 0.005
    }
    found = patterns.recorded_twice(spark.createDataFrame(rows, "Num_Acc string, moment long, lat double, long double")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_moments_and_positions(spark):
    times = [(2023, 12, 31, "23:55"), (2024, 1, 1, " 0:05 "), (2024, 2, 30, "10:00"), (2024, 2, 29, "24:00"), (2024, 2, 29, "0730"), (2024, 2, 29, None), (None, 2, 29, "10:00")]
    given = [{"Num_Acc": str(i), "an": a, "mois": m, "jour": d, "hrmn": t, "lat": 1.0, "long": 2.0} for i, (a, m, d, t) in enumerate(times)]
    places = [(0.0, 0.0), (float("nan"), 1.0), (91.0, 1.0), (1.0, -181.0), (None, 1.0), (0.0, 1.0)]
    given += [{"Num_Acc": f"p{i}", "an": 2024, "mois": 1, "jour": 1, "hrmn": "1:1", "lat": a, "long": b} for i, (a, b) in enumerate(places)]
    found = {r.Num_Acc: r.moment for r in patterns.locatable_records(frame(spark, "accidents", *given)).collect()}
    assert found.keys() == {"0", "1", "p5"} and found["1"] - found["0"] == 10


def test_combinations_match_all_subsets(spark):
    draw = random.Random(2)
    accidents = [{"Num_Acc": str(i), **{c: draw.choice([1, 2, -1, None]) for c in patterns.ACCIDENT_CONDITIONS}} for i in range(300)]
    places = [{"Num_Acc": str(i), **{c: draw.choice([3, 4]) for c in patterns.PLACE_CONDITIONS}} for i in range(0, 300, 2)]
    killed = {str(i) for i in range(300) if draw.random() < 0.2}
    persons = [{"Num_Acc": i, "id_usager": u, "grav": 2} for i in killed for u in "ab"] + [{"Num_Acc": "1", "id_usager": "c", "grav": 4}]
    of_place, counts, deadly = {p["Num_Acc"]: p for p in places}, Counter(), Counter()
    for a in accidents:
        row = a | of_place.get(a["Num_Acc"], {})
        has = [f"{c}={row[c]}" for c in (*patterns.ACCIDENT_CONDITIONS, *patterns.PLACE_CONDITIONS) if row.get(c) not in (None, -1)]
        for size in range(1, len(has) + 1):
            for part in itertools.combinations(has, size):
                counts[" & ".join(part)] += 1
                deadly[" & ".join(part)] += a["Num_Acc"] in killed
    want = {c: (counts[c], k, round(k / counts[c] * 300 / len(killed), 9)) for c, k in deadly.items() if k * 10 >= len(killed)}
    tables = [frame(spark, name, *rows) for name, rows in (("accidents", accidents), ("places", places), ("persons", persons))]
    found = patterns.deadly_combinations(*tables, least_share=10).collect()
    assert len(found) == len(want) and {r.combination: (r.nb_accidents, r.nb_deadly, round(r.lift, 9)) for r in found} == want
    assert patterns.deadly_combinations(*tables[:2], tables[2].limit(0)).count() == 0


def risk_tables(spark, n, death):
    draw = random.Random(3)
    accidents = [{"Num_Acc": str(i), "atm": draw.choice([1, 2, None]), "lum": 1} for i in range(n)]
    places = [{"Num_Acc": str(i), "catr": draw.choice([1, 3, 4])} for i in range(n)]
    persons = [{"Num_Acc": str(i), "id_usager": u, "catu": c, "grav": death(accidents[i], places[i], c, draw)} for i in range(n) for u, c in (("a", 1), ("b", draw.choice([2, 3])))]
    return accidents, places, persons, [frame(spark, name, *rows) for name, rows in (("accidents", accidents), ("places", places), ("persons", persons))]


def test_odds_ratios_match_a_direct_solution(spark):
    def death(accident, place, catu, draw):
        return 2 if draw.random() < 0.05 + 0.2 * (catu == 3) + 0.1 * (place["catr"] == 1) else 1

    accidents, places, persons, tables = risk_tables(spark, 800, death)
    found = {(r.factor, r.level): r for r in risks.death_risk_factors(*tables).collect()}
    levels = sorted(found, key=str)
    cases = [{("atm", accidents[i]["atm"]), ("lum", 1), ("catr", places[i]["catr"]), ("catu", p["catu"])} for p in persons for i in [int(p["Num_Acc"])]]
    x = np.array([[1.0, *(level in case for level in levels)] for case in cases])
    y, beta, penalty = np.array([p["grav"] == 2 for p in persons], float), np.zeros(len(levels) + 1), np.diag([0.0, *[0.0001] * len(levels)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + penalty, x.T @ (p - y) / len(y) + penalty @ beta)
    for level, want in zip(levels, np.exp(beta[1:])):
        assert abs(found[level].odds_ratio / want - 1) < 0.01
        assert found[level].nb_victimes == sum(level in case for case in cases)
    unhurt = [tables[0], tables[1], tables[2].where("grav = 1")]
    assert {r.odds_ratio for r in risks.death_risk_factors(*unhurt).collect()} == {None}


def test_predictions_are_probabilities_and_beat_the_average(spark):
    def death(accident, place, catu, draw):
        return 3 if draw.random() < (0.6 if catu == 3 else 0.2 if place["catr"] == 1 else 0.05) else 1

    accidents, _, _, tables = risk_tables(spark, 3000, death)
    months = frame(spark, "accidents", *[a | {"mois": i % 12 + 1} for i, a in enumerate(accidents)])
    cases = risks.injury_cases(months, tables[1], tables[2])
    found = risks.serious_injury_prediction(cases, cases.mois <= 9).collect()
    assert len(found) == 1500 and {r.mois for r in found} == {10, 11, 12}
    assert all(0 < r.probability < 1 for r in found)

    def loss(probability):
        return -sum(math.log(probability(r) if r.serious else 1 - probability(r)) for r in found) / len(found)

    share = sum(r.serious for r in found) / len(found)
    assert loss(lambda r: r.probability) < 0.9 * loss(lambda r: share)
