"""Expressions and deduplication against plain-Python versions, on generated inputs.

Each test batches all generated cases into one DataFrame, so Spark runs once.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from roadtally.functions.arith import rounded_ratio
from roadtally.functions.text import field_int, hour_of, whole_number
from roadtally.operators.dedup import keep_first

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _half_up(a: int, b: int) -> float:
    return math.floor(Fraction(a, b) * 100 + Fraction(1, 2)) / 100


def _as_int(text: str | None, pattern: str) -> int | None:
    if text is None or not re.fullmatch(pattern, text):
        return None
    value = int(text)
    return value if INT_MIN <= value <= INT_MAX else None


def _hour(text: str | None) -> int | None:
    if text is None:
        return None
    return _as_int(text.split(":", 1)[0].strip(" "), r"[+-]?[0-9]+")


def test_rounded_ratio_matches_exact_rounding(spark):
    rng = random.Random(11)
    cases = [(rng.randrange(0, 10**9), rng.randrange(1, 10**6)) for _ in range(400)]
    # Exact ties of the form k/200 and k/8.
    cases += [(k, 200) for k in range(0, 1000, 7)] + [(k, 8) for k in range(0, 200)]
    df = spark.createDataFrame(cases, "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b")).collect()]
    assert got == [_half_up(a, b) for a, b in cases]


def test_text_parsers_match_python(spark):
    rng = random.Random(5)
    alphabet = "0123456789:  x+-."
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 8))) for _ in range(600)]
    texts += ["2147483647", "2147483648", "-2147483648", "-2147483649", " 12 ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(hour_of("t"), whole_number("t"), field_int("t")).collect()
    for text, (hour, whole, strict) in zip(texts, rows):
        assert hour == _hour(text), text
        assert whole == _as_int(text.strip(" ") if text is not None else None, r"[+-]?[0-9]+"), text
        assert strict == _as_int(text, r"-?[0-9]+"), text


def test_keep_first_matches_brute_force(spark):
    rng = random.Random(3)

    def maybe(values):
        return rng.choice(values + [None])

    rows = [(maybe(["a", "b", "c"]), maybe(["x", "y"]), maybe([1, 2, 3]), maybe(["p", "q", "é"])) for _ in range(500)]
    df = spark.createDataFrame(rows, "k1 string, k2 string, v int, s string")
    got = Counter(tuple(r) for r in keep_first(df, ["k1", "k2"]).collect())

    groups = defaultdict(list)
    for r in rows:
        groups[(r[0], r[1])].append(r)

    def order(row):
        return tuple((v is None, v if v is not None else 0) for v in row[2:])

    assert got == Counter(min(g, key=order) for g in groups.values())


def test_hot_key_survives_partial_aggregation(spark):
    # One key holds most rows, spread over many input partitions.
    rows = [("hot", i % 97, f"t{i % 13}") for i in range(20000)] + [("cold", 5, "z")]
    df = spark.createDataFrame(rows, "k string, v int, s string").repartition(16)
    got = {r["k"]: (r["v"], r["s"]) for r in keep_first(df, ["k"]).collect()}
    assert got == {"hot": (0, "t0"), "cold": (5, "z")}
    assert df.where(F.col("k") == "hot").count() == 20000
