from pyspark.sql import functions as F

from roadtally.functions.arith import guarded_rate, killed_flag, rounded_ratio
from roadtally.functions.text import field_float, field_int, hour_of, hour_text, time_pieces, whole_number


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_hour_of_edge_cases(spark):
    values = ["07:30", "7:5", "25:10", "0730", " 07:30", "xx:10", ":30", "", None, "7.5:00", "+7:00", "12:34:56"]
    assert _one_col(spark, values, hour_of) == [7, 7, 25, 730, 7, None, None, None, None, None, 7, 12]


def test_hour_text_keeps_blanks(spark):
    assert _one_col(spark, [" 07:30", "xx:10", ":30", "0730", None], hour_text) == [" 07", "xx", "", "0730", None]


def test_time_pieces_keep_empty_pieces(spark):
    got = _one_col(spark, ["07:30", "0730", ":30", "7:", None], time_pieces)
    assert got == [["07", "30"], ["0730"], ["", "30"], ["7", ""], None]


def test_whole_number(spark):
    values = ["105", " 12 ", "(1)", "-3", "+4", "1.0", "2147483647", "2147483648", "", None]
    assert _one_col(spark, values, whole_number) == [105, 12, None, -3, 4, None, 2147483647, None, None, None]


def test_field_int_is_strict(spark):
    values = ["1", "-1", " -1", "+1", "1.0", "#X", "", None]
    assert _one_col(spark, values, field_int) == [1, -1, None, None, None, None, None, None]


def test_field_float_rejects_decimal_comma(spark):
    got = _one_col(spark, ["48.85", "48,85", "0", "-1.5e2", "abc", None], field_float)
    assert got[1] is None and got[4] is None and got[5] is None
    assert abs(got[0] - 48.85) < 1e-5 and got[2] == 0.0 and got[3] == -150.0


def test_rounded_ratio_rounds_exact_ties_up(spark):
    df = spark.createDataFrame([(201, 200), (41, 40), (57, 200), (2300, 160), (1, 3), (0, 5), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b")).collect()]
    # 23 deaths in 160 accidents is 14.375 per 100, an exact tie that rounds up.
    assert got == [1.01, 1.03, 0.29, 14.38, 0.33, 0.0, None]


def test_guarded_rate(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (5, 2), (None, 4)], "n long, d long")
    assert [r[0] for r in df.select(guarded_rate("n", "d")).collect()] == [33.33, 0.0, 250.0, None]


def test_killed_flag(spark):
    df = spark.createDataFrame([(2,), (1,), (None,), (-1,)], "grav int")
    assert [r[0] for r in df.select(killed_flag("grav")).collect()] == [1, 0, 0, 0]
