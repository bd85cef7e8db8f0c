"""Where, when and in what circumstances accidents stand out, and which were recorded twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.operators.aggregates import KEY
from roadtally.operators.cleaning import CLEAN_TABLES_SQL
from roadtally.session import new_work_dir
from roadtally.sources.parquet import read_table, write_table

# Side of a hotspot cell: a tenth of a degree.
CELLS_PER_DEGREE = 10
# An unusual month has at least this many accidents expected, and deviates by more standard deviations than this.
LEAST_EXPECTED, UNUSUAL_Z = 5, 3
# Circumstances that combinations are made of, of the accident and of its place, in the order in which they are named.
ACCIDENT_CONDITIONS = ("lum", "agg", "int", "atm", "col")
PLACE_CONDITIONS = ("catr", "surf", "plan")
# Part of the deadly accidents that a combination must have, in percent.
LEAST_DEADLY_SHARE = 1
# Two records are of one accident if they lie no further apart than this, in minutes and in degrees.
SAME_MINUTES, SAME_DEGREES = 10, 0.005


def known_position() -> Column:
    """``lat`` and ``long`` are a place on earth, and not the 0, 0 of an unknown one."""
    return (F.abs("lat") <= 90) & (F.abs("long") <= 180) & ~((F.col("lat") == 0) & (F.col("long") == 0))


def accident_hotspots(accidents: DataFrame) -> DataFrame:
    """Accidents per square of 0.1 degree, with the Getis-Ord Gi* statistic over each square and its neighbours.

    Each square adds its accidents to the up to nine blocks that it lies in, so
    neighbours meet by key and no pairs of squares are compared.
    """
    # The product of a 32-bit float and 10 is exact in 64 bits.
    cell = [F.floor(F.col(c).cast("double") * CELLS_PER_DEGREE).cast("int").alias(f"cell_{c}") for c in ("lat", "long")]
    cells = accidents.where(known_position()).select(*cell).groupBy("cell_lat", "cell_long").agg(F.count(F.lit(1)).alias("nb_accidents"))
    wide = F.col("nb_accidents").cast("decimal(19,0)")
    n, total, squares = cells.agg(F.count(F.lit(1)), F.sum("nb_accidents"), F.sum((wide * wide).cast("decimal(38,0)"))).first()
    # n squared times the variance, in whole numbers.
    spread = n * int(squares or 0) - (total or 0) ** 2

    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    near = cells.withColumn("i", F.explode(steps)).withColumn("j", F.explode(steps))
    blocks = near.groupBy((F.col("cell_lat") + F.col("i")).alias("cell_lat"), (F.col("cell_long") + F.col("j")).alias("cell_long")).agg(
        F.count(F.lit(1)).alias("k"), F.sum("nb_accidents").alias("t"), F.max(F.when((F.col("i") == 0) & (F.col("j") == 0), F.col("nb_accidents"))).alias("nb_accidents")
    )
    k, t = F.col("k").cast("double"), F.col("t").cast("double")
    deviation = F.sqrt(F.lit(float(spread)) * (k * n - k * k) / max(n - 1, 1))
    z = F.when(deviation > 0, F.round((t * n - k * float(total or 0)) / deviation, 2))
    # Squares without accidents have gathered neighbours too, but aren't in the result.
    return blocks.where("nb_accidents IS NOT NULL").select("cell_lat", "cell_long", "nb_accidents", z.alias("z_score"))


ACCIDENT_HOTSPOTS_SQL = f"""{CLEAN_TABLES_SQL},
cells AS (
  SELECT CAST(floor(lat::DOUBLE * 10) AS INTEGER) AS cell_lat, CAST(floor(long::DOUBLE * 10) AS INTEGER) AS cell_long, COUNT(*)::BIGINT AS nb_accidents
  FROM clean_accidents WHERE abs(lat) <= 90 AND abs(long) <= 180 AND NOT (lat = 0 AND long = 0) GROUP BY 1, 2),
overall AS (SELECT COUNT(*)::DOUBLE AS n, AVG(nb_accidents) AS m, stddev_pop(nb_accidents) AS s FROM cells),
blocks AS (
  SELECT c.cell_lat, c.cell_long, c.nb_accidents, COUNT(*)::DOUBLE AS k, SUM(o.nb_accidents)::DOUBLE AS t
  FROM cells c JOIN cells o ON o.cell_lat BETWEEN c.cell_lat - 1 AND c.cell_lat + 1 AND o.cell_long BETWEEN c.cell_long - 1 AND c.cell_long + 1
  GROUP BY ALL)
SELECT cell_lat, cell_long, nb_accidents,
       CASE WHEN n > 1 AND s > 0 AND n > k THEN round((t - k * m) / (s * sqrt((n * k - k * k) / (n - 1))), 2) END AS z_score
FROM blocks, overall"""


def unusual_department_months(accidents: DataFrame) -> DataFrame:
    """Accidents per department and month of the year, with those expected from the department's and the month's size.

    Every department has all twelve months; the counts of single months are
    added up once, and everything else follows from them.
    """
    months = F.create_map(*[c for m in range(1, 13) for c in (F.lit(m), F.count_if(F.col("mois") == m))])
    per_dep = accidents.groupBy("dep").agg(F.count(F.lit(1)).alias("d"), months.alias("months"))
    season = accidents.groupBy("mois").agg(F.count(F.lit(1)).alias("m"))
    all_months = accidents.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("mois")).join(season, "mois", "left")
    sizes = {r.mois: r.m or 0 for r in all_months.collect()}
    n = float(sum(sizes.values()))
    m = F.element_at(F.create_map(*[F.lit(v) for item in sizes.items() for v in item]), F.col("mois")).cast("double")
    d = F.col("d").cast("double")
    expected = d * m / n if n else F.lit(None).cast("double")
    deviation = F.sqrt(F.col("expected") * (1 - d / max(n, 1)) * (1 - m / max(n, 1)))
    z = F.when(deviation > 0, (F.col("nb_accidents") - F.col("expected")) / deviation)
    grid = per_dep.select("dep", "d", F.explode("months").alias("mois", "nb_accidents")).withColumn("expected", expected)
    unusual = F.coalesce((F.col("expected") >= LEAST_EXPECTED) & (F.abs(z) > UNUSUAL_Z), F.lit(False))
    return grid.select("dep", "mois", "nb_accidents", "expected", F.round(z, 2).alias("z_score"), unusual.alias("unusual"))


UNUSUAL_DEPARTMENT_MONTHS_SQL = f"""{CLEAN_TABLES_SQL},
deps AS (SELECT dep, COUNT(*)::DOUBLE AS d FROM clean_accidents GROUP BY dep),
months AS (SELECT m.mois, COUNT(a.mois)::DOUBLE AS m FROM range(1, 13) m(mois) LEFT JOIN clean_accidents a ON a.mois = m.mois GROUP BY m.mois),
cases AS (SELECT dep, mois, COUNT(*) AS c FROM clean_accidents GROUP BY dep, mois),
total AS (SELECT SUM(d) AS n FROM deps),
grid AS (
  SELECT deps.dep, months.mois, COALESCE(c, 0)::BIGINT AS nb_accidents, d * m / n AS expected, sqrt(d * m / n * (1 - d / n) * (1 - m / n)) AS s
  FROM deps CROSS JOIN months CROSS JOIN total LEFT JOIN cases ON cases.dep IS NOT DISTINCT FROM deps.dep AND cases.mois = months.mois)
SELECT dep, CAST(mois AS INTEGER) AS mois, nb_accidents, expected,
       CASE WHEN s > 0 THEN round((nb_accidents - expected) / s, 2) END AS z_score,
       COALESCE(expected >= 5 AND s > 0 AND abs((nb_accidents - expected) / s) > 3, FALSE) AS unusual
FROM grid"""


def deadly_combinations(accidents: DataFrame, places: DataFrame, persons: DataFrame, least_share: int = LEAST_DEADLY_SHARE) -> DataFrame:
    """Combinations of circumstances that ``least_share`` percent of the deadly accidents have, with their lift.

    Lift is how much larger the deadly share is among accidents with the
    combination than among all.  A part of a combination is at least as
    frequent, so conditions that are too rare alone are left out first.
    Accidents alike in the others are then added up, and only their sums are
    grouped by every set of columns.
    """
    conditions = (*ACCIDENT_CONDITIONS, *PLACE_CONDITIONS)
    spark, path = accidents.sparkSession, new_work_dir(accidents.sparkSession, "conditions")
    killed = persons.where("grav = 2").select(KEY).distinct().withColumn("deadly", F.lit(1))
    cases = (
        accidents.select(KEY, *ACCIDENT_CONDITIONS).join(places.select(KEY, *PLACE_CONDITIONS), KEY, "left").join(killed, KEY, "left")
        .groupBy(*[F.nullif(F.col(c), F.lit(-1)).alias(c) for c in conditions])
        .agg(F.count(F.lit(1)).alias("n"), F.count("deadly").alias("k"))
    )
    write_table(cases, path)
    cases = read_table(spark, path, cases.schema)
    total, deadly = cases.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("k"), F.lit(0))).first()
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("code")) for c in conditions])).alias("c")
    singles = cases.select(pairs, "k").where("c.code IS NOT NULL").groupBy("c").agg(F.sum("k").alias("k"))
    common: dict[str, list[int]] = {c: [] for c in conditions}
    for row in singles.where((F.col("k") * 100 >= deadly * least_share) & (F.col("k") > 0)).collect():
        common[row.c.name].append(row.c.code)
    kept = [F.when(F.col(c).isin(common[c]), F.col(c)).alias(c) for c in conditions]
    merged = cases.select(*kept, "n", "k").groupBy(*conditions).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    # A grouped column without a condition is no combination of its own; grouping is 1 for columns that are summed over.
    named = [F.when(F.grouping(c) == 0, F.coalesce(F.concat(F.lit(f"{c}="), F.col(c).cast("string")), F.lit(""))).alias(f"_{c}") for c in conditions]
    sums = merged.cube(*conditions).agg(F.sum("n").alias("nb_accidents"), F.sum("k").alias("nb_deadly"), *named)
    parts = F.filter(F.array(*[f"_{c}" for c in conditions]), lambda part: part.isNotNull())
    found = sums.where((F.col("nb_deadly") * 100 >= deadly * least_share) & (F.col("nb_deadly") > 0)).withColumn("parts", parts)
    share = deadly / total if total else 1.0
    return found.where((F.size("parts") > 0) & ~F.array_contains("parts", "")).select(
        F.array_join("parts", " & ").alias("combination"), "nb_accidents", "nb_deadly",
        (F.col("nb_deadly") / F.col("nb_accidents") / F.lit(share)).alias("lift"),
    )


def accident_moment() -> Column:
    """Minutes since 1970 of an accident, or NULL if its day or time isn't real."""
    hour, minute = (F.regexp_extract(F.trim("hrmn"), "^([0-9]{1,2}):([0-9]{1,2})$", i).try_cast("int") for i in (1, 2))
    day = F.format_string("%04d-%02d-%02d", "an", "mois", "jour").try_cast("date")
    real = hour.between(0, 23) & minute.between(0, 59) & F.col("an").between(1, 9999)
    return F.when(real, F.unix_date(day).cast("long") * 1440 + hour * 60 + minute)


def recorded_twice(records: DataFrame, minutes: int = SAME_MINUTES, degrees: float = SAME_DEGREES) -> DataFrame:
    """Pairs of ``records`` (Num_Acc, moment, lat, long) that lie at most ``minutes`` and ``degrees`` apart.

    Space and time are cut into boxes twice as wide as that, so what lies near
    a record is in at most eight of them.  Each record looks into these, and
    every pair is found once, from its lesser id.
    """

    def boxes(column: str, reach: float) -> Column:
        around = [F.floor((F.col(column) + side * reach * 1.0001) / (2.001 * reach)) for side in (-1, 1)]
        return F.array_distinct(F.array(*around))

    reach = {"moment": float(minutes), "lat": degrees, "long": degrees}
    own = records.select(F.col(KEY).alias("Num_Acc_2"), *[F.col(c).alias(f"{c}_2") for c in reach], *[F.floor(F.col(c) / (2.001 * r)).alias(f"box_{c}") for c, r in reach.items()])
    looking = records.select(F.col(KEY).alias("Num_Acc_1"), *reach, *[boxes(c, r).alias(f"box_{c}") for c, r in reach.items()])
    for c in reach:
        looking = looking.withColumn(f"box_{c}", F.explode(f"box_{c}"))
    pairs = looking.join(own, [f"box_{c}" for c in reach]).where("Num_Acc_1 < Num_Acc_2")
    apart = F.abs(F.col("moment") - F.col("moment_2"))
    near = (apart <= minutes) & (F.abs(F.col("lat") - F.col("lat_2")) <= degrees) & (F.abs(F.col("long") - F.col("long_2")) <= degrees)
    return pairs.where(near).select("Num_Acc_1", "Num_Acc_2", apart.cast("int").alias("minutes"))


def locatable_records(accidents: DataFrame) -> DataFrame:
    """Cleaned accidents with a known position and moment, as ``recorded_twice`` compares them."""
    placed = accidents.where(known_position()).select("*", accident_moment().alias("moment")).where("moment IS NOT NULL")
    return placed.withColumn("lat", F.col("lat").cast("double")).withColumn("long", F.col("long").cast("double"))
