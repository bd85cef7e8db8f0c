"""Who is hurt in accidents, how badly, and what that depends on."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.arith import killed_flag
from roadtally.operators.aggregates import KEY
from roadtally.operators.cleaning import CLEAN_TABLES_SQL
from roadtally.session import new_work_dir
from roadtally.sources.parquet import read_table, write_table
from roadtally.tables import KILLED

PEDESTRIAN = 3
# What the risk of death may depend on: weather, lighting, road category and road-user category.
RISK_FACTORS = ("atm", "lum", "catr", "catu")
# Twice the penalty on squared coefficients, which keeps rare levels near the average.
PENALTY = 0.0001
# Text of a missing level.
MISSING = "missing"
# What predictions of serious injury rest on, from the most telling down, and the cases that each step is smoothed with.
INJURY_FACTORS = ("catu", "catr", "agg", "lum", "col")
SMOOTHING = 200.0


def _measures(persons: Column | None = None, killed: Column | None = None) -> list[Column]:
    count = F.count(F.lit(1)) if persons is None else F.sum(persons)
    return [count.cast("long").alias("nb_victimes"), F.sum(killed_flag("grav") if killed is None else killed).cast("long").alias("nb_tues")]


def collision_matrix(accidents: DataFrame, vehicles: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons and deaths by the category of their own vehicle and of the other one in the collision.

    Only the number of an accident's vehicles matters unless there are two at
    most, so each accident keeps the count, its first and its last vehicle.
    What is other than one's own follows from these, without combinations of
    vehicles and persons.  Persons are added up by vehicle first.
    """
    walking = F.coalesce(F.col("catu") == PEDESTRIAN, F.lit(False))
    own_id = F.when(~walking, F.col("id_vehicule"))
    aboard = persons.groupBy(KEY, walking.alias("walking"), own_id.alias("own_id")).agg(*_measures())
    vehicle = F.struct("id_vehicule", "catv")
    involved = vehicles.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), F.min(vehicle).alias("first"), F.max(vehicle).alias("last"))
    own = vehicles.select(KEY, F.col("id_vehicule").alias("own_id"), "catv", F.lit(True).alias("found"))
    joined = aboard.join(accidents.select(KEY), KEY, "left_semi").join(own, [KEY, "own_id"], "left").join(involved, KEY, "left")
    others = F.coalesce("n", F.lit(0)) - F.when(F.col("walking"), 0).otherwise(1)
    known = F.col("walking") | F.coalesce("found", F.lit(False))
    # With one's own vehicle first, the other is last; a pedestrian's only one is both.
    other = F.when(F.col("first.id_vehicule") == F.col("own_id"), F.col("last.catv")).otherwise(F.col("first.catv"))
    return joined.groupBy(
        F.when(F.col("walking"), "pedestrian").otherwise("occupant").alias("road_user"), "catv",
        F.when(known, F.when(others == 0, "none").when(others == 1, "one").otherwise("several")).alias("others"),
        F.when(known & (others == 1), other).alias("other_catv"),
    ).agg(*_measures(F.col("nb_victimes"), F.col("nb_tues")))


COLLISION_MATRIX_SQL = f"""{CLEAN_TABLES_SQL},
cases AS (
  SELECT p.*, p.catu IS NOT DISTINCT FROM 3 AS walking, v.catv, v."Num_Acc" IS NOT NULL AS found,
         (SELECT COUNT(*) FROM clean_vehicles o WHERE o."Num_Acc" = p."Num_Acc") AS n
  FROM clean_persons p JOIN clean_accidents a ON a."Num_Acc" = p."Num_Acc"
  LEFT JOIN clean_vehicles v ON v."Num_Acc" = p."Num_Acc" AND v.id_vehicule = p.id_vehicule AND p.catu IS DISTINCT FROM 3),
counted AS (
  SELECT *, CASE WHEN walking THEN n WHEN found THEN n - 1 END AS nb_others FROM cases)
SELECT CASE WHEN walking THEN 'pedestrian' ELSE 'occupant' END AS road_user, catv,
       CASE WHEN nb_others = 0 THEN 'none' WHEN nb_others = 1 THEN 'one' WHEN nb_others > 1 THEN 'several' END AS others,
       CASE WHEN nb_others = 1 THEN (
         SELECT MAX(o.catv) FROM clean_vehicles o
         WHERE o."Num_Acc" = c."Num_Acc" AND (c.walking OR o.id_vehicule IS DISTINCT FROM c.id_vehicule)) END AS other_catv,
       COUNT(*)::BIGINT AS nb_victimes, COUNT(*) FILTER (WHERE grav = 2)::BIGINT AS nb_tues
FROM counted c GROUP BY ALL"""


def death_risk_factors(accidents: DataFrame, places: DataFrame, persons: DataFrame) -> DataFrame:
    """How much each level of each risk factor changes the odds of death, the others held equal.

    A penalised logistic regression with one coefficient per level.  Persons
    with equal levels and outcome are one weighted row, so what is fitted again
    and again is as short as the list of combinations.  Odds ratios are NULL
    if nobody or everybody died.
    """
    cases = accidents.select(KEY, "atm", "lum").join(places.select(KEY, "catr"), KEY).join(
        persons.groupBy(KEY, "catu", (F.col("grav") == KILLED).alias("killed")).agg(F.count(F.lit(1)).alias("n")), KEY
    )
    grouped = cases.groupBy(*RISK_FACTORS, F.col("killed").cast("double").alias("killed")).agg(F.sum("n").cast("double").alias("n"))
    path = new_work_dir(grouped.sparkSession, "risk-cases")
    write_table(grouped, path)
    grouped = read_table(grouped.sparkSession, path, grouped.schema)

    level = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in RISK_FACTORS])).alias("l")
    levels = grouped.select(level, "n", "killed").groupBy("l.factor", "l.level").agg(
        F.sum("n").cast("long").alias("nb_victimes"), F.sum(F.col("n") * F.col("killed")).cast("long").alias("nb_tues")
    )
    if grouped.select("killed").distinct().count() < 2:
        return levels.withColumn("odds_ratio", F.lit(None).cast("double"))

    texts = grouped.select("n", "killed", *[F.coalesce(F.col(f).cast("string"), F.lit(MISSING)).alias(f) for f in RISK_FACTORS])
    numbers, vectors = [f"{f}_number" for f in RISK_FACTORS], [f"{f}_vector" for f in RISK_FACTORS]
    indexer = StringIndexer(inputCols=list(RISK_FACTORS), outputCols=numbers, stringOrderType="alphabetAsc").fit(texts)
    numbered = indexer.transform(texts)
    # An encoder needs two levels; one level alone has no effect.
    several = [i for i, labels in enumerate(indexer.labelsArray) if len(labels) > 1]
    odds = [(f, labels[0], 0.0) for f, labels in zip(RISK_FACTORS, indexer.labelsArray) if len(labels) == 1]
    if several:
        encoder = OneHotEncoder(inputCols=[numbers[i] for i in several], outputCols=[vectors[i] for i in several], dropLast=False)
        encoded = encoder.fit(numbered).transform(numbered)
        rows = VectorAssembler(inputCols=[vectors[i] for i in several], outputCol="features").transform(encoded)
        regression = LogisticRegression(labelCol="killed", weightCol="n", regParam=PENALTY, standardization=False, maxIter=500, tol=1e-12)
        coefficients = iter(regression.fit(rows).coefficients)
        odds += [(RISK_FACTORS[i], label, float(next(coefficients))) for i in several for label in indexer.labelsArray[i]]
    fitted = grouped.sparkSession.createDataFrame(odds, "of string, at string, coefficient double")
    same = (F.col("factor") == F.col("of")) & (F.coalesce(F.col("level").cast("string"), F.lit(MISSING)) == F.col("at"))
    return levels.join(fitted, same).select("factor", "level", "nb_victimes", "nb_tues", F.exp("coefficient").alias("odds_ratio"))


def serious_injury_prediction(cases: DataFrame, learned: Column) -> DataFrame:
    """Probability that each case not ``learned`` from is serious, from the share among those that are.

    ``cases`` have a boolean ``serious`` and the columns of ``INJURY_FACTORS``.
    The share among all is refined by one factor after another.  Each step
    weighs the share among equal cases by their number against the step
    before, so rare combinations stay close to common ones, and one never seen
    keeps the last share known.
    """
    counts = cases.where(learned).groupBy(*INJURY_FACTORS).agg(F.count(F.lit(1)).alias("c"), F.count_if("serious").alias("s"))
    path = new_work_dir(cases.sparkSession, "injury-counts")
    write_table(counts, path)
    counts = read_table(cases.sparkSession, path, counts.schema)
    total, serious = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.coalesce(F.sum("s"), F.lit(0))).first()

    combined = cases.where(~learned).select(*INJURY_FACTORS).distinct().withColumn("probability", F.lit((serious + 1) / (total + 2)))
    for depth in range(1, len(INJURY_FACTORS) + 1):
        known = INJURY_FACTORS[:depth]
        step = counts.groupBy(*[F.col(f).alias(f"_{f}") for f in known]).agg(F.sum("c").alias("_c"), F.sum("s").alias("_s"))
        same = [F.col(f).eqNullSafe(F.col(f"_{f}")) for f in known]
        refined = (F.coalesce("_s", F.lit(0)) + F.col("probability") * SMOOTHING) / (F.coalesce("_c", F.lit(0)) + SMOOTHING)
        combined = combined.join(step, same, "left").select(*INJURY_FACTORS, refined.alias("probability"))
    rates = combined.withColumnsRenamed({f: f"_{f}" for f in INJURY_FACTORS})
    # Combinations of codes are far fewer than cases.
    joined = cases.where(~learned).join(rates, [F.col(f).eqNullSafe(F.col(f"_{f}")) for f in INJURY_FACTORS])
    return joined.select(*cases.columns, "probability")


def injury_cases(accidents: DataFrame, places: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons of cleaned accidents with the month, whether the injury is serious, and what predictions rest on."""
    serious = F.col("grav").isin(2, 3).alias("serious")
    return (
        persons.select(KEY, "id_usager", "catu", serious)
        .join(accidents.select(KEY, "mois", "agg", "lum", "col"), KEY)
        .join(places.select(KEY, "catr"), KEY, "left")
    )
