"""Data-quality audits of cleaning: what it removes, what conflicts, what is orphaned.

Cleaning drops rows on purpose (missing ids, out-of-range codes, repeats).
These audits make every drop visible and countable.  Counts that combine a raw
and a cleaned table are built as a union of tagged partial counts followed by
one small aggregation, never by joining single-row results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.operators.aggregates import KEY
from roadtally.operators.cleaning import CLEAN_TABLES_SQL, is_valid, reject_reason
from roadtally.tables import SPECS, TABLE_ORDER


def row_count_audit(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Rows per table before and after cleaning: ``table_name, raw_rows, clean_rows``."""
    parts = []
    for name in TABLE_ORDER:
        parts.append(raw[name].agg(F.count(F.lit(1)).alias("raw_rows")).select(
            F.lit(name).alias("table_name"), "raw_rows", F.lit(0).cast("long").alias("clean_rows")))
        parts.append(clean[name].agg(F.count(F.lit(1)).alias("clean_rows")).select(
            F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("raw_rows"), "clean_rows"))
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.groupBy("table_name").agg(
        F.sum("raw_rows").cast("long").alias("raw_rows"), F.sum("clean_rows").cast("long").alias("clean_rows")
    )


ROW_COUNT_AUDIT_SQL = f"""{CLEAN_TABLES_SQL}
""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t})::BIGINT AS raw_rows, "
    f"(SELECT COUNT(*) FROM clean_{t})::BIGINT AS clean_rows"
    for t in TABLE_ORDER
)


def cleaning_rejects(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Raw rows removed by cleaning per table and reason (``null_key``, ``invalid``, ``duplicate``).

    A duplicate is a valid row that is not its key's survivor: valid rows
    minus cleaned rows.  For each table the reasons sum to raw minus clean rows.
    """
    parts = []
    for name in TABLE_ORDER:
        spec = SPECS[name]
        reason = F.coalesce(reject_reason(spec), F.lit("duplicate"))
        parts.append(raw[name].select(F.lit(name).alias("table_name"), reason.alias("reason"), F.lit(1).cast("long").alias("n")))
        parts.append(clean[name].select(F.lit(name).alias("table_name"), F.lit("duplicate").alias("reason"), F.lit(-1).cast("long").alias("n")))
    stacked = reduce(DataFrame.unionByName, parts)
    counted = stacked.groupBy("table_name", "reason").agg(F.sum("n").cast("long").alias("rows"))
    return counted.where(F.col("rows") > 0)


def _reject_sql(t: str) -> str:
    spec = SPECS[t]
    ranges = " AND ".join(f'"{c}" BETWEEN {lo} AND {hi}' for c, lo, hi in spec.ranges) or "TRUE"
    return (
        f"SELECT '{t}' AS table_name, CASE WHEN \"Num_Acc\" IS NULL THEN 'null_key' "
        f"WHEN NOT COALESCE({ranges}, FALSE) THEN 'invalid' ELSE 'duplicate' END AS reason, 1 AS n FROM {t} "
        f"UNION ALL SELECT '{t}', 'duplicate', -1 FROM clean_{t}"
    )


CLEANING_REJECTS_SQL = f"""{CLEAN_TABLES_SQL}
SELECT table_name, reason, SUM(n)::BIGINT AS rows FROM (
{" UNION ALL ".join(_reject_sql(t) for t in TABLE_ORDER)}
) GROUP BY table_name, reason HAVING SUM(n) > 0"""


def duplicate_conflicts(raw: dict[str, DataFrame]) -> DataFrame:
    """Keys whose valid raw rows take at least two distinct forms.

    ``table_name, Num_Acc, sub_key, versions``; ``sub_key`` is the second key
    part (NULL for tables keyed by the accident id alone).  Distinct forms are
    found by a distinct over whole rows, which spreads even a heavily repeated
    key over many tasks, then counted per key with a partial aggregate.
    """
    parts = []
    for name in TABLE_ORDER:
        spec = SPECS[name]
        forms = raw[name].select(*spec.columns).where(is_valid(spec)).distinct()
        sub = F.col(spec.key[1]) if len(spec.key) > 1 else F.lit(None).cast("string")
        versions = forms.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)
        parts.append(versions.select(F.lit(name).alias("table_name"), KEY, sub.alias("sub_key"), "versions"))
    return reduce(DataFrame.unionByName, parts)


def _conflict_sql(t: str) -> str:
    spec = SPECS[t]
    ranges = "".join(f' AND "{c}" BETWEEN {lo} AND {hi}' for c, lo, hi in spec.ranges)
    sub = f'"{spec.key[1]}"' if len(spec.key) > 1 else "CAST(NULL AS VARCHAR)"
    keys = ", ".join(f'"{k}"' for k in spec.key)
    return (
        f"SELECT '{t}' AS table_name, \"Num_Acc\", {sub} AS sub_key, COUNT(*)::BIGINT AS versions "
        f"FROM (SELECT DISTINCT * FROM {t} WHERE \"Num_Acc\" IS NOT NULL{ranges}) GROUP BY {keys} HAVING COUNT(*) >= 2"
    )


DUPLICATE_CONFLICTS_SQL = " UNION ALL ".join(_conflict_sql(t) for t in TABLE_ORDER)


def orphan_rows(clean: dict[str, DataFrame]) -> DataFrame:
    """Cleaned places, vehicles and persons whose accident is not a cleaned accident.

    Rows are first counted per accident id (map-side combine), so the
    anti-join sees one row per id however many rows an id holds.
    """
    known = clean["accidents"].select(KEY)
    parts = []
    for name in ("places", "vehicles", "persons"):
        per_id = clean[name].groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
        orphans = per_id.join(known, KEY, "left_anti")
        parts.append(orphans.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_ids"),
        ).select(F.lit(name).alias("table_name"), "orphan_rows", "orphan_ids"))
    return reduce(DataFrame.unionByName, parts)


ORPHAN_ROWS_SQL = f"""{CLEAN_TABLES_SQL}
""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS orphan_rows, COUNT(DISTINCT \"Num_Acc\")::BIGINT AS orphan_ids "
    f"FROM clean_{t} WHERE \"Num_Acc\" NOT IN (SELECT \"Num_Acc\" FROM clean_accidents)"
    for t in ("places", "vehicles", "persons")
)


def silver_partition_profile(clean: dict[str, DataFrame]) -> DataFrame:
    """Rows per partition value of the two partitioned Silver tables."""
    parts = []
    for name in ("accidents", "persons"):
        col = SPECS[name].partition_column
        counts = clean[name].groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(
            F.lit(name).alias("table_name"), F.lit(col).alias("partition_column"),
            F.col(col).cast("int").alias("partition_value"), "rows"))
    return reduce(DataFrame.unionByName, parts)


SILVER_PARTITION_PROFILE_SQL = f"""{CLEAN_TABLES_SQL}
SELECT 'accidents' AS table_name, 'mois' AS partition_column, mois AS partition_value, COUNT(*)::BIGINT AS rows
FROM clean_accidents GROUP BY mois
UNION ALL
SELECT 'persons', 'grav', grav, COUNT(*)::BIGINT FROM clean_persons GROUP BY grav"""


def late_records(clean: dict[str, DataFrame]) -> DataFrame:
    """Cleaned accidents whose recorded year is not the year their id starts with.

    Accident ids begin with the year of the delivery; a record of December of
    the year before, delivered late, keeps its own year in ``an`` and would
    otherwise be counted with the delivery's December in month reports.  A
    missing year counts too.  ``dep, id_year, an, nb_accidents``, most first.
    """
    acc = clean["accidents"].withColumn("id_year", F.substring(KEY, 1, 4).try_cast("int"))
    late = acc.where(F.col("an").isNull() | ~F.col("an").eqNullSafe(F.col("id_year")))
    return (
        late.groupBy("dep", "id_year", "an")
        .agg(F.count(F.lit(1)).alias("nb_accidents"))
        .orderBy(F.desc("nb_accidents"), F.asc_nulls_first("dep"), F.asc_nulls_first("an"), F.asc_nulls_first("id_year"))
    )


LATE_RECORDS_SQL = f"""{CLEAN_TABLES_SQL}
SELECT dep, TRY_CAST(substr("Num_Acc", 1, 4) AS INTEGER) AS id_year, an, COUNT(*)::BIGINT AS nb_accidents
FROM clean_accidents
WHERE an IS NULL OR an IS DISTINCT FROM TRY_CAST(substr("Num_Acc", 1, 4) AS INTEGER)
GROUP BY ALL ORDER BY nb_accidents DESC, dep NULLS FIRST, an NULLS FIRST, id_year NULLS FIRST"""


def raw_key_cardinality_approx(raw: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL accident ids per raw table (HyperLogLog++ sketch)."""
    parts = [
        raw[name].agg(F.approx_count_distinct(KEY, rsd).cast("double").alias("distinct_ids"))
        .select(F.lit(name).alias("table_name"), "distinct_ids")
        for name in TABLE_ORDER
    ]
    return reduce(DataFrame.unionByName, parts)
