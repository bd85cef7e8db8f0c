"""The layered run: raw tables or delivered lines to Silver to Gold.

* Silver holds the four cleaned tables as Parquet, accidents split by month
  and persons by injury code.
* The accident summary, one row per accident, is stored with them.
* Gold holds the five report tables, which are computed from the summary.

Every write replaces its whole target, so rerunning a job after a stop part
way ends in the same state as one uninterrupted run.  Silver is read back with
the declared schemas before Gold is computed, which also cuts the lineage:
Gold never recomputes cleaning.  Returned summaries are lazy DataFrames over
the written tables.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators.cleaning import CLEAN_TABLES_SQL, CLEANERS
from roadtally.plans import reports
from roadtally.plans.audits import row_count_audit
from roadtally.plans.summary import accident_summary, summarised_casualties
from roadtally.session import new_work_dir
from roadtally.sources.delimited import parse_all_kinds, read_delivered_lines
from roadtally.sources.parquet import balanced, read_table, write_table
from roadtally.tables import SPECS, TABLE_ORDER

# Folder of the accident summary among the Silver tables; Gold is computed from it.
SUMMARY = "accident_summary"


def run_together(actions: dict[str, Callable[[], None]]) -> None:
    """Submit independent Spark jobs at the same time and wait for all of them.

    Each action is one Spark job (a table write).  Running them side by side
    lets the scheduler fill idle executors while a large table is still being
    written; the first failure is raised once every job has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(action) for action in actions.values()]
    for future in futures:
        future.result()


def summary_reports(summary: DataFrame) -> dict[str, DataFrame]:
    """The Gold reports, by Gold table name, from one row per accident (``accident_summary``)."""
    casualties = summarised_casualties(summary)
    placed = summary.where("lieu")
    deadly = placed.where("nb_tues > 0 AND nb_vehicules > 0").withColumnsRenamed({"nb_vehicules": "n_vehicles", "nb_tues": "n_killed"})
    return {
        "gravite_meteo": reports.weather_severity(casualties),
        "accidents_mortels": reports.road_light_deaths(deadly),
        "classement_departements": reports.ranked_departments(casualties),
        "accidents_by_department_road": reports.road_counts(placed),
        "casualties_by_department_month": reports.monthly_casualties(casualties),
    }


def gold_reports(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The Gold report DataFrames computed from Silver tables, by Gold table name."""
    return summary_reports(accident_summary(*(silver[n] for n in TABLE_ORDER)))


# SQL of each Gold table, by name.
_GOLD_SQL = {
    "gravite_meteo": reports.SEVERITY_BY_WEATHER_SQL,
    "accidents_mortels": reports.FATALITIES_BY_ROAD_LIGHT_SQL,
    "classement_departements": reports.DEPARTMENT_RANKING_SQL,
    "accidents_by_department_road": reports.ACCIDENTS_BY_DEPARTMENT_ROAD_SQL,
    "casualties_by_department_month": reports.CASUALTIES_BY_DEPARTMENT_MONTH_SQL,
}

# Rows of each Gold table, as SQL over the raw views.
GOLD_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, COUNT(*)::BIGINT AS rows FROM ({sql})" for name, sql in _GOLD_SQL.items()
)

# Rows of every Silver and Gold dataset of a layered run, as SQL over the raw views.
LAYER_ROW_COUNTS_SQL = f"""SELECT * FROM ({CLEAN_TABLES_SQL}
""" + " UNION ALL ".join(
    f"SELECT 'silver' AS layer, '{t}' AS dataset, (SELECT COUNT(*) FROM clean_{t})::BIGINT AS rows"
    for t in TABLE_ORDER
) + ") UNION ALL " + " UNION ALL ".join(
    f"SELECT 'gold', '{name}', COUNT(*)::BIGINT FROM ({sql})" for name, sql in _GOLD_SQL.items()
)


def read_silver(spark: SparkSession, silver_dir: str) -> dict[str, DataFrame]:
    """The four Silver tables read back with their declared schemas."""
    return {n: read_table(spark, f"{silver_dir}/{n}", SPECS[n].clean_schema) for n in TABLE_ORDER}


def write_silver(raw: dict[str, DataFrame], silver_dir: str) -> None:
    """Clean each raw table and write it as a Silver table, replacing the old one."""
    run_together({
        name: (lambda n=name: write_table(balanced(CLEANERS[n](raw[n]), SPECS[n].partition_column), f"{silver_dir}/{n}", SPECS[n].partition_column))
        for name in TABLE_ORDER
    })


def build_silver(raw: dict[str, DataFrame], silver_dir: str) -> DataFrame:
    """Write the Silver layer; returns ``table_name, raw_rows, clean_rows``."""
    write_silver(raw, silver_dir)
    spark = next(iter(raw.values())).sparkSession
    return row_count_audit(raw, read_silver(spark, silver_dir))


def write_summary(silver: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the accident summary of Silver tables at ``path``, replacing an older one, and read it back."""
    summary = accident_summary(*(silver[n] for n in TABLE_ORDER))
    write_table(summary, path)
    return read_table(summary.sparkSession, path, summary.schema)


def build_gold(silver: dict[str, DataFrame], gold_dir: str, summary_path: str | None = None) -> DataFrame:
    """Write the five Gold tables from Silver; returns ``output_name, rows`` read back.

    Persons are read once, for the accident summary.  It is stored at
    ``summary_path``, or else in the session's work folder, and the reports read it.
    """
    spark = next(iter(silver.values())).sparkSession
    tables = summary_reports(write_summary(silver, summary_path or new_work_dir(spark, "summary")))
    run_together({name: (lambda n=name, df=df: write_table(df, f"{gold_dir}/{n}")) for name, df in tables.items()})
    parts = [
        spark.read.parquet(f"{gold_dir}/{name}").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("output_name"), "rows")
        for name in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def _layer_summary(silver_counts: DataFrame, gold_counts: DataFrame) -> DataFrame:
    s = silver_counts.select(F.lit("silver").alias("layer"), F.col("table_name").alias("dataset"), F.col("clean_rows").alias("rows"))
    g = gold_counts.select(F.lit("gold").alias("layer"), F.col("output_name").alias("dataset"), "rows")
    return s.unionByName(g)


def run_all_layers(raw: dict[str, DataFrame], silver_dir: str, gold_dir: str) -> DataFrame:
    """Raw tables to Silver to Gold; one row per written dataset: ``layer, dataset, rows``."""
    silver_counts = build_silver(raw, silver_dir)
    spark = next(iter(raw.values())).sparkSession
    gold_counts = build_gold(read_silver(spark, silver_dir), gold_dir, f"{silver_dir}/{SUMMARY}")
    return _layer_summary(silver_counts, gold_counts)


def build_silver_from_lines(lines: DataFrame, silver_dir: str) -> DataFrame:
    """Parse delivered lines under the declared schemas, clean, and write Silver."""
    return build_silver(parse_all_kinds(lines), silver_dir)


def lines_to_gold(lines: DataFrame, silver_dir: str, gold_dir: str) -> DataFrame:
    """Delivered lines to Silver to Gold; one row per written dataset."""
    return run_all_layers(parse_all_kinds(lines), silver_dir, gold_dir)


def delivered_files_to_gold(spark: SparkSession, folder: str, silver_dir: str, gold_dir: str) -> DataFrame:
    """A folder of delivered files to Silver to Gold; rows read, kept and written: ``layer, dataset, rows``."""
    silver_counts = build_silver(parse_all_kinds(read_delivered_lines(spark, folder)), silver_dir)
    gold_counts = build_gold(read_silver(spark, silver_dir), gold_dir, f"{silver_dir}/{SUMMARY}")
    raw = silver_counts.select(F.lit("raw").alias("layer"), F.col("table_name").alias("dataset"), F.col("raw_rows").alias("rows"))
    return raw.unionByName(_layer_summary(silver_counts, gold_counts))
