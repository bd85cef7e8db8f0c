"""Further deliveries of register files: taken into Silver, compared, and summarised as they arrive.

A delivery is first worked out completely beside Silver and only then copied
over it.  A small table says how far that has come.  If a run stops while it
copies, the next one finds everything that it needs, and finishes the copy
before anything else.  If it stops earlier, Silver is untouched.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators.aggregates import KEY
from roadtally.operators.cleaning import CLEANERS
from roadtally.plans.layers import SUMMARY, build_gold, read_silver, run_together
from roadtally.sources.parquet import read_table, write_table
from roadtally.tables import ACCIDENTS, KILLED, SPECS, TABLE_ORDER

# Folder within Silver where a delivery is worked out.
STAGED = "_delivery"
CHANGES = "table_name string, rows_before long, rows_delivered long, rows_replaced long, rows_after long"
OLDEST = 110
# Bits of the map that tells which accidents a delivery can't have, and those in one of its rows.
MAP_BITS, ROW_BITS = 1 << 27, 1 << 15


def _staged_changes(spark: SparkSession, silver_dir: str) -> tuple[str | None, list]:
    """Name of the delivery that is being copied over Silver, if any, and the changes that it makes."""
    try:
        rows = spark.read.schema(f"delivery string, {CHANGES}").parquet(f"{silver_dir}/{STAGED}/copying").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return (rows[0].delivery, [tuple(r)[1:] for r in rows]) if rows else (None, [])


def _finish_copy(spark: SparkSession, silver_dir: str) -> None:
    """Replaces each Silver table by its staged successor, then marks the copy as done."""
    staged = {n: read_table(spark, f"{silver_dir}/{STAGED}/{n}", SPECS[n].clean_schema) for n in TABLE_ORDER}
    run_together({n: (lambda n=n: write_table(staged[n], f"{silver_dir}/{n}", SPECS[n].partition_column)) for n in TABLE_ORDER})
    write_table(spark.createDataFrame([], f"delivery string, {CHANGES}"), f"{silver_dir}/{STAGED}/copying")


def apply_delivery(delivered: dict[str, DataFrame], silver_dir: str, gold_dir: str, name: str) -> DataFrame:
    """Takes a further delivery of raw tables into Silver, and writes Gold anew; ``name`` tells deliveries apart.

    In each table, cleaned rows of an accident replace all that Silver has of
    it; other rows stay.  Returns ``table_name, rows_before, rows_delivered,
    rows_replaced, rows_after``.  Applying a delivery again changes nothing.
    A run that was stopped anywhere and is started again with the same
    ``name`` ends like one that was not stopped, and returns the same.
    """
    spark = next(iter(delivered.values())).sparkSession
    unfinished, changes = _staged_changes(spark, silver_dir)
    if unfinished is not None:
        _finish_copy(spark, silver_dir)
    if unfinished != name:
        changes = _stage(delivered, silver_dir, name)
        _finish_copy(spark, silver_dir)
    build_gold(read_silver(spark, silver_dir), gold_dir, f"{silver_dir}/{SUMMARY}")
    return spark.createDataFrame(changes, CHANGES)


def without_accidents(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``table`` whose accident is not among ``keys``.

    A map of hashed keys, of bounded size, goes to all tasks.  Most other rows
    are known by it to stay, and only the rest is shuffled to be compared.
    """
    place = F.pmod(F.xxhash64(KEY), F.lit(MAP_BITS))
    row, bit = F.floor(place / ROW_BITS), place % ROW_BITS
    marked = keys.groupBy(row.alias("_row")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    power = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (bit % 8 + 1).cast("int"))
    seen = table.withColumn("_row", row).join(F.broadcast(marked), "_row", "left")
    seen = seen.withColumn("_perhaps", F.coalesce(byte.bitwiseAND(power) != 0, F.lit(False)))
    certain, unsure = (seen.where(rows).select(table.columns) for rows in ("NOT _perhaps", "_perhaps"))
    return certain.unionByName(unsure.join(keys, KEY, "left_anti"))


def _stage(delivered: dict[str, DataFrame], silver_dir: str, name: str) -> list[tuple]:
    """Writes what each Silver table will be, and then the changes, which allow the copy to begin."""
    spark, staging = next(iter(delivered.values())).sparkSession, f"{silver_dir}/{STAGED}"
    silver = read_silver(spark, silver_dir)

    def stage(table: str) -> tuple:
        spec = SPECS[table]
        write_table(CLEANERS[table](delivered[table]), f"{staging}/{table}-new")
        new = read_table(spark, f"{staging}/{table}-new", spec.clean_schema)
        kept = without_accidents(silver[table], new.select(KEY).distinct()).select(new.columns)
        write_table(kept.unionByName(new), f"{staging}/{table}")
        before, added = silver[table].count(), new.count()
        after = read_table(spark, f"{staging}/{table}", spec.clean_schema).count()
        return table, before, added, before + added - after, after

    changes: dict[str, tuple] = {}
    run_together({table: (lambda table=table: changes.update({table: stage(table)})) for table in TABLE_ORDER})
    rows = [changes[table] for table in TABLE_ORDER]
    write_table(spark.createDataFrame([(name, *row) for row in rows], f"delivery string, {CHANGES}"), f"{staging}/copying")
    return rows


def delivery_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Accidents that ``later`` adds, withdraws or alters against ``earlier``, each with one row per accident.

    Returns ``Num_Acc, change, column_name, old_value, new_value``, one row for
    each altered column, and one without column and values for an accident
    that was added or withdrawn.  Rows are compared as a whole first, so only
    those that differ are taken apart.
    """
    columns = [c for c in ACCIDENTS.columns if c != KEY]
    old, new = (df.select(KEY, F.struct(*columns).alias(side)) for df, side in ((earlier, "old"), (later, "new")))
    differing = old.join(new, KEY, "full").where(~F.col("old").eqNullSafe(F.col("new")))

    def text(side: str, column: str) -> Column:
        value = F.col(f"{side}.{column}")
        if column in ("lat", "long"):
            return F.when(value.isNotNull(), F.format_string("%.6f", value.cast("double")))
        return value.cast("string")

    none = F.lit(None).cast("string")
    altered = F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.struct(F.lit(c).alias("column_name"), text("old", c).alias("old_value"), text("new", c).alias("new_value")))
        for c in columns
    ])
    whole = F.array(F.struct(none.alias("column_name"), none.alias("old_value"), none.alias("new_value")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("altered")
    found = differing.withColumn("change", change)
    items = F.when(F.col("change") == "altered", F.filter(altered, lambda item: item.isNotNull())).otherwise(whole)
    return found.select(KEY, "change", F.inline(items))


def summarise_ages(accidents: DataFrame, persons: DataFrame, month: int, summary_dir: str) -> None:
    """Adds one month's delivery to the stored summary of ages of those killed; a month sent again replaces itself.

    The summary counts each age per department, at most 111 numbers, so
    further months are added without reading the persons of earlier ones.
    """
    killed = persons.where(F.col("grav") == KILLED).join(accidents.select(KEY, "dep", "an"), KEY)
    ages = killed.select("dep", (F.col("an") - F.col("an_nais")).alias("age")).where(F.col("age").between(0, OLDEST))
    write_table(ages.groupBy("dep", "age").agg(F.count(F.lit(1)).alias("n")), f"{summary_dir}/month={month}")


def ages_of_killed_to_date(spark: SparkSession, summary_dir: str, months: int = 12) -> DataFrame:
    """Median and 90th percentile of the ages of those killed, per department, from the first month up to each.

    Read from the summary of ages alone.  A department appears from its first
    month with a case on.
    """
    counts = spark.read.schema("dep string, age int, n long, month int").parquet(summary_dir)
    until = F.explode(F.sequence(F.col("month"), F.lit(months))).alias("mois")
    to_date = counts.select("dep", "age", "n", until).groupBy("dep", "mois", "age").agg(F.sum("n").alias("n"))
    listed = to_date.groupBy("dep", "mois").agg(F.sum("n").alias("nb_ages"), F.sort_array(F.collect_list(F.struct("age", "n"))).alias("ages"))

    def quantile(tenths: int) -> Column:
        """The least age that this share of the cases doesn't exceed."""
        start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("int").alias("age"))

        def step(found: Column, item: Column) -> Column:
            reached = F.col("nb_ages") * tenths <= found.seen * 10
            return F.struct((found.seen + item.n).alias("seen"), F.when(reached, found.age).otherwise(item.age).alias("age"))

        return F.aggregate("ages", start, step, lambda found: found.age)

    return listed.select("dep", "mois", "nb_ages", quantile(5).alias("age_median"), quantile(9).alias("age_p90"))
