"""Persons involved and killed per department and month, kept current from a stream.

Person records arrive in any order and batch size, and a later version of an
(accident, person) key can replace the one counted so far: the survivor is
the version that sorts first by the other columns, NULLs last, exactly as in
batch cleaning.  Everything runs on built-in operators:

* a streaming aggregation keeps, per key, the survivor so far
  (``first_in_order``, the same aggregate as batch deduplication) in Spark's
  state store; in update mode each micro-batch emits only the keys whose
  survivor changed, with whether the new survivor was killed;
* ``foreachBatch`` appends those updates to a Parquet change log, one folder
  per micro-batch id.  A replayed micro-batch rewrites its own folder with the
  same rows, so the log holds each batch exactly once;
* the current report is a batch view: for each key its latest update
  (``max_by`` over the batch id), summed per accident (a partial aggregate, so
  a heavy accident is one row), joined one-to-one to the cleaned accidents and
  summed per department and month.  It equals the batch report over all rows
  received so far.

State and log grow with the number of distinct keys; the log can be compacted
by rewriting it as one batch holding each key's latest update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadtally.functions.arith import killed_flag
from roadtally.operators.aggregates import KEY
from roadtally.operators.cleaning import is_valid
from roadtally.operators.dedup import first_in_order, survivor_field
from roadtally.tables import PERSONS

CHANGE_LOG_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType(), True),
    T.StructField("id_usager", T.StringType(), True),
    T.StructField("killed", T.IntegerType(), True),
    T.StructField("batch_id", T.LongType(), True),
])
# No column after the injury code can change a survivor's injury code, so state keeps none of them.
_ORDER = PERSONS.order_columns[: PERSONS.order_columns.index("grav") + 1]


def read_person_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of raw person rows landing as Parquet files."""
    reader = spark.readStream.schema(PERSONS.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def survivor_updates(persons: DataFrame) -> DataFrame:
    """Streaming aggregation: per (accident, person) key, whether its survivor so far was killed."""
    valid = persons.where(is_valid(PERSONS))
    best = valid.groupBy(*PERSONS.key).agg(first_in_order(_ORDER).alias("_first"))
    return best.select(KEY, "id_usager", killed_flag(survivor_field("_first", _ORDER, "grav")).alias("killed"))


def start_casualty_changes(
    persons: DataFrame, log_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start appending survivor updates of a person stream to the change log."""
    spark = persons.sparkSession
    # An empty first folder, so the log reads as a table before any batch lands.
    empty = spark.createDataFrame([], CHANGE_LOG_SCHEMA).drop("batch_id")
    empty.write.mode("ignore").parquet(f"{log_dir}/batch_id=-1")

    def append_batch(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")

    writer = (
        survivor_updates(persons).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir).foreachBatch(append_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_survivors(spark: SparkSession, log_dir: str) -> DataFrame:
    """``Num_Acc, id_usager, killed`` of each key's latest update in the change log."""
    log = spark.read.schema(CHANGE_LOG_SCHEMA).parquet(log_dir)
    return log.groupBy(KEY, "id_usager").agg(F.max_by("killed", "batch_id").alias("killed"))


def current_casualties(spark: SparkSession, log_dir: str, accidents: DataFrame) -> DataFrame:
    """Current ``dep, mois, nb_victimes, nb_tues`` from the change log and cleaned accidents."""
    per_accident = current_survivors(spark, log_dir).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_persons"), F.sum("killed").alias("n_killed")
    )
    joined = accidents.select(KEY, "dep", "mois").join(per_accident, KEY)
    return (
        joined.groupBy("dep", "mois")
        .agg(F.sum("n_persons").cast("long").alias("nb_victimes"), F.sum("n_killed").cast("long").alias("nb_tues"))
        .orderBy(F.desc("nb_victimes"), F.asc_nulls_first("dep"), F.asc_nulls_first("mois"))
    )


def run_casualties_stream(
    spark: SparkSession,
    landing_dir: str,
    accidents: DataFrame,
    log_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every person file in the landing folder, then return the current report."""
    query = start_casualty_changes(read_person_stream(spark, landing_dir, max_files_per_trigger), log_dir, checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    return current_casualties(spark, log_dir, accidents)
