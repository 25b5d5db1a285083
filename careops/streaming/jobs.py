"""Structured Streaming jobs over export files that keep arriving.

Each job reads a table's Parquet files as a file stream, keeps its progress
in a checkpoint under the session's shared folder, and runs with the
`availableNow` trigger: every call processes the files that arrived since
the last call, in bounded micro-batches, then stops. Stopping and starting
again resumes from the checkpoint, so no file is read twice.

* `incremental_billing_load` appends typed bills through the file sink, whose
  commit log makes each row land exactly once.
* `streaming_monthly_revenue` and `streaming_doctor_no_shows` keep running
  totals in the streaming state store (one row per month or doctor, so the
  state stays small however long the stream runs, and no watermark is needed:
  a late bill still updates its month). After each micro-batch the whole
  current result is stored under the batch number; readers take the newest
  batch. A retried batch rewrites the same rows, which the reader collapses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careops.functions.expressions import month_key, pct, sum_if_status
from careops.operators.cleaning import clean_appointments, clean_billing, clean_doctors
from careops.operators.revenue import monthly_revenue_from_parts
from careops.sources.files import is_directory
from careops.sources.storage import state_dir
from careops.sources.tables import RAW_SCHEMAS, read_raw, table_path

# Input of one micro-batch, and how far behind the newest file one may be dated.
# Exports can be copied in with any file time, so none is too old.
BATCH_BYTES = 256 << 30
ANY_AGE = "36500d"


def read_table_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Streams the Parquet files of `table` from `folder`.

    The table may be a folder of part files (`<table>.parquet/`) or files
    named `<table>.parquet` or `<table>-<number>.parquet` directly in `folder`;
    new files are picked up as they appear, whatever their file time.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    ).option("maxFileAge", ANY_AGE)
    path = table_path(folder, table)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{{{table},{table}-[0-9]*}}.parquet").parquet(folder)


def _run_available(query) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name} failed: {exc}")


def incremental_billing_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Appends newly arrived billing rows, typed as clean_billing, exactly once.

    Returns the stored table (all rows loaded so far, by this and earlier runs).
    Each target keeps its own progress, so a new one receives every row.
    """
    base = state_dir(spark, "incremental_billing_load", f"{folder} {target}" if target else folder)
    target = target or f"{base}/table"
    stream = clean_billing(read_table_stream(spark, folder, "billing"))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start(target)
    )
    _run_available(query)
    typed = clean_billing(spark.createDataFrame([], RAW_SCHEMAS["billing"])).schema
    return spark.read.schema(typed).parquet(target)


def _store_snapshot(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch_id={batch_id}")

    return write


def _latest_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not is_directory(spark, path):  # no file has arrived yet
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(path)
    newest = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == newest).drop("batch_id").dropDuplicates()


def _run_stateful(spark: SparkSession, agg: DataFrame, base: str) -> DataFrame:
    query = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(_store_snapshot(f"{base}/snapshots"))
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    return _latest_snapshot(spark, f"{base}/snapshots", agg.schema)


def streaming_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue kept current as bills stream in, late bills included."""
    base = state_dir(spark, "streaming_monthly_revenue", folder)
    bills = clean_billing(read_table_stream(spark, folder, "billing"))
    parts = bills.groupBy(month_key("bill_date").alias("month_year")).agg(
        F.count(F.lit(1)).alias("bill_count"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").alias("monthly_revenue"),
        sum_if_status("amount", "payment_status", "Paid").alias("collected"),
    )
    return monthly_revenue_from_parts(_run_stateful(spark, parts, base))


def streaming_doctor_no_shows(spark: SparkSession, folder: str) -> DataFrame:
    """No-show counts per doctor kept current as appointments stream in.

    Visits are counted before doctors are looked up, so those that arrive
    ahead of their doctor's row are there when it does.
    """
    base = state_dir(spark, "streaming_doctor_no_shows", folder)
    doctors = clean_doctors(read_raw(spark, folder, "doctors")).select("doctor_id")
    visits = clean_appointments(read_table_stream(spark, folder, "appointments"))
    counts = visits.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.count_if(F.col("status") == "No-show").alias("no_shows"),
    )
    latest = _run_stateful(spark, counts, base).join(doctors, "doctor_id", "left_semi")
    return latest.select(
        "doctor_id",
        F.col("total_appointments").cast("long"),
        F.col("no_shows").cast("long"),
        pct(F.col("no_shows"), F.col("total_appointments")).alias("no_show_rate_pct"),
    )
