"""CSV hand-off files and file-system helpers.

CSV is written so that reading it back with a header gives the cleaned rows
again: text is never trimmed, quotes are escaped by doubling, nulls are empty
fields and empty strings are quoted, dates are yyyy-MM-dd and money is plain
decimal text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careops.operators.cleaning import normalize_headers
from careops.sources.tables import RAW_SCHEMAS

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Writes `df` as a headed UTF-8 CSV folder at a new `path`."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a CSV folder written by `write_csv` with its declared schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def _splitting_alike(spark: SparkSession) -> SparkSession:
    """A session with the same settings that always splits the same files at the same places.

    Otherwise that depends on the number of cores, which may change between two reads.
    """
    alike = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            alike.conf.set(key, value)
    if not alike.conf.get("spark.sql.files.minPartitionNum", None):
        alike.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    return alike


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each line's number in its block, from 0, and how many odd lines stand before it there.

    The lines of a block come one after another.
    """
    last, number, seen = None, 0, 0
    for batch in batches:
        if not len(batch):
            continue
        block, odd = batch["block_id"].to_numpy(), batch["odd"].to_numpy().astype(np.int64)
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        lengths = np.diff(np.r_[starts, len(block)])
        before = np.cumsum(odd) - odd
        numbers, before = np.arange(len(block)) - np.repeat(starts, lengths), before - np.repeat(before[starts], lengths)
        if block[0] == last:
            numbers[:lengths[0]] += number
            before[:lengths[0]] += seen
        last, number, seen = block[-1], numbers[-1] + 1, before[-1] + odd[-1]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(numbers), pa.array(before)], [*batch.schema.names, "number", "odd_before"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the CSV files at `path`, without their header lines -> record.

    Files are read as lines, so many tasks share a large one. A line break is
    part of a value if an odd number of quotes stands before it. Blocks of a
    file only need the number of lines with an odd number of quotes in the
    blocks before them, which a first read counts. Only lines of values that go on
    to the next line are moved between tasks, to be put together.
    """
    file, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    lines = _splitting_alike(spark).read.option("lineSep", "\n").text(path).select(
        file.alias("file"), start.alias("block"), F.xxhash64(file, start).alias("block_id"), "value",
        ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2).alias("odd"))
    earlier = F.sum("odd").over(
        Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = lines.groupBy("file", "block", "block_id").agg(F.sum("odd").alias("odd")).select(
        "file", "block", "block_id", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    lines = lines.select("block_id", "odd", "value").mapInArrow(
        _numbered, "block_id long, odd int, value string, number long, odd_before long").join(
        F.broadcast(blocks), "block_id", "left").withColumn("seen", F.col("odd_before") + F.coalesce(
            "earlier", F.raise_error(F.lit("The CSV files were split at other places than before")).cast("long")))
    lines = lines.where("block > 0 or number > 0")
    whole = (F.col("seen") % 2 == 0) & (F.col("odd") == 0)
    parts = F.sort_array(F.collect_list(F.struct("block", "number", "value")))
    joined = lines.where(~whole).groupBy("file", F.floor(F.col("seen") / 2)).agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value"))
    records = lines.where(whole).select("value").unionByName(joined.select("value"))
    return records.select(F.regexp_replace("value", "\r$", "").alias("record")).where("record <> ''")


def ingest_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Reads a raw headed CSV export of `table` as text, headers stripped.

    Every column is read as text first: a decimal schema applied to padded
    money text would silently give null. Typing is left to the cleaning jobs. Values may
    hold line breaks if they are quoted, with quotes inside them doubled. All files have the same columns.
    """
    header = normalize_headers(spark.read.options(**{**CSV_OPTIONS, "multiLine": "false"}).csv(path).limit(0)).columns
    columns = ", ".join(f"`{name}` string" for name in header)
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
    raw = csv_records(spark, path).select(F.from_csv("record", columns, options).alias("row")).select("row.*")
    return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[table].fields])


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when `path` is a directory on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
