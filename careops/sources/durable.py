"""Cutting lineage with copies that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from careops.sources.storage import shared_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def durable(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep it in the session's shared checkpoint folder.

    Nothing can ask for the shuffle files behind it any more, so they go at once.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # the setting holds for plans made after it
    finally:
        spark.conf.set(_CLEANUP, before)
