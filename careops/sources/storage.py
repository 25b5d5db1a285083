"""Where jobs keep what they write: stored tables, quarantine, stream state.

Everything lives under one shared folder that every executor can reach. It
is taken from the session: `spark.careops.outputDir` if set, else the
session's checkpoint folder (`spark.checkpoint.dir`), else its warehouse
(`spark.sql.warehouse.dir`), which a cluster shares for stored tables anyway.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.careops.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session."""
    for key in (OUTPUT_DIR_CONF, CHECKPOINT_DIR_CONF):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job`, unique per run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new folder and read it back, so that its size is known to later joins."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def source_tag(path: str) -> str:
    """Stable short tag of an input location, for state kept per source."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder that keeps a job's progress for one input across restarts."""
    return f"{shared_dir(spark)}/{job}/source-{source_tag(source)}"
