"""Keys for tables whose own ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.sources.durable import durable


def with_own_keys(docs: DataFrame, key: str) -> DataFrame:
    """Table (row, own): each row as a struct, and a whole number that no other row has.

    That number is the row's `key`. Rows that share a key or have none get new
    numbers above all keys; they are stored first, so that the numbers stay the same.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(key).cast("long").alias("own"))
    shared = durable(rows.groupBy("own").count().where("count > 1 or own is null").select(F.col("own").alias("shared")))
    if shared.isEmpty():
        return rows
    same = F.col("own").eqNullSafe(F.col("shared"))
    odd = durable(rows.join(shared, same, "left_semi").select("row", F.monotonically_increasing_id().alias("number")))
    top = rows.agg(F.coalesce(F.max("own"), F.lit(0))).first()[0]
    return rows.join(shared, same, "left_anti").unionByName(odd.select("row", (F.col("number") + top + 1).alias("own")))
