"""Ranks over whole populations, and quantiles of patient spend.

A global window sends every row to one task. Ranks here are built from aggregates instead:

1. One row per distinct value with its number of rows, so a value shared by a
   third of all rows is one row with a large count.
2. Approximate quantiles of the distinct values cut them into a fixed number of
   buckets of about the same size, wherever the values lie. Values are ordered inside
   each bucket by many tasks.
3. Bucket totals, at most one row per bucket, give each bucket's offset with a
   running sum.
4. Rows join back to their value's position on the value (null-safe); AQE
   splits the partition of a hot value if there is one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.expressions import SUM_MONEY
from careops.functions.sql import with_typed
from careops.sources.tables import Clinic

_HALVINGS = 10
BUCKETS = 1 << _HALVINGS


def in_buckets(values: DataFrame, value: str) -> DataFrame:
    """Adds `_bucket`, from 0: neighbouring values share one, and all hold about as many rows. Nulls are in the first."""
    edges = values.agg(F.percentile_approx(value, [i / BUCKETS for i in range(1, BUCKETS)]).alias("_edges"),
                       F.lit(1).alias("_one"))
    # The number of edges that a value reaches is found by halving.
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(_HALVINGS))))
    bucket = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.col("_edges")[at + step - 1] <= F.col(value), at + step).otherwise(at))
    return values.withColumn("_one", F.lit(1)).join(F.broadcast(edges), "_one").withColumn("_bucket", bucket).drop(
        "_one", "_edges")


def with_position(rows: DataFrame, value: str, within: str | None = None) -> DataFrame:
    """Adds how many rows have a lower value, the same value, and any value.

    Nulls are lowest. With `within`, rows are compared only with those that
    share that column's value.
    """
    group = F.col(within) if within else F.lit(None).cast("string")
    values = rows.groupBy(group.alias("_group"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("same"))
    values = in_buckets(values, "_value")
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.sum("same").over(before("_group", "_bucket").orderBy(F.asc_nulls_first("_value")))
    values = values.withColumn("_inside", F.coalesce(inside, F.lit(0)))
    buckets = values.groupBy("_group", "_bucket").agg(F.sum("same").alias("_size")).select(
        F.col("_group").alias("_of"), F.col("_bucket").alias("_at"),
        F.coalesce(F.sum("_size").over(before("_group").orderBy("_bucket")), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy("_group")).alias("total"))
    placed = values.join(buckets, F.col("_group").eqNullSafe(F.col("_of")) & (F.col("_bucket") == F.col("_at"))).select(
        "_group", "_value", (F.col("_offset") + F.col("_inside")).alias("lower"), "same", "total")
    return rows.join(placed, F.col(value).eqNullSafe(F.col("_value")) & group.eqNullSafe(F.col("_group"))).drop(
        "_group", "_value")


def rank_from_top() -> Column:
    """Rank by descending value of rows given their position; ties share a rank and leave a gap."""
    return (F.col("total") - F.col("lower") - F.col("same") + 1).cast("int")


def patient_spend(m: Clinic) -> DataFrame:
    """Total billed amount per distinct billing patient_id (null if none)."""
    return m.billing.groupBy("patient_id").agg(
        F.sum("amount").cast(SUM_MONEY).alias("total_spend")
    )


def patient_spend_percentile(m: Clinic) -> DataFrame:
    """Each billed patient's spend and its percentile rank, nulls lowest.

    spend_percentile = (r - 1) * 100 / (n - 1), r being 1 plus the number of
    patients with strictly lower spend; 0.0 when there is one patient.
    """
    placed = with_position(patient_spend(m), "total_spend")
    share = F.round(F.try_divide(
        (F.col("lower") * 100).cast("decimal(20,0)"), (F.col("total") - 1).cast("decimal(18,0)")), 1)
    return placed.select("patient_id", "total_spend", F.when(F.col("total") > 1, share).otherwise(0).cast(
        "decimal(10,1)").alias("spend_percentile"))


def patient_segments(m: Clinic) -> DataFrame:
    """Patients scored 1 to 5 on how recently and often they came and what they were billed.

    Covers known patients with a completed visit on a readable date. A score tells in which fifth
    of them a patient lies; equal values share the lower one. Those who come often are `regular`, or
    `lapsed` if their last visit is among the oldest two fifths and they should be called; the others are
    `occasional` or `gone`.
    """
    visits = m.appointments.where("status = 'Completed' and appointment_date is not null").groupBy("patient_id").agg(
        F.max("appointment_date").alias("last_visit"), F.count(F.lit(1)).alias("visits"))
    people = visits.join(m.raw_patients.select("patient_id"), "patient_id", "left_semi").join(
        patient_spend(m), "patient_id", "left").withColumn("total_spend", F.coalesce("total_spend", F.lit(0)).cast(SUM_MONEY))
    measures = {"recency": F.unix_date("last_visit"), "frequency": F.col("visits"), "spend": F.col("total_spend")}
    # One row a measure, so that a single pass ranks all three.
    tall = people.select("*", F.inline(F.array(*(F.struct(
        F.lit(name).alias("measure"), value.cast(SUM_MONEY).alias("value")) for name, value in measures.items()))))
    fifth = F.expr("cast(1 + (5 * lower) div total as int)")
    scored = with_position(tall, "value", "measure").groupBy(*people.columns).agg(*(
        F.max(F.when(F.col("measure") == name, fifth)).alias(f"{name}_score") for name in measures))
    often, lately = F.col("frequency_score") >= 4, F.col("recency_score") >= 3
    return scored.withColumn("segment", F.when(often & lately, "regular").when(often, "lapsed").when(
        lately, "occasional").otherwise("gone"))


def approx_patient_spend_quantiles(
    m: Clinic, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate spend quantiles over billed patients with an amount.

    `percentile_approx` merges fixed-size sketches per partition, so the cost
    is one row per patient into the sketch and no sort. Rank error is at most
    1/accuracy of the patient count.
    """
    spend = patient_spend(m).where(F.col("total_spend").isNotNull())
    q = spend.agg(
        F.percentile_approx("total_spend", list(quantiles), accuracy).alias("v")
    )
    pairs = F.arrays_zip(
        F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"),
        F.col("v").alias("spend"),
    )
    return q.select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("spend").cast(SUM_MONEY)
    )


# Reference SQL (DuckDB, raw tables as views): the global windows the jobs avoid.
PATIENT_SPEND_PERCENTILE_SQL = with_typed("""
, s AS (SELECT patient_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total_spend FROM b GROUP BY patient_id)
, r AS (SELECT patient_id, total_spend, rank() OVER (ORDER BY total_spend ASC NULLS FIRST) AS rk,
               count(*) OVER () AS n FROM s)
SELECT patient_id, total_spend,
       CASE WHEN n <= 1 THEN CAST(0 AS DECIMAL(10,1)) ELSE
         CAST(CAST((2000 * CAST(rk - 1 AS HUGEINT) + (n - 1)) // (2 * (n - 1)) AS DECIMAL(38,0)) / 10 AS DECIMAL(10,1)) END
         AS spend_percentile
FROM r
""")

PATIENT_SEGMENTS_SQL = with_typed("""
, v AS (SELECT patient_id, max(appointment_date) AS last_visit, count(*) AS visits FROM a
        WHERE status = 'Completed' AND appointment_date IS NOT NULL AND patient_id IN (SELECT patient_id FROM p) GROUP BY 1)
, s AS (SELECT v.*, CAST(coalesce((SELECT sum(amount) FROM b WHERE b.patient_id = v.patient_id), 0) AS DECIMAL(22,2)) AS total_spend
        FROM v)
, r AS (SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_visit) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
               CAST(1 + 5 * (rank() OVER (ORDER BY visits) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
               CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score FROM s)
SELECT *, CASE WHEN frequency_score < 4 THEN CASE WHEN recency_score < 3 THEN 'gone' ELSE 'occasional' END
               WHEN recency_score < 3 THEN 'lapsed' ELSE 'regular' END AS segment FROM r
""")
