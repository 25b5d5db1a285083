"""Why revenue changed, and when payments broke down.

Bills are added up per treatment, or per payment method and day, before anything else;
all comparisons then run on these small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.expressions import SUM_MONEY, month_key, sum_if_status
from careops.functions.sql import with_typed
from careops.sources.tables import Clinic

#: First and last month of a good and a weak period.
FIRST_HALF, LAST_QUARTER = ("2024-01", "2024-06"), ("2024-10", "2024-12")


def _months(period: tuple[str, str]) -> int:
    (year, month), (last_year, last_month) = (map(int, m.split("-")) for m in period)
    return 12 * (last_year - year) + last_month - month + 1


def revenue_change_effects(
    m: Clinic, before: tuple[str, str] = FIRST_HALF, after: tuple[str, str] = LAST_QUARTER
) -> DataFrame:
    """Change of monthly revenue between two periods, split by cause, per treatment type.

    Bills and revenue are means a month, of bills with a readable amount. Three effects add
    up to the change: `volume_effect` if all types had grown or shrunk like the number of bills as a whole,
    `mix_effect` of the type's own growth beyond that, at its earlier mean bill, and `price_effect` of
    its mean bill. A type without earlier bills has no price effect. A treatment
    listed under several types counts under the first by name; bills without a known treatment share a null type.
    """
    month, periods = month_key("bill_date"), {"before": before, "after": after}
    inside = {name: month.between(*period) for name, period in periods.items()}
    per_treatment = m.billing.where(F.col("amount").isNotNull() & (inside["before"] | inside["after"])).groupBy(
        "treatment_id").agg(
        *(F.count_if(chosen).alias(f"bills_{name}") for name, chosen in inside.items()),
        *(F.sum(F.when(chosen, F.col("amount"))).alias(f"revenue_{name}") for name, chosen in inside.items()))
    types = m.raw_treatments.groupBy("treatment_id").agg(F.min("treatment_type").alias("treatment_type"))
    monthly = per_treatment.join(types, "treatment_id", "left").groupBy("treatment_type").agg(*(
        (F.coalesce(F.sum(f"{what}_{name}"), F.lit(0)).cast("double") / _months(period)).alias(f"{what}_{name}")
        for what in ("bills", "revenue") for name, period in periods.items()))
    everything = Window.partitionBy()  # one row a treatment type
    growth = F.coalesce(F.try_divide(F.sum("bills_after").over(everything), F.sum("bills_before").over(everything)), F.lit(1.0))
    earlier_bill = F.coalesce(
        F.try_divide("revenue_before", "bills_before"), F.try_divide("revenue_after", "bills_after"))
    return monthly.withColumns({"growth": growth, "bill": earlier_bill}).select(
        *monthly.columns,
        (F.col("revenue_before") * (F.col("growth") - 1)).alias("volume_effect"),
        ((F.col("bills_after") - F.col("bills_before") * F.col("growth")) * F.col("bill")).alias("mix_effect"),
        (F.col("revenue_after") - F.col("bills_after") * F.col("bill")).alias("price_effect"))


def payment_failure_episodes(m: Clinic, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Runs of days on which a payment method failed far more often than in the `days` before.

    A day stands out if its failed bills exceed the number expected by more than `deviations`
    standard deviations. The expected share is that of the method's bills in the days before, with one failed and one
    other bill added, so that a short history proves little. Days without any history never
    stand out. Neighbouring days form one episode. By chance alone, about one day in 700 exceeds three deviations. A null payment method is one of its own.
    """
    daily = m.billing.where("bill_date is not null").groupBy("payment_method", F.unix_date("bill_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("payment_status") == "Failed").alias("failed"),
        sum_if_status("amount", "payment_status", "Failed").alias("amount"))
    in_order = Window.partitionBy("payment_method").orderBy("day")
    earlier = in_order.rangeBetween(-days, -1)
    share = (F.sum("failed").over(earlier) + 1) / (F.sum("n").over(earlier) + 2)
    unusual = daily.withColumn("share", share).where(
        F.col("failed") > F.col("n") * F.col("share") + deviations * F.sqrt(F.col("n") * F.col("share") * (1 - F.col("share"))))
    return unusual.withColumn("episode", F.col("day") - F.row_number().over(in_order)).groupBy("payment_method", "episode").agg(
        F.date_from_unix_date(F.min("day")).alias("first_day"), F.date_from_unix_date(F.max("day")).alias("last_day"),
        F.sum("n").alias("bill_count"), F.sum("failed").alias("failed_count"),
        F.sum(F.col("n") * F.col("share")).alias("expected_failures"),
        F.sum("amount").cast(SUM_MONEY).alias("failed_amount")).drop("episode")


# Reference SQL (DuckDB, raw tables as views) stating what the reports above return, bill by bill.

REVENUE_CHANGE_EFFECTS_SQL = with_typed("""
, k AS (SELECT (SELECT min(treatment_type) FROM t WHERE t.treatment_id = b.treatment_id) AS treatment_type, amount,
               strftime(bill_date, '%Y-%m') BETWEEN '2024-01' AND '2024-06' AS early,
               strftime(bill_date, '%Y-%m') BETWEEN '2024-10' AND '2024-12' AS late FROM b WHERE amount IS NOT NULL)
, g AS (SELECT treatment_type, count_if(early) / 6 AS n0, count_if(late) / 3 AS n1,
               CAST(coalesce(sum(amount) FILTER (early), 0) AS DOUBLE) / 6 AS r0,
               CAST(coalesce(sum(amount) FILTER (late), 0) AS DOUBLE) / 3 AS r1
        FROM k WHERE early OR late GROUP BY 1)
, w AS (SELECT sum(n1) / sum(n0) AS growth FROM g)
SELECT treatment_type, n0 AS bills_before, n1 AS bills_after, r0 AS revenue_before, r1 AS revenue_after,
       r0 * growth - r0 AS volume_effect,
       CASE WHEN n0 = 0 THEN r1 ELSE n1 * r0 / n0 - r0 * growth END AS mix_effect,
       CASE WHEN n0 = 0 THEN 0 ELSE r1 - n1 * r0 / n0 END AS price_effect
FROM g, w
""")

PAYMENT_FAILURE_EPISODES_SQL = with_typed("""
, y AS (SELECT payment_method, bill_date, count(*) AS n, count_if(payment_status = 'Failed') AS failed,
               coalesce(sum(amount) FILTER (payment_status = 'Failed'), 0) AS amount
        FROM b WHERE bill_date IS NOT NULL GROUP BY 1, 2)
, h AS (SELECT y.*, (SELECT (sum(e.failed) + 1) / (sum(e.n) + 2) FROM y e
                     WHERE e.payment_method IS NOT DISTINCT FROM y.payment_method
                       AND e.bill_date BETWEEN y.bill_date - 28 AND y.bill_date - 1) AS share FROM y)
, u AS (SELECT * FROM h WHERE failed > n * share + 3 * sqrt(n * share * (1 - share)))
, s AS (SELECT *, NOT EXISTS (SELECT 1 FROM u e WHERE e.payment_method IS NOT DISTINCT FROM u.payment_method
                              AND e.bill_date = u.bill_date - 1) AS starts FROM u)
, i AS (SELECT *, count_if(starts) OVER (PARTITION BY payment_method ORDER BY bill_date) AS episode FROM s)
SELECT payment_method, min(bill_date) AS first_day, max(bill_date) AS last_day, CAST(sum(n) AS BIGINT) AS bill_count,
       CAST(sum(failed) AS BIGINT) AS failed_count, sum(n * share) AS expected_failures,
       CAST(sum(amount) AS DECIMAL(22,2)) AS failed_amount
FROM i GROUP BY payment_method, episode
""")
