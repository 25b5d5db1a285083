"""Revenue reports over bills: headline, mixes, months and patients.

Revenue is the amount billed, whatever the payment or visit status; every
billing row counts, repeated exports included, and a null amount adds nothing.
Monthly series are grouped by `yyyy-MM` of the bill date; their windows run
over one row per month, never over bills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from careops.functions.expressions import (
    SUM_MONEY,
    avg_money,
    full_name,
    month_key,
    pct,
    sum_if_status,
)
from careops.functions.sql import avg_money_sql, pct_money_sql, with_typed
from careops.sources.tables import Clinic

# Default ranges compared by period_revenue_comparison: (name, first, last month).
DEFAULT_PERIODS = (
    ("h1_2023", "2023-01", "2023-06"),
    ("q4_2023", "2023-10", "2023-12"),
    ("h1_2024", "2024-01", "2024-06"),
    ("q4_2024", "2024-10", "2024-12"),
)


def _money_sum(c: str = "amount"):
    return F.sum(c).cast(SUM_MONEY)


def revenue_summary(m: Clinic) -> DataFrame:
    """One row: total, collected, outstanding, failed and collection rate."""
    totals = m.billing.agg(
        _money_sum().alias("total_revenue"),
        sum_if_status("amount", "payment_status", "Paid").alias("collected"),
        sum_if_status("amount", "payment_status", "Pending").alias("outstanding"),
        sum_if_status("amount", "payment_status", "Failed").alias("failed"),
    )
    return totals.withColumn(
        "collection_rate_pct", pct(F.col("collected"), F.col("total_revenue"))
    )


def revenue_by_status_method(m: Clinic) -> DataFrame:
    """Per (payment_status, payment_method) -> bill_count, total_amount, avg_amount."""
    return m.billing.groupBy("payment_status", "payment_method").agg(
        F.count(F.lit(1)).alias("bill_count"),
        _money_sum().alias("total_amount"),
        avg_money(F.sum("amount"), F.count("amount")).alias("avg_amount"),
    )


def monthly_bills(billing: DataFrame) -> DataFrame:
    """Per bill month: partial sums that every monthly report is built from.

    month_year, bill_count, amount_count (non-null amounts), monthly_revenue,
    collected. Partial aggregation happens before the shuffle, so a hot month
    costs no more than any other.
    """
    return billing.groupBy(month_key("bill_date").alias("month_year")).agg(
        F.count(F.lit(1)).alias("bill_count"),
        F.count("amount").alias("amount_count"),
        _money_sum().alias("monthly_revenue"),
        sum_if_status("amount", "payment_status", "Paid").alias("collected"),
    )


def monthly_revenue_from_parts(parts: DataFrame) -> DataFrame:
    """Final monthly revenue columns from `monthly_bills`-shaped sums."""
    return parts.select(
        "month_year",
        "bill_count",
        F.col("monthly_revenue").cast(SUM_MONEY).alias("monthly_revenue"),
        F.col("collected").cast(SUM_MONEY).alias("collected"),
        avg_money(F.col("monthly_revenue"), F.col("amount_count")).alias("avg_bill"),
    )


def monthly_revenue(m: Clinic) -> DataFrame:
    """Per bill month -> month_year, bill_count, monthly_revenue, collected, avg_bill."""
    return monthly_revenue_from_parts(monthly_bills(m.billing))


def _monthly_amounts(m: Clinic) -> DataFrame:
    return m.billing.groupBy(month_key("bill_date").alias("month_year")).agg(
        _money_sum().alias("monthly_revenue")
    )


def running_revenue(m: Clinic) -> DataFrame:
    """Monthly revenue and its never-reset cumulative total (null month first)."""
    w = Window.orderBy(F.col("month_year").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _monthly_amounts(m).withColumn(
        "running_total", F.sum("monthly_revenue").over(w).cast(SUM_MONEY)
    )


def revenue_mom_change(m: Clinic) -> DataFrame:
    """Change from the previous month that has bills, in percent (one decimal)."""
    w = Window.orderBy(F.col("month_year").asc_nulls_first())
    monthly = _monthly_amounts(m).withColumn(
        "prev_month_revenue", F.lag("monthly_revenue").over(w)
    )
    return monthly.withColumn(
        "mom_change_pct",
        pct(F.col("monthly_revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue")),
    )


def revenue_peak_trough(m: Clinic) -> DataFrame:
    """Best and worst bill month (earliest on ties) and the drop between them."""
    months = _monthly_amounts(m).where(
        F.col("month_year").isNotNull() & F.col("monthly_revenue").isNotNull()
    )
    # One aggregate over one row per month: the peak is the least
    # (-revenue, month) pair and the trough the least (revenue, month) pair,
    # so ties go to the earliest month.
    rev, month = F.col("monthly_revenue"), F.col("month_year")
    out = months.agg(
        F.min_by(month, F.struct(-rev, month)).alias("peak_month"),
        F.max(rev).alias("peak_revenue"),
        F.min_by(month, F.struct(rev, month)).alias("trough_month"),
        F.min(rev).alias("trough_revenue"),
    )
    return out.withColumn(
        "drop_pct",
        pct(F.col("peak_revenue") - F.col("trough_revenue"), F.col("peak_revenue")),
    )


def period_revenue_comparison(
    m: Clinic, periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS
) -> DataFrame:
    """Average monthly revenue per named month range (ranges may overlap)."""
    spark: SparkSession = m.raw_billing.sparkSession
    ranges = spark.createDataFrame(
        list(periods),
        StructType(
            [
                StructField("period", StringType(), False),
                StructField("first_month", StringType(), False),
                StructField("last_month", StringType(), False),
            ]
        ),
    )
    months = _monthly_amounts(m).where(
        F.col("month_year").isNotNull() & F.col("monthly_revenue").isNotNull()
    )
    # Ranges are a handful of parameter rows; the months side is one row per
    # month. The range join therefore compares a few dozen pairs at most.
    joined = ranges.join(
        F.broadcast(months),
        F.col("month_year").between(F.col("first_month"), F.col("last_month")),
        "left",
    )
    return joined.groupBy("period").agg(
        F.count("monthly_revenue").alias("months_with_bills"),
        avg_money(F.sum("monthly_revenue"), F.count("monthly_revenue")).alias(
            "avg_monthly_revenue"
        ),
    )


def _bills_of_known_patients(m: Clinic) -> DataFrame:
    """Per-patient bill sums joined to the patient's attributes.

    Bills are reduced to one row per patient before the join, so a patient
    with a third of all bills costs one row in the join, not a skewed shuffle.
    """
    per_patient = m.billing.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("bills"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").alias("spend"),
    )
    return per_patient.join(m.patients, "patient_id", "inner")


def revenue_by_insurer(m: Clinic) -> DataFrame:
    """Per insurer of billed patients -> patients, bills, revenue, mean bill."""
    j = _bills_of_known_patients(m)
    return j.groupBy("insurance_provider").agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.sum("bills").alias("total_bills"),
        F.sum("spend").cast(SUM_MONEY).alias("total_revenue"),
        avg_money(F.sum("spend"), F.sum("amount_count")).alias("avg_bill"),
    )


def spend_by_age_gender(m: Clinic) -> DataFrame:
    """Per (age_group, gender) of billed patients -> patients, bills, spend, mean."""
    j = _bills_of_known_patients(m)
    return j.groupBy("age_group", "gender").agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.sum("bills").alias("total_bills"),
        F.sum("spend").cast(SUM_MONEY).alias("total_spend"),
        avg_money(F.sum("spend"), F.sum("amount_count")).alias("avg_spend_per_bill"),
    )


def top_spending_patients(m: Clinic, k: int = 10) -> DataFrame:
    """The k patients with the highest total billed amount (ties by id)."""
    j = _bills_of_known_patients(m)
    return (
        j.select(
            "patient_id",
            full_name("first_name", "last_name").alias("patient_name"),
            "age_group",
            "insurance_provider",
            F.col("bills").alias("total_bills"),
            F.col("spend").cast(SUM_MONEY).alias("total_spend"),
        )
        .orderBy(F.desc_nulls_last("total_spend"), F.asc("patient_id"))
        .limit(k)
    )


# Reference SQL (DuckDB, raw tables as views) stating what the jobs above return.

REVENUE_SUMMARY_SQL = with_typed(f"""
, s AS (SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(coalesce(sum(CASE WHEN payment_status = 'Paid' THEN amount END), 0) AS DECIMAL(22,2)) AS collected,
       CAST(coalesce(sum(CASE WHEN payment_status = 'Pending' THEN amount END), 0) AS DECIMAL(22,2)) AS outstanding,
       CAST(coalesce(sum(CASE WHEN payment_status = 'Failed' THEN amount END), 0) AS DECIMAL(22,2)) AS failed
  FROM b)
SELECT *, {pct_money_sql('collected', 'total_revenue')} AS collection_rate_pct FROM s
""")

REVENUE_BY_STATUS_METHOD_SQL = with_typed(f"""
SELECT payment_status, payment_method, count(*) AS bill_count,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       {avg_money_sql('sum(amount)', 'count(amount)')} AS avg_amount
FROM b GROUP BY payment_status, payment_method
""")

MONTHLY_REVENUE_SQL = with_typed(f"""
SELECT strftime(bill_date, '%Y-%m') AS month_year, count(*) AS bill_count,
       CAST(sum(amount) AS DECIMAL(22,2)) AS monthly_revenue,
       CAST(coalesce(sum(CASE WHEN payment_status = 'Paid' THEN amount END), 0) AS DECIMAL(22,2)) AS collected,
       {avg_money_sql('sum(amount)', 'count(amount)')} AS avg_bill
FROM b GROUP BY 1
""")

REVENUE_BY_INSURER_SQL = with_typed(f"""
SELECT p.insurance_provider, count(DISTINCT p.patient_id) AS patient_count, count(*) AS total_bills,
       CAST(sum(b.amount) AS DECIMAL(22,2)) AS total_revenue,
       {avg_money_sql('sum(b.amount)', 'count(b.amount)')} AS avg_bill
FROM p JOIN b ON p.patient_id = b.patient_id GROUP BY p.insurance_provider
""")

RUNNING_REVENUE_SQL = with_typed("""
, mth AS (SELECT strftime(bill_date, '%Y-%m') AS month_year, CAST(sum(amount) AS DECIMAL(22,2)) AS monthly_revenue
          FROM b GROUP BY 1)
SELECT month_year, monthly_revenue,
       CAST(sum(monthly_revenue) OVER (ORDER BY month_year NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_total
FROM mth
""")

REVENUE_MOM_CHANGE_SQL = with_typed(f"""
, mth AS (SELECT strftime(bill_date, '%Y-%m') AS month_year, CAST(sum(amount) AS DECIMAL(22,2)) AS monthly_revenue
          FROM b GROUP BY 1)
, lagged AS (SELECT month_year, monthly_revenue,
             lag(monthly_revenue) OVER (ORDER BY month_year NULLS FIRST) AS prev_month_revenue FROM mth)
SELECT month_year, monthly_revenue, prev_month_revenue,
       {pct_money_sql('monthly_revenue - prev_month_revenue', 'prev_month_revenue')} AS mom_change_pct
FROM lagged
""")

REVENUE_PEAK_TROUGH_SQL = with_typed(f"""
, mth AS (SELECT strftime(bill_date, '%Y-%m') AS month_year, sum(amount) AS rev
          FROM b WHERE bill_date IS NOT NULL GROUP BY 1 HAVING sum(amount) IS NOT NULL)
, pk AS (SELECT month_year AS peak_month, CAST(rev AS DECIMAL(22,2)) AS peak_revenue FROM mth
         ORDER BY rev DESC, month_year LIMIT 1)
, tr AS (SELECT month_year AS trough_month, CAST(rev AS DECIMAL(22,2)) AS trough_revenue FROM mth
         ORDER BY rev ASC, month_year LIMIT 1)
SELECT peak_month, peak_revenue, trough_month, trough_revenue,
       {pct_money_sql('peak_revenue - trough_revenue', 'peak_revenue')} AS drop_pct
FROM pk, tr
""")

SPEND_BY_AGE_GENDER_SQL = with_typed(f"""
SELECT p.age_group, p.gender, count(DISTINCT p.patient_id) AS patient_count, count(*) AS total_bills,
       CAST(sum(b.amount) AS DECIMAL(22,2)) AS total_spend,
       {avg_money_sql('sum(b.amount)', 'count(b.amount)')} AS avg_spend_per_bill
FROM p JOIN b ON p.patient_id = b.patient_id GROUP BY p.age_group, p.gender
""")

TOP_SPENDING_PATIENTS_SQL = with_typed("""
SELECT p.patient_id, p.first_name || ' ' || p.last_name AS patient_name, p.age_group, p.insurance_provider,
       count(*) AS total_bills, CAST(sum(b.amount) AS DECIMAL(22,2)) AS total_spend
FROM p JOIN b ON p.patient_id = b.patient_id
GROUP BY p.patient_id, p.first_name, p.last_name, p.age_group, p.insurance_provider
ORDER BY total_spend DESC NULLS LAST, p.patient_id LIMIT 10
""")
