"""Collection follow-up: unpaid and failed bills, billing delay, and what moves monthly revenue.

Bills are first added up per treatment or patient, so a treatment or patient
that holds a large part of all bills meets the other tables as a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.functions.expressions import SUM_MONEY, month_key, pct, sum_if_status
from careops.functions.sql import pct_money_sql, with_typed
from careops.sources.tables import Clinic

AS_OF = dt.date(2024, 12, 31)


def _money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(SUM_MONEY)


def _treatment_dates(m: Clinic) -> DataFrame:
    """Earliest readable date of each treatment."""
    return m.treatments.groupBy("treatment_id").agg(F.min("treatment_date").alias("treated_on"))


def outstanding_aging(m: Clinic, as_of: dt.date = AS_OF) -> DataFrame:
    """Pending bills per insurer and age of the bill on a given day.

    Self-paying and unknown patients share the null insurer.
    """
    age = F.date_diff(F.lit(as_of), "bill_date")
    band = (
        F.when(age < 0, "later").when(age <= 30, "0-30").when(age <= 60, "31-60")
        .when(age <= 90, "61-90").when(age > 90, "over 90")
    )
    per_patient = (
        m.billing.where(F.col("payment_status") == "Pending")
        .groupBy("patient_id", band.alias("age_band"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    insurers = m.raw_patients.select("patient_id", "insurance_provider")
    return (
        per_patient.join(insurers, "patient_id", "left")
        .groupBy("insurance_provider", "age_band")
        .agg(F.sum("n").alias("bill_count"), _money(F.sum("amount")).alias("outstanding"))
    )


def failed_payment_drivers(m: Clinic) -> DataFrame:
    """Failed share of billed revenue per payment method, insurer, treatment type and branch.

    A bill counts once under each value it reaches, and under null if it
    reaches none.
    """
    bills = m.billing
    sums = [
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("billed"),
        sum_if_status("amount", "payment_status", "Failed").alias("failed"),
    ]
    per_patient = bills.groupBy("patient_id").agg(*sums)
    per_treatment = bills.groupBy("treatment_id").agg(*sums)
    treated = m.raw_treatments.select("treatment_id", "appointment_id", "treatment_type")
    branches = (
        treated.join(m.raw_appointments.select("appointment_id", "doctor_id"), "appointment_id")
        .select("treatment_id", "doctor_id").distinct()
        .join(m.raw_doctors.select("doctor_id", "hospital_branch"), "doctor_id")
        .select("treatment_id", "hospital_branch").distinct()
    )
    found = {
        "payment_method": bills.groupBy("payment_method").agg(*sums),
        "insurance_provider": per_patient.join(
            m.raw_patients.select("patient_id", "insurance_provider"), "patient_id", "left"),
        "treatment_type": per_treatment.join(
            treated.select("treatment_id", "treatment_type").distinct(), "treatment_id", "left"),
        "hospital_branch": per_treatment.join(branches, "treatment_id", "left"),
    }
    parts = [
        df.select(F.lit(factor).alias("factor"), F.col(factor).alias("value"), "n", "billed", "failed")
        for factor, df in found.items()
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return rows.groupBy("factor", "value").agg(
        F.sum("n").alias("bill_count"),
        _money(F.sum("billed")).alias("billed_amount"),
        _money(F.sum("failed")).alias("failed_amount"),
    ).withColumn("failed_share_pct", pct(F.col("failed_amount"), F.col("billed_amount")))


def treatment_to_bill_lag(m: Clinic) -> DataFrame:
    """Days from treatment to bill per payment method and month of billing."""
    per_day = (
        m.billing.where(F.col("bill_date").isNotNull())
        .groupBy("treatment_id", "payment_method", "bill_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lags = (
        per_day.join(_treatment_dates(m).where(F.col("treated_on").isNotNull()), "treatment_id")
        .groupBy("payment_method", month_key("bill_date").alias("month_year"),
                 F.date_diff("bill_date", "treated_on").alias("lag"))
        .agg(F.sum("n").alias("n"))
    )
    return lags.groupBy("payment_method", "month_year").agg(
        F.sum("n").alias("bill_count"),
        (F.sum(F.col("lag") * F.col("n")) / F.sum("n")).alias("avg_lag_days"),
        F.percentile("lag", F.lit(0.5), F.col("n")).alias("median_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


def monthly_revenue_drivers(m: Clinic) -> DataFrame:
    """Demand, working doctors, revenue and carried-over revenue side by side per month."""
    done = F.col("status") == "Completed"
    visits = (
        m.appointments.where(F.col("appointment_date").isNotNull())
        .groupBy(month_key("appointment_date").alias("month_year"), "doctor_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(done).alias("done"))
        .groupBy("month_year")
        .agg(
            F.sum("n").alias("total_appointments"),
            F.sum("done").alias("completed"),
            F.count_if((F.col("done") > 0) & F.col("doctor_id").isNotNull()).alias("active_doctors"),
        )
    )
    per_treatment = (
        m.billing.where(F.col("bill_date").isNotNull())
        .groupBy("treatment_id", F.trunc("bill_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    bills = (
        per_treatment.join(_treatment_dates(m), "treatment_id", "left")
        .groupBy(month_key("month").alias("month_year"))
        .agg(
            F.sum("n").alias("bill_count"),
            F.sum("amount").alias("monthly_revenue"),
            F.sum(F.when(F.col("treated_on") < F.col("month"), F.col("amount"))).alias("carried_over_revenue"),
        )
    )
    counts = ("total_appointments", "completed", "active_doctors", "bill_count")
    return visits.join(bills, "month_year", "full").select(
        "month_year",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        *[_money(F.col(c)).alias(c) for c in ("monthly_revenue", "carried_over_revenue")],
    )


# Reference SQL (DuckDB, raw tables as views) stating what the reports above return.

_TREATED = ", td AS (SELECT treatment_id, min(treatment_date) AS treated_on FROM t GROUP BY 1)"

OUTSTANDING_AGING_SQL = with_typed("""
, aged AS (SELECT b.*, DATE '2024-12-31' - bill_date AS age,
                  (SELECT any_value(insurance_provider) FROM p WHERE p.patient_id = b.patient_id) AS insurance_provider
           FROM b WHERE payment_status = 'Pending')
SELECT insurance_provider,
       CASE WHEN age < 0 THEN 'later' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' WHEN age > 90 THEN 'over 90' END AS age_band,
       count(*) AS bill_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS outstanding
FROM aged GROUP BY 1, 2
""")

FAILED_PAYMENT_DRIVERS_SQL = with_typed(f"""
, reached AS (
  SELECT 'payment_method' AS factor, payment_method AS value, b.* FROM b
  UNION ALL SELECT 'insurance_provider', p.insurance_provider, b.* FROM b LEFT JOIN p ON b.patient_id = p.patient_id
  UNION ALL SELECT 'treatment_type', r.treatment_type, b.* FROM b
            LEFT JOIN (SELECT DISTINCT treatment_id, treatment_type FROM t) r ON b.treatment_id = r.treatment_id
  UNION ALL SELECT 'hospital_branch', r.hospital_branch, b.* FROM b
            LEFT JOIN (SELECT DISTINCT treatment_id, hospital_branch FROM t
                       JOIN a ON t.appointment_id = a.appointment_id JOIN d ON a.doctor_id = d.doctor_id) r
            ON b.treatment_id = r.treatment_id)
, g AS (SELECT factor, value, count(*) AS bill_count,
               CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS billed_amount,
               CAST(coalesce(sum(amount) FILTER (payment_status = 'Failed'), 0) AS DECIMAL(22,2)) AS failed_amount
        FROM reached GROUP BY 1, 2)
SELECT *, {pct_money_sql('failed_amount', 'billed_amount')} AS failed_share_pct FROM g
""")

TREATMENT_TO_BILL_LAG_SQL = with_typed(_TREATED + """
SELECT payment_method, strftime(bill_date, '%Y-%m') AS month_year, count(*) AS bill_count,
       avg(bill_date - treated_on) AS avg_lag_days, median(bill_date - treated_on) AS median_lag_days,
       CAST(max(bill_date - treated_on) AS INTEGER) AS max_lag_days
FROM b JOIN td ON b.treatment_id = td.treatment_id
WHERE bill_date IS NOT NULL AND treated_on IS NOT NULL GROUP BY 1, 2
""")

MONTHLY_REVENUE_DRIVERS_SQL = with_typed(_TREATED + """
, v AS (SELECT strftime(appointment_date, '%Y-%m') AS month_year, count(*) AS n,
               count_if(status = 'Completed') AS done,
               count(DISTINCT doctor_id) FILTER (status = 'Completed') AS doctors
        FROM a WHERE appointment_date IS NOT NULL GROUP BY 1)
, r AS (SELECT strftime(bill_date, '%Y-%m') AS month_year, count(*) AS n, sum(amount) AS amount,
               sum(amount) FILTER (strftime(treated_on, '%Y-%m') < strftime(bill_date, '%Y-%m')) AS carried
        FROM b LEFT JOIN td ON b.treatment_id = td.treatment_id WHERE bill_date IS NOT NULL GROUP BY 1)
SELECT coalesce(v.month_year, r.month_year) AS month_year, coalesce(v.n, 0) AS total_appointments,
       coalesce(v.done, 0) AS completed, coalesce(v.doctors, 0) AS active_doctors, coalesce(r.n, 0) AS bill_count,
       CAST(coalesce(r.amount, 0) AS DECIMAL(22,2)) AS monthly_revenue,
       CAST(coalesce(r.carried, 0) AS DECIMAL(22,2)) AS carried_over_revenue
FROM v FULL JOIN r ON v.month_year = r.month_year
""")
