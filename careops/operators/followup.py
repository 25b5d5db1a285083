"""Lists for follow-up: missed visits and rebooking, failed bills to retry, unbilled treatments, forecasts.

A patient's visits are never put in order as a whole. They are counted per day, and only days are
ordered, so a patient with very many visits is a short list of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.expressions import SUM_MONEY, count_status, full_name, month_key
from careops.functions.sql import with_typed
from careops.operators.staffing import is_clock
from careops.sources.tables import Clinic

STAGES = ("Collected", "Outstanding", "Failed", "Unbilled")


def _moment() -> Column:
    """Place of a visit among its patient's: by date, time (unreadable first) and id."""
    time = F.trim("appointment_time")
    return F.struct("appointment_date", F.when(is_clock(time), F.lpad(time, 8, "0")).alias("time"), "appointment_id")


def _dated_visits(m: Clinic) -> DataFrame:
    return m.appointments.where("appointment_date is not null").withColumn("moment", _moment())


def repeat_no_show_patients(m: Clinic, shortest: int = 2) -> DataFrame:
    """Patients who missed `shortest` or more visits with no completed one between, and their next visit.

    Visits with another outcome neither count nor break a run. The next visit
    is the first scheduled one after the last that was missed or completed.
    """
    visits = _dated_visits(m)
    done = F.count_if(F.col("status") == "Completed")
    earlier = Window.partitionBy("patient_id").orderBy("appointment_date").rowsBetween(Window.unboundedPreceding, -1)
    days = visits.groupBy("patient_id", "appointment_date").agg(done.alias("done")).select(
        "patient_id", "appointment_date", F.coalesce(F.sum("done").over(earlier), F.lit(0)).alias("before"),
        F.sum("done").over(Window.partitionBy("patient_id")).alias("all_done"))
    # A run is known by the number of completed visits before it.
    same_day = Window.partitionBy("patient_id", "appointment_date").orderBy("moment")
    runs = (
        visits.where(F.col("status").isin("No-show", "Completed"))
        .select("patient_id", "appointment_date", "status", done.over(same_day).alias("today"))
        .where("status = 'No-show'")
        .join(days, ["patient_id", "appointment_date"])
        .groupBy("patient_id", (F.col("before") + F.col("today")).alias("run"), "all_done")
        .agg(F.count(F.lit(1)).alias("missed"))
        .groupBy("patient_id")
        .agg(F.max("missed").alias("longest_run"),
             F.coalesce(F.max(F.when(F.col("run") == F.col("all_done"), F.col("missed"))), F.lit(0)).alias("current_run"))
        .where(F.col("longest_run") >= shortest)
    )
    seen = visits.join(runs.select("patient_id"), "patient_id", "left_semi")
    last = seen.where(F.col("status").isin("No-show", "Completed")).groupBy("patient_id").agg(F.max("moment").alias("last"))
    coming = seen.where("status = 'Scheduled'").join(last, "patient_id").where("moment > last").groupBy(
        "patient_id").agg(F.min("moment").alias("next"))
    return (
        m.raw_patients.join(runs, "patient_id").join(coming, "patient_id", "left")
        .select("patient_id", full_name("first_name", "last_name").alias("patient_name"), "contact_number",
                "longest_run", "current_run", F.col("next.appointment_id").alias("next_appointment_id"),
                F.col("next.appointment_date").alias("next_appointment_date"))
    )


def doctor_rebooking_gap(m: Clinic) -> DataFrame:
    """Days from a missed visit to the same patient's next one, per specialization of the missed doctor.

    Only cancelled visits don't count as a next one. A missed visit that isn't
    the last of its day has a gap of 0 days, so just the last of each day is compared with the next day.
    """
    visits = _dated_visits(m).where("status is null or status <> 'Cancelled'")
    following = F.lead("appointment_date").over(Window.partitionBy("patient_id").orderBy("appointment_date"))
    last = (
        visits.groupBy("patient_id", "appointment_date")
        .agg(F.max(F.struct("moment", "status", "doctor_id")).alias("last"))
        .select("last.*", F.date_diff(following, "appointment_date").alias("gap"))
        .where("status = 'No-show'")
        .groupBy("doctor_id", "gap").agg(F.count(F.lit(1)).alias("n"))
    )
    missed = visits.where("status = 'No-show'").groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n"))
    same_day = missed.unionByName(last.select("doctor_id", (-F.col("n")).alias("n"))).groupBy("doctor_id").agg(
        F.sum("n").alias("n")).select("doctor_id", F.lit(0).alias("gap"), "n").where("n > 0")
    gaps = last.unionByName(same_day).join(m.raw_doctors.select("doctor_id", "specialization"), "doctor_id", "left")
    rebooked = F.when(F.col("gap").isNotNull(), F.col("n"))
    return gaps.groupBy("specialization").agg(
        F.sum("n").alias("no_shows"),
        F.coalesce(F.sum(F.when(F.col("gap").isNull(), F.col("n"))), F.lit(0)).alias("not_rebooked"),
        F.try_divide(F.sum(F.col("gap") * F.col("n")), F.sum(rebooked)).alias("avg_gap_days"),
        F.percentile("gap", F.lit(0.5), F.coalesce(rebooked, F.lit(0))).alias("median_gap_days"))


def failed_payment_retry_list(m: Clinic) -> DataFrame:
    """Every failed bill that wasn't paid since, with the method that last worked for its patient."""
    bills = m.billing
    paid = bills.where("payment_status = 'Paid'")
    worked = (
        paid.where("bill_date is not null and payment_method is not null")
        .groupBy("patient_id", "bill_date", "bill_id").agg(F.min("payment_method").alias("method"))
        .groupBy("patient_id").agg(F.max(F.struct("bill_date", "bill_id", "method")).alias("last"))
    )
    failed = bills.where("payment_status = 'Failed'").select(
        "bill_id", "patient_id", "bill_date", "amount", F.col("payment_method").alias("failed_method")).distinct()
    return (
        failed.join(paid.select("bill_id"), "bill_id", "left_anti").join(worked, "patient_id", "left")
        .select("bill_id", "patient_id", "bill_date", "amount", "failed_method",
                F.col("last.method").alias("last_paid_method"), F.col("last.bill_date").alias("last_paid_date"))
    )


def treatment_stages(m: Clinic) -> DataFrame:
    """How far each treatment's value came -> treatment_id, value, stage.

    A treatment is collected if any bill for it was paid, otherwise outstanding if any is
    pending, otherwise failed, and unbilled if it has no bill. Its value is the highest cost among its rows.
    """
    status = F.when(F.col("payment_status") == "Paid", 0).when(F.col("payment_status") == "Pending", 1).otherwise(2)
    bills = m.raw_billing.groupBy("treatment_id").agg(F.min(status).alias("at"))
    treatments = m.treatments.groupBy("treatment_id").agg(
        F.coalesce(F.max("cost"), F.lit(0)).cast(SUM_MONEY).alias("value"))
    stages = F.array(*map(F.lit, STAGES))
    return treatments.join(bills, "treatment_id", "left").select(
        "treatment_id", "value", stages[F.coalesce("at", F.lit(3))].alias("stage"))


def treatment_branches(m: Clinic) -> DataFrame:
    """Each distinct branch that a treatment's rows reach -> treatment_id, hospital_branch."""
    return (
        m.raw_treatments.select("treatment_id", "appointment_id")
        .join(m.raw_appointments.select("appointment_id", "doctor_id"), "appointment_id")
        .select("treatment_id", "doctor_id").distinct()
        .join(m.raw_doctors.select("doctor_id", "hospital_branch"), "doctor_id")
        .select("treatment_id", "hospital_branch").distinct()
    )


def unbilled_treatments(m: Clinic) -> DataFrame:
    """Treatments without a bill, with their branch, so that they can be billed."""
    return treatment_stages(m).where("stage = 'Unbilled'").join(treatment_branches(m), "treatment_id", "left").select(
        "treatment_id", "hospital_branch", "value")


def revenue_leakage(m: Clinic) -> DataFrame:
    """Treatments and their value per branch and stage: collected, outstanding, failed or never billed."""
    return treatment_stages(m).join(treatment_branches(m), "treatment_id", "left").groupBy("hospital_branch", "stage").agg(
        F.count(F.lit(1)).alias("treatment_count"), F.sum("value").cast(SUM_MONEY).alias("treatment_value"))


def doctor_visit_forecast(m: Clinic, last_month: dt.date = dt.date(2024, 9, 1), months: int = 3) -> DataFrame:
    """Visits expected of each doctor in the months after `last_month`, beside those that came.

    The clinic's visits in the same month a year earlier, times its growth
    over the year, give the season. Each doctor gets the share they had in the last
    twelve months. Without visits a year earlier, the mean month stands in for the season.
    """
    first = lambda ahead: F.add_months(F.lit(last_month), ahead)
    # One row a doctor and month; visits of unknown doctors are left out.
    counts = (
        m.appointments.where("appointment_date is not null")
        .groupBy("doctor_id", F.trunc("appointment_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
        .join(m.raw_doctors.select("doctor_id"), "doctor_id", "left_semi")
    )
    history = counts.where(F.col("month") <= F.lit(last_month))
    clinic = history.groupBy("month").agg(F.sum("n").alias("n"))
    year_ago = clinic.select(F.add_months("month", 12).alias("month"), F.col("n").alias("before"))
    recent = F.col("month") > first(-12)
    # One row each: growth over the months that both years have, and the mean recent month.
    growth = clinic.join(year_ago, "month").where(recent).agg(
        F.coalesce(F.try_divide(F.sum("n"), F.sum("before")), F.lit(1.0)).alias("growth"))
    level = clinic.where(recent).agg(F.coalesce(F.avg("n"), F.lit(0.0)).alias("level"), F.sum("n").alias("total"))
    ahead = (
        m.raw_patients.sparkSession.range(1, months + 1).select(F.add_months(F.lit(last_month), F.col("id").cast("int")).alias("month"))
        .join(year_ago, "month", "left").join(F.broadcast(growth), F.lit(True)).join(F.broadcast(level), F.lit(True))
        .select("month", F.coalesce(F.col("before") * F.col("growth"), "level").alias("clinic"), "total")
    )
    share = history.where(recent).groupBy("doctor_id").agg(F.sum("n").alias("own"))
    expected = m.raw_doctors.select("doctor_id").join(share, "doctor_id", "left").join(F.broadcast(ahead), F.lit(True))
    return expected.join(counts, ["doctor_id", "month"], "left").select(
        "doctor_id", month_key("month").alias("month_year"),
        F.coalesce(F.try_divide(F.col("clinic") * F.col("own"), F.col("total")), F.lit(0.0)).alias("expected_visits"),
        F.coalesce("n", F.lit(0)).alias("actual_visits"))


# Reference SQL (DuckDB, raw tables as views) stating what the lists above return, with whole patients in order.

_ORDERED = with_typed("""
, v AS (SELECT a.*, row_number() OVER (PARTITION BY patient_id ORDER BY appointment_date,
               try_strptime(trim(appointment_time), '%H:%M:%S') NULLS FIRST, appointment_id) AS n
        FROM a WHERE appointment_date IS NOT NULL)
""")

REPEAT_NO_SHOW_PATIENTS_SQL = _ORDERED + """
, r AS (SELECT *, count_if(status = 'Completed') OVER (PARTITION BY patient_id ORDER BY n) AS run,
               max(CASE WHEN status IN ('No-show', 'Completed') THEN n END) OVER (PARTITION BY patient_id) AS last_n FROM v)
, runs AS (SELECT patient_id, run, count_if(status = 'No-show') AS missed FROM r GROUP BY ALL)
, g AS (SELECT patient_id, max(missed) AS longest_run, arg_max(missed, run) AS current_run FROM runs GROUP BY 1)
, nx AS (SELECT patient_id, arg_min(appointment_id, n) AS id, arg_min(appointment_date, n) AS day
         FROM r WHERE status = 'Scheduled' AND n > last_n GROUP BY 1)
SELECT p.patient_id, p.first_name || ' ' || p.last_name AS patient_name, p.contact_number, g.longest_run, g.current_run,
       nx.id AS next_appointment_id, nx.day AS next_appointment_date
FROM p JOIN g ON p.patient_id = g.patient_id LEFT JOIN nx ON p.patient_id = nx.patient_id WHERE g.longest_run >= 2
"""

DOCTOR_REBOOKING_GAP_SQL = _ORDERED + """
, l AS (SELECT *, lead(appointment_date) OVER (PARTITION BY patient_id ORDER BY n) - appointment_date AS gap
        FROM v WHERE status IS DISTINCT FROM 'Cancelled')
SELECT d.specialization, count(*) AS no_shows, count_if(gap IS NULL) AS not_rebooked, avg(gap) AS avg_gap_days,
       CAST(median(gap) AS DOUBLE) AS median_gap_days
FROM l LEFT JOIN d ON l.doctor_id = d.doctor_id WHERE l.status = 'No-show' GROUP BY 1
"""

FAILED_PAYMENT_RETRY_LIST_SQL = with_typed("""
, w AS (SELECT patient_id, payment_method, bill_date, row_number() OVER (
          PARTITION BY patient_id ORDER BY bill_date DESC, bill_id DESC, payment_method) AS n
        FROM b WHERE payment_status = 'Paid' AND bill_date IS NOT NULL AND payment_method IS NOT NULL)
SELECT DISTINCT b.bill_id, b.patient_id, b.bill_date, b.amount, b.payment_method AS failed_method,
       w.payment_method AS last_paid_method, w.bill_date AS last_paid_date
FROM b LEFT JOIN w ON b.patient_id = w.patient_id AND w.n = 1
WHERE b.payment_status = 'Failed' AND NOT EXISTS (
  SELECT 1 FROM b other WHERE other.bill_id = b.bill_id AND other.payment_status = 'Paid')
""")

REVENUE_LEAKAGE_SQL = with_typed("""
, s AS (SELECT treatment_id, coalesce(max(cost), 0) AS value,
               CASE WHEN EXISTS (SELECT 1 FROM b WHERE b.treatment_id = t.treatment_id AND payment_status = 'Paid') THEN 'Collected'
                    WHEN EXISTS (SELECT 1 FROM b WHERE b.treatment_id = t.treatment_id AND payment_status = 'Pending') THEN 'Outstanding'
                    WHEN EXISTS (SELECT 1 FROM b WHERE b.treatment_id = t.treatment_id) THEN 'Failed' ELSE 'Unbilled' END AS stage
        FROM t GROUP BY treatment_id)
, r AS (SELECT DISTINCT t.treatment_id, d.hospital_branch
        FROM t JOIN a ON t.appointment_id = a.appointment_id JOIN d ON a.doctor_id = d.doctor_id)
SELECT r.hospital_branch, s.stage, count(*) AS treatment_count, CAST(sum(s.value) AS DECIMAL(22,2)) AS treatment_value
FROM s LEFT JOIN r ON s.treatment_id = r.treatment_id GROUP BY 1, 2
""")
