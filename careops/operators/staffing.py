"""Staffing and loyalty: when doctors are busy, fair no-show comparison, returning patients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.expressions import count_status, pct
from careops.functions.sql import pct_count_sql, with_typed
from careops.sources.tables import Clinic

_CLOCK = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def is_clock(text: Column) -> Column:
    """True for a 24-hour clock time such as 9:05:00."""
    return text.rlike(_CLOCK)


def visit_hour(time: str) -> Column:
    """Hour of a 24-hour clock time such as 9:05:00; null if unreadable."""
    text = F.trim(F.col(time))
    return F.when(is_clock(text), F.split_part(text, F.lit(":"), F.lit(1)).try_cast("int"))


def doctor_weekday_load(m: Clinic) -> DataFrame:
    """Visits and no-shows per known doctor, weekday (Monday is 1) and hour.

    Unreadable dates and times form groups of their own, so no visit is lost.
    """
    load = m.appointments.groupBy(
        "doctor_id",
        (F.weekday("appointment_date") + 1).alias("weekday"),
        visit_hour("appointment_time").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("total_appointments"), count_status("status", "No-show").alias("no_shows"))
    return load.join(m.raw_doctors.select("doctor_id"), "doctor_id", "left_semi")


def doctor_no_show_expected(m: Clinic) -> DataFrame:
    """Each doctor's no-shows against those expected from similar visits.

    Visits are similar if they share the reason and their patients share age
    group and insurer. A doctor's expected no-shows add up, over their visits, the
    clinic-wide share of no-shows among similar ones.
    """
    kind = ["reason_for_visit", "age_group", "insurance_provider"]
    visits = (
        m.raw_appointments.groupBy("doctor_id", "patient_id", "reason_for_visit")
        .agg(F.count(F.lit(1)).alias("n"), count_status("status", "No-show").alias("missed"))
        .join(m.raw_doctors.select("doctor_id"), "doctor_id", "left_semi")
        .join(m.raw_patients.select("patient_id", "age_group", "insurance_provider"), "patient_id", "left")
        .groupBy("doctor_id", *kind)
        .agg(F.sum("n").alias("n"), F.sum("missed").alias("missed"))
    )
    clinic = visits.groupBy(*[F.col(c).alias(f"all_{c}") for c in kind]).agg(
        (F.sum("missed") / F.sum("n")).alias("share"))
    similar = [F.col(c).eqNullSafe(F.col(f"all_{c}")) for c in kind]
    return visits.join(clinic, similar).groupBy("doctor_id").agg(
        F.sum("n").alias("total_appointments"),
        F.sum("missed").alias("no_shows"),
        F.sum(F.col("n") * F.col("share")).alias("expected_no_shows"),
    ).withColumn("no_show_ratio", F.try_divide(F.col("no_shows"), F.col("expected_no_shows")))


def patient_return_rate(m: Clinic, days: int = 90) -> DataFrame:
    """Share of patients with a second completed visit within `days` of their first.

    Visits are counted per patient and day first, so the window over a patient
    holds at most one row a day, however many visits there are.
    """
    per_day = (
        m.appointments.where((F.col("status") == "Completed") & F.col("appointment_date").isNotNull())
        .groupBy("patient_id", "appointment_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = F.min("appointment_date").over(Window.partitionBy("patient_id"))
    early = F.date_diff("appointment_date", "first") <= days
    patients = (
        per_day.withColumn("first", first)
        .groupBy("patient_id")
        .agg((F.sum(F.when(early, F.col("n"))) > 1).alias("returned"))
        .join(m.raw_patients.select("patient_id", "age_group", "insurance_provider"), "patient_id")
    )
    return patients.groupBy("age_group", "insurance_provider").agg(
        F.count(F.lit(1)).alias("patient_count"), F.count_if("returned").alias("returned_count"),
    ).withColumn("return_rate_pct", pct(F.col("returned_count"), F.col("patient_count")))


# Reference SQL (DuckDB, raw tables as views) stating what the reports above return.

DOCTOR_WEEKDAY_LOAD_SQL = with_typed("""
SELECT doctor_id, CAST(isodow(appointment_date) AS INTEGER) AS weekday,
       CAST(hour(try_strptime(trim(appointment_time), '%H:%M:%S')) AS INTEGER) AS hour,
       count(*) AS total_appointments, count_if(status = 'No-show') AS no_shows
FROM a WHERE doctor_id IN (SELECT doctor_id FROM d) GROUP BY 1, 2, 3
""")

DOCTOR_NO_SHOW_EXPECTED_SQL = with_typed("""
, v AS (SELECT a.doctor_id, CAST(coalesce(a.status = 'No-show', false) AS INTEGER) AS missed,
               avg(CAST(coalesce(a.status = 'No-show', false) AS INTEGER))
                 OVER (PARTITION BY a.reason_for_visit, p.age_group, p.insurance_provider) AS expected
        FROM a LEFT JOIN p ON a.patient_id = p.patient_id WHERE a.doctor_id IN (SELECT doctor_id FROM d))
SELECT doctor_id, count(*) AS total_appointments, CAST(sum(missed) AS BIGINT) AS no_shows,
       sum(expected) AS expected_no_shows, sum(missed) / nullif(sum(expected), 0) AS no_show_ratio
FROM v GROUP BY 1
""")

PATIENT_RETURN_RATE_SQL = with_typed(f"""
, v AS (SELECT patient_id, appointment_date AS seen, row_number() OVER (PARTITION BY patient_id ORDER BY appointment_date) AS n
        FROM a WHERE status = 'Completed' AND appointment_date IS NOT NULL)
, f AS (SELECT one.patient_id, coalesce(two.seen - one.seen <= 90, false) AS returned
        FROM v one LEFT JOIN v two ON one.patient_id = two.patient_id AND two.n = 2 WHERE one.n = 1)
SELECT age_group, insurance_provider, count(*) AS patient_count, count_if(returned) AS returned_count,
       {pct_count_sql('count_if(returned)', 'count(*)')} AS return_rate_pct
FROM f JOIN p ON f.patient_id = p.patient_id GROUP BY 1, 2
""")
