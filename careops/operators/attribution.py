"""Revenue attributed to doctors, specializations and branches.

Two ways connect a bill to a doctor:

* the **patient join** pairs every appointment of a patient with every bill of
  that patient. A patient with v visits and b bills gives v x b pairs, so
  revenue is multiplied. Reports joined this way exist in the clinic's
  reporting history, so the join is kept, under that name, to reproduce them.
* the **lineage join** follows bill -> treatment -> appointment -> doctor, so
  each bill counts once per treatment row it names.

Neither join is materialised pair by pair. Both sides are first reduced on
the join key (visits per doctor and patient; bills per patient or per
treatment), and the pair counts and sums are products of those partial
aggregates. The shuffle therefore carries one row per key instead of the
quadratic pair set, and a patient or doctor holding a third of all rows adds
one row per key to the join, never a skewed partition.

Both joins produce the same intermediate grain -- one row per (doctor_id,
patient_id) with the number of appointments that have a pair, the number of
pairs, the number of pairs with an amount, the revenue, and the no-show pairs
-- so every report below serves either join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.expressions import SUM_MONEY, avg_money, full_name, pct
from careops.functions.sql import avg_money_sql, pct_count_sql, with_typed
from careops.operators.ranking import rank_from_top, with_position
from careops.sources.tables import Clinic

PATIENT = "patient"
LINEAGE = "lineage"


def _patient_join_pairs(m: Clinic) -> DataFrame:
    visits = (
        m.raw_appointments.where(F.col("doctor_id").isNotNull())
        .groupBy("doctor_id", "patient_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("status") == "No-show").alias("ns"),
        )
    )
    bills = m.billing.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("b"),
        F.count("amount").alias("bv"),
        F.sum("amount").alias("s"),
    )
    j = visits.join(bills, "patient_id", "inner")
    return j.select(
        "doctor_id",
        "patient_id",
        F.col("n").alias("appts"),
        (F.col("n") * F.col("b")).alias("pairs"),
        (F.col("n") * F.col("bv")).alias("amount_pairs"),
        (F.col("s") * F.col("n")).alias("revenue"),
        (F.col("ns") * F.col("b")).alias("noshow_pairs"),
    )


def appointment_bill_weights(m: Clinic) -> DataFrame:
    """Per appointment_id: bill pairs reached through the lineage join.

    pairs (billing rows x treatment rows), amount_pairs (those with an amount)
    and revenue. Bills are summed per treatment_id and treatment rows counted
    per (treatment_id, appointment_id) before the two meet.
    """
    bills = m.billing.groupBy("treatment_id").agg(
        F.count(F.lit(1)).alias("b"),
        F.count("amount").alias("bv"),
        F.sum("amount").alias("s"),
    )
    treatments = m.raw_treatments.groupBy("treatment_id", "appointment_id").agg(
        F.count(F.lit(1)).alias("k")
    )
    j = treatments.join(bills, "treatment_id", "inner")
    return j.groupBy("appointment_id").agg(
        F.sum(F.col("k") * F.col("b")).alias("pairs"),
        F.sum(F.col("k") * F.col("bv")).alias("amount_pairs"),
        F.sum(F.col("s") * F.col("k")).alias("revenue"),
    )


def _lineage_pairs(m: Clinic) -> DataFrame:
    appts = m.raw_appointments.where(F.col("doctor_id").isNotNull()).select(
        "appointment_id", "doctor_id", "patient_id", "status"
    )
    j = appts.join(appointment_bill_weights(m), "appointment_id", "inner")
    return j.groupBy("doctor_id", "patient_id").agg(
        F.count(F.lit(1)).alias("appts"),
        F.sum("pairs").alias("pairs"),
        F.sum("amount_pairs").alias("amount_pairs"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(F.col("status") == "No-show", F.col("pairs")).otherwise(0)).alias(
            "noshow_pairs"
        ),
    )


def doctor_patient_pairs(m: Clinic, via: str = PATIENT) -> DataFrame:
    """Pair statistics per (doctor_id, patient_id), unknown doctors included."""
    if via == PATIENT:
        return _patient_join_pairs(m)
    if via == LINEAGE:
        return _lineage_pairs(m)
    raise ValueError(f"via must be {PATIENT!r} or {LINEAGE!r}, not {via!r}")


def _per_doctor(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("doctor_id").agg(
        F.sum("appts").alias("total_appointments"),
        F.sum("pairs").alias("pairs"),
        F.sum("amount_pairs").alias("amount_pairs"),
        F.sum("revenue").alias("revenue"),
        F.sum("noshow_pairs").alias("noshow_pairs"),
    )


def _doctor_attrs(m: Clinic) -> DataFrame:
    return m.doctors.select(
        "doctor_id",
        full_name("first_name", "last_name").alias("doctor_name"),
        "specialization",
        "hospital_branch",
    )


def revenue_by_doctor(m: Clinic, via: str = PATIENT) -> DataFrame:
    """Per doctor -> name, specialization, branch, appointments, revenue, mean.

    With via="patient" revenue is multiplied by visits per patient (see the
    module docstring); via="lineage" counts each bill once per treatment row.
    """
    return _doctor_rows(m, via).select(
        "doctor_id",
        "doctor_name",
        "specialization",
        "hospital_branch",
        "total_appointments",
        F.col("revenue").cast(SUM_MONEY).alias("total_revenue"),
        avg_money(F.col("revenue"), F.col("amount_pairs")).alias("avg_revenue_per_bill"),
    )


def _doctor_rows(m: Clinic, via: str) -> DataFrame:
    return _per_doctor(doctor_patient_pairs(m, via)).join(_doctor_attrs(m), "doctor_id")


def revenue_by_specialization(m: Clinic, via: str = PATIENT) -> DataFrame:
    """Per specialization -> doctors, appointments, revenue, mean per pair."""
    g = _doctor_rows(m, via).groupBy("specialization").agg(
        F.count(F.lit(1)).alias("doctor_count"),
        F.sum("total_appointments").alias("total_appointments"),
        F.sum("revenue").alias("revenue"),
        F.sum("amount_pairs").alias("amount_pairs"),
    )
    return g.select(
        "specialization",
        "doctor_count",
        "total_appointments",
        F.col("revenue").cast(SUM_MONEY).alias("total_revenue"),
        avg_money(F.col("revenue"), F.col("amount_pairs")).alias("avg_revenue_per_appt"),
    )


def specialization_revenue_published(m: Clinic) -> DataFrame:
    """Specialization summary for publication: lineage visits, revenue, mean bill."""
    return revenue_by_specialization(m, LINEAGE).select(
        "specialization",
        "total_appointments",
        "total_revenue",
        F.col("avg_revenue_per_appt").alias("avg_bill"),
    )


def branch_performance(m: Clinic, via: str = PATIENT) -> DataFrame:
    """Per branch -> doctors, appointments, patients, revenue, no-show rate of pairs."""
    pairs = doctor_patient_pairs(m, via).join(
        m.doctors.select("doctor_id", "hospital_branch"), "doctor_id"
    )
    # Both distinct counts come from one pass over rows already reduced to doctor and patient.
    out = pairs.groupBy("hospital_branch").agg(
        F.count_distinct("doctor_id").alias("doctor_count"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.sum("appts").alias("total_appointments"),
        F.sum("revenue").alias("revenue"),
        F.sum("pairs").alias("pairs"),
        F.sum("noshow_pairs").alias("noshow_pairs"),
    )
    return out.select(
        "hospital_branch",
        "doctor_count",
        "total_appointments",
        "unique_patients",
        F.col("revenue").cast(SUM_MONEY).alias("total_revenue"),
        pct(F.col("noshow_pairs"), F.col("pairs")).alias("no_show_rate_pct"),
    )


def doctor_revenue_rank(m: Clinic, via: str = PATIENT) -> DataFrame:
    """Doctors ranked by unrounded revenue within their specialization.

    Ties share a rank and leave a gap; a null revenue ranks last.
    """
    d = with_position(_doctor_rows(m, via), "revenue", within="specialization")
    return d.select(
        "doctor_id",
        "doctor_name",
        "specialization",
        F.round(F.col("revenue"), 2).cast(SUM_MONEY).alias("total_revenue"),
        rank_from_top().alias("rank_in_specialization"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the jobs above
# return, written as the literal pair joins that the plans above avoid.

_PATIENT_PAIRS = "a JOIN d ON a.doctor_id = d.doctor_id JOIN b ON a.patient_id = b.patient_id"
_LINEAGE_PAIRS = (
    "b JOIN t ON b.treatment_id = t.treatment_id JOIN a ON t.appointment_id = a.appointment_id "
    "JOIN d ON a.doctor_id = d.doctor_id"
)


def _by_doctor_sql(pairs: str) -> str:
    return with_typed(f"""
SELECT d.doctor_id, d.first_name || ' ' || d.last_name AS doctor_name, d.specialization, d.hospital_branch,
       count(DISTINCT a.appointment_id) AS total_appointments,
       CAST(sum(b.amount) AS DECIMAL(22,2)) AS total_revenue,
       {avg_money_sql('sum(b.amount)', 'count(b.amount)')} AS avg_revenue_per_bill
FROM {pairs}
GROUP BY d.doctor_id, d.first_name, d.last_name, d.specialization, d.hospital_branch
""")


def _by_specialization_sql(pairs: str) -> str:
    return with_typed(f"""
SELECT d.specialization, count(DISTINCT d.doctor_id) AS doctor_count,
       count(DISTINCT a.appointment_id) AS total_appointments,
       CAST(sum(b.amount) AS DECIMAL(22,2)) AS total_revenue,
       {avg_money_sql('sum(b.amount)', 'count(b.amount)')} AS avg_revenue_per_appt
FROM {pairs} GROUP BY d.specialization
""")


def _branch_sql(pairs: str) -> str:
    return with_typed(f"""
SELECT d.hospital_branch, count(DISTINCT d.doctor_id) AS doctor_count,
       count(DISTINCT a.appointment_id) AS total_appointments,
       count(DISTINCT a.patient_id) AS unique_patients,
       CAST(sum(b.amount) AS DECIMAL(22,2)) AS total_revenue,
       {pct_count_sql("count_if(a.status = 'No-show')", 'count(*)')} AS no_show_rate_pct
FROM {pairs} GROUP BY d.hospital_branch
""")


def _rank_sql(pairs: str) -> str:
    return with_typed(f"""
, r AS (SELECT d.doctor_id, d.first_name || ' ' || d.last_name AS doctor_name, d.specialization,
               sum(b.amount) AS rev
        FROM {pairs} GROUP BY d.doctor_id, d.first_name, d.last_name, d.specialization)
SELECT doctor_id, doctor_name, specialization, CAST(round(rev, 2) AS DECIMAL(22,2)) AS total_revenue,
       CAST(rank() OVER (PARTITION BY specialization ORDER BY rev DESC NULLS LAST) AS INTEGER)
         AS rank_in_specialization
FROM r
""")


REVENUE_BY_DOCTOR_PATIENT_JOIN_SQL = _by_doctor_sql(_PATIENT_PAIRS)
REVENUE_BY_DOCTOR_LINEAGE_SQL = _by_doctor_sql(_LINEAGE_PAIRS)
REVENUE_BY_SPECIALIZATION_PATIENT_JOIN_SQL = _by_specialization_sql(_PATIENT_PAIRS)
REVENUE_BY_SPECIALIZATION_LINEAGE_SQL = _by_specialization_sql(_LINEAGE_PAIRS)
BRANCH_PERFORMANCE_PATIENT_JOIN_SQL = _branch_sql(_PATIENT_PAIRS)
BRANCH_PERFORMANCE_LINEAGE_SQL = _branch_sql(_LINEAGE_PAIRS)
DOCTOR_REVENUE_RANK_PATIENT_JOIN_SQL = _rank_sql(_PATIENT_PAIRS)
DOCTOR_REVENUE_RANK_LINEAGE_SQL = _rank_sql(_LINEAGE_PAIRS)
SPECIALIZATION_REVENUE_PUBLISHED_SQL = with_typed(f"""
SELECT d.specialization, count(DISTINCT a.appointment_id) AS total_appointments,
       CAST(sum(b.amount) AS DECIMAL(22,2)) AS total_revenue,
       {avg_money_sql('sum(b.amount)', 'count(b.amount)')} AS avg_bill
FROM {_LINEAGE_PAIRS} GROUP BY d.specialization
""")
