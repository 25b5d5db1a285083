"""Profiling reports: row counts and the mix of patients, visits and treatments.

All groupings use the stored text exactly (case and spaces matter) and keep
null as a group of its own. Shares are taken over the small grouped result
with a whole-result window, never over raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.expressions import SUM_MONEY, avg_money, month_key, pct
from careops.functions.sql import avg_money_sql, pct_count_sql, with_typed
from careops.sources.tables import TABLES, Clinic


# Label of each table in the load confirmation; patients keeps its export name.
ROW_COUNT_LABELS = {
    "patients": "patients_clean",
    "doctors": "doctors",
    "appointments": "appointments",
    "treatments": "treatments",
    "billing": "billing",
}


def table_row_counts(m: Clinic) -> DataFrame:
    """Rows per raw table -> table_name, row_count."""
    parts = [
        m.raw(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(ROW_COUNT_LABELS[t]).alias("table_name"), "row_count"
        )
        for t in TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def _share(df: DataFrame, key: list[str], count_name: str, pct_name: str) -> DataFrame:
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.withColumn(
        pct_name, pct(F.col(count_name), F.sum(count_name).over(Window.partitionBy()))
    )


def gender_distribution(m: Clinic) -> DataFrame:
    """Patients per stored gender with their share -> gender, patient_count, pct."""
    return _share(m.patients, ["gender"], "patient_count", "pct")


def patient_share(m: Clinic, attribute: str) -> DataFrame:
    """Count and share of all patients per value of `attribute`."""
    return _share(m.patients, [attribute], "patient_count", "share_pct")


def patient_share_by_insurer(m: Clinic) -> DataFrame:
    return patient_share(m, "insurance_provider")


def patient_share_by_age_group(m: Clinic) -> DataFrame:
    return patient_share(m, "age_group")


def _avg_age():
    return F.round(
        F.try_divide(F.sum("age").cast("decimal(20,0)"), F.count("age").cast("decimal(18,0)")),
        1,
    ).cast("decimal(10,1)")


def age_group_profile(m: Clinic) -> DataFrame:
    """Per stored band -> age_group, patient_count, min_age, max_age, avg_age."""
    return m.patients.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        _avg_age().alias("avg_age"),
    )


def patients_by_age_gender(m: Clinic) -> DataFrame:
    """Per (age_group, gender) -> patient_count, avg_age."""
    return m.patients.groupBy("age_group", "gender").agg(
        F.count(F.lit(1)).alias("patient_count"), _avg_age().alias("avg_age")
    )


def appointment_status_distribution(m: Clinic) -> DataFrame:
    """Appointments per status with their share -> status, total, pct."""
    return _share(m.raw_appointments, ["status"], "total", "pct")


def visit_reason_counts(m: Clinic) -> DataFrame:
    """Appointments per reason -> reason_for_visit, total."""
    return m.raw_appointments.groupBy("reason_for_visit").agg(
        F.count(F.lit(1)).alias("total")
    )


def treatment_cost_summary(m: Clinic) -> DataFrame:
    """Per treatment type -> count, min, max, mean and total of non-null costs."""
    return m.treatments.groupBy("treatment_type").agg(
        F.count(F.lit(1)).alias("treatment_count"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        avg_money(F.sum("cost"), F.count("cost")).alias("avg_cost"),
        F.sum("cost").cast(SUM_MONEY).alias("total_cost"),
    )


def monthly_registrations(m: Clinic) -> DataFrame:
    """New patients per registration month -> reg_month, new_patients."""
    return m.patients.groupBy(month_key("registration_date").alias("reg_month")).agg(
        F.count(F.lit(1)).alias("new_patients")
    )


# Reference SQL (DuckDB, raw tables as views) stating what the jobs above return.

TABLE_ROW_COUNTS_SQL = """
SELECT 'patients_clean' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'doctors', count(*) FROM doctors
UNION ALL SELECT 'appointments', count(*) FROM appointments
UNION ALL SELECT 'treatments', count(*) FROM treatments
UNION ALL SELECT 'billing', count(*) FROM billing
"""

GENDER_DISTRIBUTION_SQL = f"""
SELECT gender, count(*) AS patient_count,
       {pct_count_sql('count(*)', 'sum(count(*)) OVER ()')} AS pct
FROM patients GROUP BY gender
"""

AGE_GROUP_PROFILE_SQL = f"""
SELECT age_group, count(*) AS patient_count, min(age) AS min_age, max(age) AS max_age,
       CASE WHEN count(age) = 0 THEN NULL ELSE
         CAST(CAST((2 * 10 * sum(CAST(age AS HUGEINT)) + count(age)) // (2 * count(age)) AS DECIMAL(38,0)) / 10 AS DECIMAL(10,1)) END AS avg_age
FROM patients GROUP BY age_group
"""

APPOINTMENT_STATUS_DISTRIBUTION_SQL = f"""
SELECT status, count(*) AS total, {pct_count_sql('count(*)', 'sum(count(*)) OVER ()')} AS pct
FROM appointments GROUP BY status
"""

VISIT_REASON_COUNTS_SQL = """
SELECT reason_for_visit, count(*) AS total FROM appointments GROUP BY reason_for_visit
"""

TREATMENT_COST_SUMMARY_SQL = with_typed(f"""
SELECT treatment_type, count(*) AS treatment_count, min(cost) AS min_cost, max(cost) AS max_cost,
       {avg_money_sql('sum(cost)', 'count(cost)')} AS avg_cost,
       CAST(sum(cost) AS DECIMAL(22,2)) AS total_cost
FROM t GROUP BY treatment_type
""")

PATIENTS_BY_AGE_GENDER_SQL = """
SELECT age_group, gender, count(*) AS patient_count,
       CASE WHEN count(age) = 0 THEN NULL ELSE
         CAST(CAST((2 * 10 * sum(CAST(age AS HUGEINT)) + count(age)) // (2 * count(age)) AS DECIMAL(38,0)) / 10 AS DECIMAL(10,1)) END AS avg_age
FROM patients GROUP BY age_group, gender
"""

MONTHLY_REGISTRATIONS_SQL = with_typed("""
SELECT strftime(registration_date, '%Y-%m') AS reg_month, count(*) AS new_patients
FROM p GROUP BY 1
""")

PATIENT_SHARE_BY_INSURER_SQL = f"""
SELECT insurance_provider, count(*) AS patient_count,
       {pct_count_sql('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM patients GROUP BY insurance_provider
"""

PATIENT_SHARE_BY_AGE_GROUP_SQL = f"""
SELECT age_group, count(*) AS patient_count,
       {pct_count_sql('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM patients GROUP BY age_group
"""
