"""Typing of the raw exports: one projection per table, no row added or lost.

Each function maps a raw table (all text but `age` and `years_experience`)
to its typed form. Only date and money columns change; names, emails,
insurers and statuses keep their exact text, because the reports group on the
stored values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.functions.expressions import full_name, parse_date, parse_money


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip padding around column names (exports pad the money headers)."""
    return df.toDF(*[c.strip() for c in df.columns])


def clean_patients(raw: DataFrame) -> DataFrame:
    """Birth and registration dates parsed; everything else as exported."""
    return raw.select(
        "patient_id",
        "first_name",
        "last_name",
        "gender",
        parse_date("date_of_birth").alias("date_of_birth"),
        "contact_number",
        "address",
        parse_date("registration_date").alias("registration_date"),
        "insurance_provider",
        "insurance_number",
        "email",
        F.col("age").cast("int").alias("age"),
        "age_group",
    )


def clean_doctors(raw: DataFrame) -> DataFrame:
    """Doctors arrive typed; only years_experience is forced to int."""
    return raw.select(
        "doctor_id",
        "first_name",
        "last_name",
        "specialization",
        "phone_number",
        F.col("years_experience").cast("int").alias("years_experience"),
        "hospital_branch",
        "email",
    )


def add_month_label(df: DataFrame, date_col: str = "appointment_date") -> DataFrame:
    """Adds month_label such as Aug-2023 (null for a null date)."""
    return df.withColumn("month_label", F.date_format(F.col(date_col), "MMM-yyyy"))


def clean_appointments(raw: DataFrame) -> DataFrame:
    """Visit date parsed and a month label added; time of day stays text."""
    typed = raw.select(
        "appointment_id",
        "patient_id",
        "doctor_id",
        parse_date("appointment_date").alias("appointment_date"),
        "appointment_time",
        "reason_for_visit",
        "status",
    )
    return add_month_label(typed)


def clean_treatments(raw: DataFrame) -> DataFrame:
    """Cost text to decimal(12,2) and treatment date parsed."""
    return raw.select(
        "treatment_id",
        "appointment_id",
        "treatment_type",
        "description",
        parse_money("cost").alias("cost"),
        parse_date("treatment_date").alias("treatment_date"),
    )


def payment_flag(status: str = "payment_status"):
    """Paid -> Collected, Pending -> Outstanding, anything else -> Failed."""
    s = F.col(status)
    return (
        F.when(s == "Paid", "Collected")
        .when(s == "Pending", "Outstanding")
        .otherwise("Failed")
    )


def clean_billing(raw: DataFrame) -> DataFrame:
    """Amount text to decimal(12,2), bill date parsed, payment flag added."""
    return raw.select(
        "bill_id",
        "patient_id",
        "treatment_id",
        parse_date("bill_date").alias("bill_date"),
        parse_money("amount").alias("amount"),
        "payment_method",
        "payment_status",
        payment_flag().alias("payment_flag"),
    )


def expected_age_group(age: str = "age"):
    """Band recomputed from age: under 18 Minor, under 60 Adult, else Senior."""
    a = F.col(age)
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a < 18, "Minor")
        .when(a < 60, "Adult")
        .otherwise("Senior")
    )


def verify_age_group(patients: DataFrame) -> DataFrame:
    """Stored band against the band recomputed from the stored age."""
    return patients.select(
        "patient_id",
        "age",
        "age_group",
        expected_age_group().alias("expected_age_group"),
    ).withColumn("matches", F.col("age_group").eqNullSafe(F.col("expected_age_group")))


def add_full_name(df: DataFrame, alias: str = "full_name") -> DataFrame:
    """Adds first_name + ' ' + last_name under `alias`."""
    return df.withColumn(alias, full_name("first_name", "last_name"))
