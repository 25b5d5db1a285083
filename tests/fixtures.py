"""A tiny hand-made clinic with known answers.

All names, emails and ids here are made up for the tests. Money and dates are
written as raw exports write them (padded text, thousands commas), so every
test also runs the typing step.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from careops.sources.tables import RAW_SCHEMAS, TABLES, Clinic

PATIENTS = [
    # patient_id, first, last, gender, dob, contact, address, registered, insurer, ins no, email, age, band
    ("P1", "Ana", "Ito", "F", "2006-01-01", "5550000001", "1 Elm St, Town", "2022-05-01", "CareOne", "INS000001", "a@example.com", 17, "Minor"),
    ("P2", "Ana", "Ito", "F", " 2005-01-01 ", "5550000002", "2 Elm St, Town", "2022-05-20", "CareOne ", "INS000002", "A@example.com", 18, "Adult"),
    ("P3", "Bo", "Roy", "M", "1964-01-01", None, None, "", None, None, "b@example.com", 60, "Senior"),
    ("P4", "Cy", "Lee", "m", "1965/01/01", "5550000004", "4 Oak St, Town", "2023-01-03", "CareTwo", "INS000004", "c@example.com", 59, "Adult"),
]

DOCTORS = [
    ("D1", "Dee", "One", "Cardio", "5551000001", 10, "North", "d1@example.com"),
    ("D2", "Dee", "Two", "Cardio", "5551000002", 12, "South", "d2@example.com"),
    ("D3", "Dee", "Three", "Neuro", "5551000003", 7, "North", "d3@example.com"),
]

APPOINTMENTS = [
    ("A1", "P1", "D1", "2023-01-10", "9:00:00", "Checkup", "Completed"),
    ("A2", "P1", "D2", "2023-02-05", "10:30:00", "Therapy", "No-show"),
    ("A3", "P1", "D1", "2023-02-05", "14:00:00", "Checkup", "No-show"),
    ("A4", "P2", "D2", "2023-04-01", "8:15:00", "Emergency", "Cancelled"),
    ("A5", "P3", "D3", "2023-04-20", "16:45:00", None, "Scheduled"),
]

TREATMENTS = [
    ("T1", "A1", "MRI", "Basic screening", " 1,000.00 ", "2023-01-10"),
    ("T2", "A2", "ECG", "Standard procedure", " 200.00 ", "2023-02-05"),
    ("T3", "A3", "ECG", "Standard procedure", "300.01", "2023-02-06"),
    ("T4", "A4", "X-Ray", "Advanced protocol", " 400.00 ", "2023-04-01"),
]

BILLING = [
    ("B1", "P1", "T1", "2023-01-10", " 1,000.00 ", "Cash", "Paid"),
    ("B2", "P1", "T2", "2023-02-05", " 200.00 ", "Insurance", "Pending"),
    ("B3", "P1", "T3", " 2023-02-05 ", "300.01", "Cash", "Failed"),
    ("B4", "P2", "T4", "2023-04-01", " 450.00 ", "Insurance", "Paid"),
    ("B5", "P3", "T9", "2023-04-20", "N/A", "Cash", "Pending"),
]

ROWS = {
    "patients": PATIENTS,
    "doctors": DOCTORS,
    "appointments": APPOINTMENTS,
    "treatments": TREATMENTS,
    "billing": BILLING,
}


def tiny_clinic(spark: SparkSession, **overrides) -> Clinic:
    """The hand-made clinic; `overrides` replaces a table's rows by name."""
    rows = {**ROWS, **overrides}
    return Clinic.from_tables(
        {t: spark.createDataFrame(rows[t], RAW_SCHEMAS[t]) for t in TABLES}
    )


def write_tiny_clinic(spark: SparkSession, folder: str) -> None:
    """Writes the hand-made clinic as Parquet tables into `folder`."""
    m = tiny_clinic(spark)
    for t in TABLES:
        m.raw(t).coalesce(1).write.parquet(f"{folder}/{t}.parquet")
