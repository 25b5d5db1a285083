"""The five clinic tables: raw schemas, reading, and the typed bundle.

`Clinic` holds the raw DataFrames and exposes their typed forms. Typing is a
projection, so a report that reads two columns parses only those two: Catalyst
prunes the rest, and the Parquet scan reads only what is used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from careops.operators import cleaning

TABLES = ("patients", "doctors", "appointments", "treatments", "billing")


def _schema(*cols: str, ints: tuple[str, ...] = ()) -> StructType:
    return StructType(
        [StructField(c, IntegerType() if c in ints else StringType()) for c in cols]
    )


# Raw export layout: every column is text except the two whole numbers.
RAW_SCHEMAS: dict[str, StructType] = {
    "patients": _schema(
        "patient_id", "first_name", "last_name", "gender", "date_of_birth",
        "contact_number", "address", "registration_date", "insurance_provider",
        "insurance_number", "email", "age", "age_group", ints=("age",),
    ),
    "doctors": _schema(
        "doctor_id", "first_name", "last_name", "specialization", "phone_number",
        "years_experience", "hospital_branch", "email", ints=("years_experience",),
    ),
    "appointments": _schema(
        "appointment_id", "patient_id", "doctor_id", "appointment_date",
        "appointment_time", "reason_for_visit", "status",
    ),
    "treatments": _schema(
        "treatment_id", "appointment_id", "treatment_type", "description",
        "cost", "treatment_date",
    ),
    "billing": _schema(
        "bill_id", "patient_id", "treatment_id", "bill_date", "amount",
        "payment_method", "payment_status",
    ),
}

# First column of each table: its key.
KEYS = {t: RAW_SCHEMAS[t].fieldNames()[0] for t in TABLES}


def table_path(folder: str, table: str) -> str:
    """Location of a table's Parquet data (a file or a folder of parts)."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Reads one raw table with its declared schema (no footer inference)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(folder, table))


@dataclass(frozen=True)
class Clinic:
    """Raw tables of one data set, with their typed forms as properties."""

    raw_patients: DataFrame
    raw_doctors: DataFrame
    raw_appointments: DataFrame
    raw_treatments: DataFrame
    raw_billing: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Clinic":
        """Clinic over the Parquet tables in `folder`."""
        return cls(*(read_raw(spark, folder, t) for t in TABLES))

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Clinic":
        """Clinic over DataFrames already loaded, keyed by table name."""
        return cls(*(tables[t] for t in TABLES))

    @classmethod
    def from_typed(cls, tables: dict[str, DataFrame]) -> "Clinic":
        """Clinic over tables stored in typed form; their dates and money aren't read from text again."""
        clinic = cls.from_tables(tables)
        vars(clinic).update({t: tables[t] for t in TABLES})  # in place of the cached properties
        return clinic

    def raw(self, table: str) -> DataFrame:
        return getattr(self, f"raw_{table}")

    @cached_property
    def patients(self) -> DataFrame:
        return cleaning.clean_patients(self.raw_patients)

    @cached_property
    def doctors(self) -> DataFrame:
        return cleaning.clean_doctors(self.raw_doctors)

    @cached_property
    def appointments(self) -> DataFrame:
        return cleaning.clean_appointments(self.raw_appointments)

    @cached_property
    def treatments(self) -> DataFrame:
        return cleaning.clean_treatments(self.raw_treatments)

    @cached_property
    def billing(self) -> DataFrame:
        return cleaning.clean_billing(self.raw_billing)

    def typed(self, table: str) -> DataFrame:
        return getattr(self, table)
