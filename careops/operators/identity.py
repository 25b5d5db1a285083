"""One identity for people who are registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.functions.expressions import parse_date
from careops.operators.components import connected_components

SHARED = ("last_name", "email", "contact_number")


def _same(column: str) -> Column:
    """Text as it is compared: trimmed, in lower case, null if empty."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def identity_map(registers: DataFrame) -> DataFrame:
    """The person behind each patient record -> patient_id, person_id, record_count.

    Two records are linked if first name and date of birth agree, and one of last
    name, e-mail and contact number as well. Records linked directly or through
    others are one person, named by the smallest patient_id among them. Missing or
    unreadable values never agree.

    Records that agree are linked to one of their group, not to each other, so
    a value that many records share adds one link for each of them.
    """
    values = registers.select(
        "patient_id", _same("first_name").alias("first"), parse_date("date_of_birth").alias("born"),
        F.explode(F.array(*(F.struct(F.lit(c).alias("field"), _same(c).alias("value")) for c in SHARED))).alias("shared"),
    ).where("first is not null and born is not null and shared.value is not null")
    agree = ["first", "born", "shared"]
    groups = values.groupBy(*agree).agg(F.min("patient_id").alias("b"), F.max("patient_id").alias("last")).where("b <> last")
    people = connected_components(values.join(groups, agree).select(F.col("patient_id").alias("a"), "b"))
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("record_count"))
    known = people.join(sizes, "component").select(F.col("node").alias("patient_id"), "component", "record_count")
    return registers.select("patient_id").join(known, "patient_id", "left").select(
        "patient_id", F.coalesce("component", "patient_id").alias("person_id"),
        F.coalesce("record_count", F.lit(1)).cast("long").alias("record_count"))
