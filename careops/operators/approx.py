"""Approximate aggregates for quick dashboards over very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.sources.tables import Clinic


def approx_distinct_patients_by_branch(m: Clinic, lg_k: int = 14) -> DataFrame:
    """Estimated distinct patients per branch from HLL sketches of 2**lg_k buckets.

    With lg_k = 14 the relative standard error is about 0.8%.

    Appointments are reduced per doctor into HLL sketches before the doctor
    attributes are attached, so the hot doctor is one row in the join; the
    per-branch estimate then merges sketches, not patient ids.
    """
    per_doctor = (
        m.raw_appointments.where(F.col("doctor_id").isNotNull())
        .groupBy("doctor_id")
        .agg(F.hll_sketch_agg("patient_id", lg_k).alias("sketch"))
    )
    branches = m.doctors.select("doctor_id", "hospital_branch")
    j = per_doctor.join(branches, "doctor_id", "inner")
    return j.groupBy("hospital_branch").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_patients")
    )
