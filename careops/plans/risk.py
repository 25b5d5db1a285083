"""Risk of a no-show for every scheduled visit, learned from visits whose outcome is known."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.operators.staffing import visit_hour
from careops.sources.storage import run_dir
from careops.sources.tables import Clinic

FACTS = ["reason_for_visit", "weekday", "hour", "specialization", "hospital_branch", "age_group", "insurance_provider"]


def _with_facts(m: Clinic) -> DataFrame:
    """Visits with the facts known before they take place, blanks as a value of their own."""
    visits = (
        m.appointments
        .withColumns({"weekday": F.weekday("appointment_date"), "hour": visit_hour("appointment_time")})
        .join(m.raw_doctors.select("doctor_id", "specialization", "hospital_branch"), "doctor_id", "left")
        .join(m.raw_patients.select("patient_id", "age_group", "insurance_provider"), "patient_id", "left")
    )
    return visits.select(
        "appointment_id", "patient_id", "doctor_id", "appointment_date", "status",
        *[F.coalesce(F.col(c).cast("string"), F.lit("(blank)")).alias(c) for c in FACTS])


def no_show_risk(m: Clinic, out_dir: str) -> DataFrame:
    """Chance of a no-show per scheduled visit -> appointment_id, patient_id, doctor_id, appointment_date, no_show_risk.

    A logistic regression learns from completed and missed visits. Visits with
    the same facts are counted first, so its passes read one row per combination
    of facts and outcome. A tenth of the known visits is held back. `out_dir` receives the fitted `model`
    and, in `held_back`, the mean risk of those visits beside their actual
    no-show share. Without any known outcome every risk is null.
    """
    visits = _with_facts(m)
    scheduled = visits.where(F.col("status") == "Scheduled")
    known = visits.where(F.col("status").isin("Completed", "No-show")).groupBy(
        *FACTS, (F.crc32("appointment_id") % 10 == 0).alias("held_back"), (F.col("status") == "No-show").cast("double").alias("missed"),
    ).agg(F.count(F.lit(1)).cast("double").alias("visits"))
    known.write.parquet(f"{out_dir}/known_visits")
    known = m.raw_appointments.sparkSession.read.schema(known.schema).parquet(f"{out_dir}/known_visits")
    learned = known.where(~F.col("held_back"))
    if learned.isEmpty():
        learned = known
    if learned.isEmpty():
        return scheduled.select("appointment_id", "patient_id", "doctor_id", "appointment_date",
                                F.lit(None).cast("double").alias("no_show_risk"))
    indexes, flags = [f"{c}_index" for c in FACTS], [f"{c}_flags" for c in FACTS]
    model = Pipeline(stages=[
        StringIndexer(inputCols=FACTS, outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=flags, outputCol="features"),
        LogisticRegression(labelCol="missed", weightCol="visits", regParam=1e-4, maxIter=50),
    ]).fit(learned)
    model.save(f"{out_dir}/model")
    risk = vector_to_array("probability")[1]
    model.transform(known.where("held_back")).agg(
        F.sum("visits").cast("long").alias("visits"),
        (F.sum(risk * F.col("visits")) / F.sum("visits")).alias("mean_risk"),
        (F.sum(F.col("missed") * F.col("visits")) / F.sum("visits")).alias("no_show_share"),
    ).write.parquet(f"{out_dir}/held_back")
    return model.transform(scheduled).select(
        "appointment_id", "patient_id", "doctor_id", "appointment_date", risk.alias("no_show_risk"))


def scheduled_visit_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of every scheduled visit; the model and its check stay in a new folder."""
    return no_show_risk(Clinic.read(spark, folder), run_dir(spark, "no_show_risk"))
