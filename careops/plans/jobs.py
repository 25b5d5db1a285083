"""Runnable jobs: each takes a session and the folder of the raw tables.

These are the entry points a scheduler or notebook calls. Each reads the five
Parquet exports in `folder` (only the columns its plan needs reach the scan)
and returns the job's result as a DataFrame. Jobs that write (warehouse
load, exports, quarantine, stream state) do so under the session's shared
folder; see `careops.sources.storage`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careops.operators import (
    attendance,
    attribution,
    causes,
    cleaning,
    collection,
    dashboard,
    followup,
    measures,
    profile,
    quality,
    ranking,
    revenue,
    staffing,
    views,
)
from careops.operators import approx as approx_ops
from careops.plans import pipelines
from careops.sources.storage import run_dir
from careops.sources.tables import Clinic


def _m(spark: SparkSession, folder: str) -> Clinic:
    return Clinic.read(spark, folder)


# Typed tables


def clean_patients(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).patients


def clean_appointments(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).appointments


def clean_treatments(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).treatments


def clean_billing(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).billing


def verify_age_group(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.verify_age_group(_m(spark, folder).raw_patients)


# Profiling


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_row_counts(_m(spark, folder))


def gender_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.gender_distribution(_m(spark, folder))


def age_group_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.age_group_profile(_m(spark, folder))


def appointment_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.appointment_status_distribution(_m(spark, folder))


def visit_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.visit_reason_counts(_m(spark, folder))


def treatment_cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.treatment_cost_summary(_m(spark, folder))


def patients_by_age_gender(spark: SparkSession, folder: str) -> DataFrame:
    return profile.patients_by_age_gender(_m(spark, folder))


def monthly_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return profile.monthly_registrations(_m(spark, folder))


def patient_share_by_insurer(spark: SparkSession, folder: str) -> DataFrame:
    return profile.patient_share_by_insurer(_m(spark, folder))


def patient_share_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    return profile.patient_share_by_age_group(_m(spark, folder))


# Revenue


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_summary(_m(spark, folder))


def revenue_by_status_method(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_status_method(_m(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_revenue(_m(spark, folder))


def revenue_by_insurer(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_insurer(_m(spark, folder))


def running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.running_revenue(_m(spark, folder))


def revenue_mom_change(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_mom_change(_m(spark, folder))


def revenue_peak_trough(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_peak_trough(_m(spark, folder))


def period_revenue_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.period_revenue_comparison(_m(spark, folder))


def spend_by_age_gender(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.spend_by_age_gender(_m(spark, folder))


def top_spending_patients(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.top_spending_patients(_m(spark, folder))


def patient_spend_percentile(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.patient_spend_percentile(_m(spark, folder))


# Attribution to doctors


def revenue_by_doctor_patient_join(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.revenue_by_doctor(_m(spark, folder), attribution.PATIENT)


def revenue_by_doctor_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.revenue_by_doctor(_m(spark, folder), attribution.LINEAGE)


def revenue_by_specialization_patient_join(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.revenue_by_specialization(_m(spark, folder), attribution.PATIENT)


def revenue_by_specialization_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.revenue_by_specialization(_m(spark, folder), attribution.LINEAGE)


def branch_performance_patient_join(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.branch_performance(_m(spark, folder), attribution.PATIENT)


def branch_performance_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.branch_performance(_m(spark, folder), attribution.LINEAGE)


def doctor_revenue_rank_patient_join(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.doctor_revenue_rank(_m(spark, folder), attribution.PATIENT)


def doctor_revenue_rank_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.doctor_revenue_rank(_m(spark, folder), attribution.LINEAGE)


def specialization_revenue_published(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.specialization_revenue_published(_m(spark, folder))


# Attendance


def doctor_no_show_rates(spark: SparkSession, folder: str) -> DataFrame:
    return attendance.doctor_no_show_rates(_m(spark, folder))


def monthly_appointment_volume(spark: SparkSession, folder: str) -> DataFrame:
    return attendance.monthly_appointment_volume(_m(spark, folder))


def no_show_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return attendance.no_show_by_reason(_m(spark, folder))


def doctor_no_show_rank(spark: SparkSession, folder: str) -> DataFrame:
    return attendance.doctor_no_show_rank(_m(spark, folder))


def latest_appointment(spark: SparkSession, folder: str) -> DataFrame:
    return attendance.latest_appointment(_m(spark, folder))


# Reporting view


def master_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.master_view(_m(spark, folder))


def master_view_preview(spark: SparkSession, folder: str) -> DataFrame:
    return views.master_view_preview(_m(spark, folder))


# Data quality


def orphan_appointments(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_appointments(_m(spark, folder))


def orphan_bills(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_bills(_m(spark, folder))


def null_amount_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_amount_count(_m(spark, folder))


def duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_emails(_m(spark, folder))


def bill_cost_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bill_cost_mismatches(_m(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.foreign_key_violations(_m(spark, folder))


def cardinality_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cardinality_violations(_m(spark, folder))


def repeated_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_rows_report(_m(spark, folder))


def unreadable_values_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per column; the unreadable cells go to a new quarantine folder."""
    quarantine = run_dir(spark, "quarantine")
    return quality.unreadable_values_report(_m(spark, folder), quarantine_dir=quarantine)


# Measures and dashboard


def calendar_table(spark: SparkSession, folder: str) -> DataFrame:
    return measures.calendar_table(_m(spark, folder))


def revenue_measures_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return measures.revenue_measures_by_branch(_m(spark, folder))


def attendance_measures_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return measures.attendance_measures_by_month(_m(spark, folder))


def revenue_mom_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return measures.revenue_mom_calendar(_m(spark, folder))


def measures_under_slicers(spark: SparkSession, folder: str) -> DataFrame:
    """All measures by specialization and branch, under a sample slicer choice:
    card and cash payments for kept visits of self-paying patients, at two branches."""
    return measures.evaluate_measures(
        _m(spark, folder),
        list(measures.MEASURES),
        by=["specialization", "hospital_branch"],
        filters={"payment_method": ["Credit Card", "Cash"], "status": ["Completed"],
                 "insurance_provider": [None], "hospital_branch": ["Central Hospital", "Westside Clinic"]},
    )


def revenue_trend_under_slicers(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue from self-paying patients per specialization, with its monthly change."""
    return measures.revenue_trend(_m(spark, folder), filters={"insurance_provider": [None]})


def patient_mix_under_slicers(spark: SparkSession, folder: str) -> DataFrame:
    """Age and gender of the patients who missed a visit at the Central Hospital."""
    return dashboard.dash_age_gender(
        _m(spark, folder), {"hospital_branch": ["Central Hospital"], "status": ["No-show"]})


def attendance_under_slicers(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per branch for which no payment method is known, unbilled ones included."""
    return measures.attendance_under_slicers(_m(spark, folder), filters={"payment_method": [None]})


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The stored dashboard, refreshed for two branches."""
    return pipelines.refresh_dashboard(
        spark, folder, {"hospital_branch": ["Central Hospital", "Westside Clinic"]})


def dash_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_kpis(_m(spark, folder))


def dash_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_payment_mix(_m(spark, folder))


def dash_specialization_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_specialization_revenue(_m(spark, folder))


def dash_branch_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_branch_revenue(_m(spark, folder))


def dash_treatment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_treatment_mix(_m(spark, folder))


def dash_appointment_status(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_appointment_status(_m(spark, folder))


def dash_age_gender(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_age_gender(_m(spark, folder))


def dash_doctor_no_shows(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_doctor_no_shows(_m(spark, folder))


# Approximate answers for quick dashboards at scale


def approx_distinct_patients_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_distinct_patients_by_branch(_m(spark, folder))


def approx_patient_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.approx_patient_spend_quantiles(_m(spark, folder))


# Collection follow-up and staffing


def monthly_revenue_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return collection.monthly_revenue_drivers(_m(spark, folder))


def failed_payment_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return collection.failed_payment_drivers(_m(spark, folder))


def outstanding_aging(spark: SparkSession, folder: str) -> DataFrame:
    return collection.outstanding_aging(_m(spark, folder))


def treatment_to_bill_lag(spark: SparkSession, folder: str) -> DataFrame:
    return collection.treatment_to_bill_lag(_m(spark, folder))


def doctor_no_show_expected(spark: SparkSession, folder: str) -> DataFrame:
    return staffing.doctor_no_show_expected(_m(spark, folder))


def doctor_weekday_load(spark: SparkSession, folder: str) -> DataFrame:
    return staffing.doctor_weekday_load(_m(spark, folder))


def patient_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    return staffing.patient_return_rate(_m(spark, folder))


def revenue_change_effects(spark: SparkSession, folder: str) -> DataFrame:
    return causes.revenue_change_effects(_m(spark, folder))


def payment_failure_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return causes.payment_failure_episodes(_m(spark, folder))


# Follow-up lists


def patient_segments(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.patient_segments(_m(spark, folder))


def repeat_no_show_patients(spark: SparkSession, folder: str) -> DataFrame:
    return followup.repeat_no_show_patients(_m(spark, folder))


def doctor_rebooking_gap(spark: SparkSession, folder: str) -> DataFrame:
    return followup.doctor_rebooking_gap(_m(spark, folder))


def failed_payment_retry_list(spark: SparkSession, folder: str) -> DataFrame:
    return followup.failed_payment_retry_list(_m(spark, folder))


def revenue_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Value per branch and stage; the unbilled treatments are listed in a new folder."""
    m = _m(spark, folder)
    followup.unbilled_treatments(m).write.parquet(f"{run_dir(spark, 'revenue_leakage')}/unbilled")
    return followup.revenue_leakage(m)


def doctor_visit_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return followup.doctor_visit_forecast(_m(spark, folder))
