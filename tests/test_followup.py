"""Follow-up reports on the hand-made clinic, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from careops.operators import collection, measures, staffing
from careops.sources.tables import Clinic
from tests.fixtures import APPOINTMENTS, BILLING, TREATMENTS, tiny_clinic


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_outstanding_bills_by_age(spark):
    m = tiny_clinic(spark)
    assert _rows(collection.outstanding_aging(m, dt.date(2023, 3, 8))) == {
        ("CareOne", "31-60", 1, Decimal("200.00")), (None, "later", 1, Decimal("0.00"))}


def test_failed_share_counts_a_bill_once_per_value(spark):
    # T3 is listed twice with the same type: its bill still counts once.
    m = tiny_clinic(spark, treatments=[*TREATMENTS, TREATMENTS[2]])
    got = _rows(collection.failed_payment_drivers(m))
    assert ("treatment_type", "ECG", 2, Decimal("500.01"), Decimal("300.01"), Decimal("60.0")) in got
    assert ("treatment_type", None, 1, Decimal("0.00"), Decimal("0.00"), None) in got
    assert ("hospital_branch", "North", 2, Decimal("1300.01"), Decimal("300.01"), Decimal("23.1")) in got
    assert sum(r[3] for r in got if r[0] == "insurance_provider") == Decimal("1950.01")


def test_lag_uses_the_earliest_treatment_row(spark):
    m = tiny_clinic(spark, treatments=[*TREATMENTS, ("T3", "A3", "ECG", None, "1.00", "2023-01-31")])
    assert ("Cash", "2023-02", 1, 5.0, 5.0, 5) in _rows(collection.treatment_to_bill_lag(m))


def test_drivers_keep_months_of_visits_or_bills_only(spark):
    late = ("B6", "P1", "T1", "2023-06-01", "10.00", "Cash", "Paid")
    got = {r["month_year"]: tuple(r)[1:] for r in collection.monthly_revenue_drivers(
        tiny_clinic(spark, billing=[*BILLING, late])).collect()}
    assert got["2023-01"] == (1, 1, 1, 1, Decimal("1000.00"), Decimal("0.00"))
    assert got["2023-06"] == (0, 0, 0, 1, Decimal("10.00"), Decimal("10.00"))


def test_unreadable_times_keep_their_visits(spark):
    odd = ("A6", "P1", "D1", "2023-13-01", "25:00:00", "Checkup", "No-show")
    got = _rows(staffing.doctor_weekday_load(tiny_clinic(spark, appointments=[*APPOINTMENTS, odd])))
    assert ("D1", 2, 9, 1, 0) in got and ("D1", None, None, 1, 1) in got


def test_expected_no_shows_add_up(spark):
    got = {r["doctor_id"]: r for r in staffing.doctor_no_show_expected(tiny_clinic(spark)).collect()}
    assert got["D1"]["expected_no_shows"] == pytest.approx(1.0) and got["D1"]["no_show_ratio"] == pytest.approx(1.0)
    assert got["D3"]["expected_no_shows"] == 0 and got["D3"]["no_show_ratio"] is None


def test_return_on_the_last_day_counts(spark):
    visit = lambda i, patient, day: (i, patient, "D1", day, "9:00:00", "Checkup", "Completed")
    m = tiny_clinic(spark, appointments=[
        visit("A1", "P1", "2023-01-01"), visit("A2", "P1", "2023-04-01"),  # day 90
        visit("A3", "P2", "2023-01-01"), visit("A4", "P2", "2023-04-02"),  # day 91
        visit("A5", "P3", "2023-01-01"), visit("A6", "P3", "2023-01-01")])
    assert _rows(staffing.patient_return_rate(m)) == {
        ("Minor", "CareOne", 1, 1, Decimal("100.0")), ("Adult", "CareOne ", 1, 0, Decimal("0.0")),
        ("Senior", None, 1, 1, Decimal("100.0"))}


def test_revenue_trend_fills_the_calendar(spark):
    got = {(r["group_value"], r["month_sort"]): (r["revenue"], r["mom_pct"])
           for r in measures.revenue_trend(tiny_clinic(spark), "hospital_branch").collect()}
    assert len(got) == 8
    assert got["North", 202301] == (Decimal("1000.00"), 0.0)
    assert got["North", 202302] == (Decimal("300.01"), pytest.approx(-69.999))
    assert got["South", 202303] == (Decimal("0.00"), -100.0)


def test_measures_share_their_passes(spark, data_root):
    from careops.plans import jobs

    plan = jobs.attendance_measures_by_month(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() <= 2


@pytest.mark.parametrize("slicer, table", measures.SLICERS.items())
def test_all_values_and_the_blank_equal_no_slicer(spark, data_root, slicer, table):
    # P3's visit has no treatment, T4 no bill, T5 names no visit, and A6 neither patient nor doctor.
    tiny = tiny_clinic(
        spark, appointments=[*APPOINTMENTS, ("A6", "P8", None, "2023-04-21", "9:00:00", None, None)],
        treatments=[*TREATMENTS, ("T5", "A9", "ECG", None, "1.00", None)],
        billing=[*BILLING[:3], ("B6", "P1", "T5", "2023-02-05", "7.00", None, "Paid")])
    for m in (tiny, Clinic.read(spark, f"{data_root}/sf0.001")):
        values = [r[0] for r in m.raw(table).select(slicer).distinct().collect()]
        chosen = {slicer: [*values, None]}
        counted = ["total_revenue", "total_appointments", "no_show_count"]
        assert _rows(measures.evaluate_measures(m, counted, filters=chosen)) == _rows(measures.evaluate_measures(m, counted))
        assert _rows(measures.attendance_under_slicers(m, "specialization", chosen)) == _rows(
            measures.attendance_under_slicers(m, "specialization"))


def test_blank_method_keeps_unbilled_visits(spark):
    m = tiny_clinic(spark, billing=BILLING[:3])
    # A4's treatment has no bill and A5 no treatment; both visits belong to other doctors.
    assert _rows(measures.attendance_under_slicers(m, "doctor_id", {"payment_method": [None]})) == {
        ("D2", 1, 0, 0, 0.0, 0.0), ("D3", 1, 0, 0, 0.0, 0.0)}
    assert _rows(measures.attendance_under_slicers(m, "doctor_id", {"status": ["Completed"]})) == {
        ("D1", 1, 1, 1, 100.0, 100.0), ("D2", 0, 1, 0, 0.0, 0.0)}
