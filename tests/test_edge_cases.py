"""Known answers on the hand-made clinic: ties, nulls, orphans, gaps, rounding."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from careops.functions.expressions import parse_date, parse_money
from careops.operators import (
    attribution,
    cleaning,
    measures,
    profile,
    ranking,
    revenue,
)
from tests.fixtures import tiny_clinic


@pytest.fixture(scope="module")
def m(spark):
    return tiny_clinic(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def by_key(df, key, col):
    return {r[key]: r[col] for r in df.collect()}


def test_money_and_date_text(spark):
    df = spark.createDataFrame(
        [(" 3,941.97 ",), ("12",), ("1.5",), ("N/A",), ("",), (None,), ("pending review",), ("1.234",), ("-4.00",)],
        "v string",
    )
    got = [r[0] for r in df.select(parse_money("v")).collect()]
    assert got == [Decimal("3941.97"), Decimal("12.00"), Decimal("1.50"), None, None, None, None, None, Decimal("-4.00")]
    dates = spark.createDataFrame([(" 2023-08-01 ",), ("2023/08/01",), ("",), (None,), ("2023-02-30",)], "v string")
    got = [r[0] for r in dates.select(parse_date("v")).collect()]
    assert got == [dt.date(2023, 8, 1), None, None, None, None]


def test_cleaning_keeps_rows_and_text(m):
    b = m.billing
    assert b.count() == 5
    assert by_key(b, "bill_id", "payment_flag") == {
        "B1": "Collected", "B2": "Outstanding", "B3": "Failed", "B4": "Collected", "B5": "Outstanding",
    }
    assert by_key(m.patients, "patient_id", "insurance_provider")["P2"] == "CareOne "
    assert by_key(m.appointments, "appointment_id", "month_label")["A1"] == "Jan-2023"


def test_verify_age_group(m):
    v = cleaning.verify_age_group(m.raw_patients)
    assert by_key(v, "patient_id", "expected_age_group") == {
        "P1": "Minor", "P2": "Adult", "P3": "Senior", "P4": "Adult",
    }
    assert all(r["matches"] for r in v.collect())


def test_revenue_summary(m):
    r = revenue.revenue_summary(m).first()
    assert r["total_revenue"] == Decimal("1950.01")
    assert r["collected"] == Decimal("1450.00")
    assert r["collection_rate_pct"] == Decimal("74.4")


def test_monthly_revenue_half_cent_average_rounds_up(m):
    feb = by_key(revenue.monthly_revenue(m), "month_year", "avg_bill")["2023-02"]
    assert feb == Decimal("250.01")


def test_running_and_mom(m):
    run = rows(revenue.running_revenue(m), "month_year", "running_total")
    assert run == [("2023-01", Decimal("1000.00")), ("2023-02", Decimal("1500.01")), ("2023-04", Decimal("1950.01"))]
    mom = by_key(revenue.revenue_mom_change(m), "month_year", "mom_change_pct")
    assert mom == {"2023-01": None, "2023-02": Decimal("-50.0"), "2023-04": Decimal("-10.0")}


def test_revenue_by_doctor_both_joins(m):
    patient = by_key(attribution.revenue_by_doctor(m, "patient"), "doctor_id", "total_revenue")
    assert patient == {"D1": Decimal("3000.02"), "D2": Decimal("1950.01"), "D3": None}
    lineage = by_key(attribution.revenue_by_doctor(m, "lineage"), "doctor_id", "total_revenue")
    assert lineage == {"D1": Decimal("1300.01"), "D2": Decimal("650.00")}


def test_branch_no_show_rate_over_pairs(m):
    rates = by_key(attribution.branch_performance(m, "patient"), "hospital_branch", "no_show_rate_pct")
    assert rates == {"North": Decimal("42.9"), "South": Decimal("75.0")}


def test_percentile_nulls_lowest(m):
    pct = by_key(ranking.patient_spend_percentile(m), "patient_id", "spend_percentile")
    assert pct == {"P3": Decimal("0.0"), "P2": Decimal("50.0"), "P1": Decimal("100.0")}


def test_percentile_single_patient(spark):
    m1 = tiny_clinic(spark, billing=[("B1", "P1", "T1", "2023-01-10", "5.00", "Cash", "Paid")])
    assert by_key(ranking.patient_spend_percentile(m1), "patient_id", "spend_percentile") == {"P1": Decimal("0.0")}


def test_measure_with_own_filter_ignores_slicer(m):
    v = measures.evaluate_measures(m, ["no_show_rate", "total_appointments", "no_show_count"],
                                   filters={"status": ["Completed"]}).first()
    assert (v["total_appointments"], v["no_show_count"], v["no_show_rate"]) == (1, 2, 200.0)


def test_revenue_mom_calendar(m):
    got = by_key(measures.revenue_mom_calendar(m), "month_sort", "mom_pct")
    assert got[202301] == 0.0 and got[202304] == 0.0 and got[202303] == -100.0
    assert got[202302] == pytest.approx(-49.999)


def test_calendar_spans_first_to_last_visit(m):
    cal = measures.calendar_table(m)
    assert cal.count() == (dt.date(2023, 4, 20) - dt.date(2023, 1, 10)).days + 1
    first = cal.orderBy("date").first()
    assert (first["month_year"], first["month_sort"]) == ("Jan 2023", 202301)


def test_period_comparison_and_peak(m):
    periods = by_key(revenue.period_revenue_comparison(m, [("h1", "2023-01", "2023-06"), ("q4", "2023-10", "2023-12")]),
                     "period", "avg_monthly_revenue")
    assert periods == {"h1": Decimal("650.00"), "q4": None}
    pk = revenue.revenue_peak_trough(m).first()
    assert (pk["peak_month"], pk["trough_month"], pk["drop_pct"]) == ("2023-01", "2023-04", Decimal("55.0"))


def test_profile_groups_keep_exact_text(m):
    g = by_key(profile.gender_distribution(m), "gender", "patient_count")
    assert g == {"F": 2, "M": 1, "m": 1}


def test_plans_stay_in_the_jvm(m):
    for df in (attribution.revenue_by_doctor(m, "patient"), ranking.patient_spend_percentile(m),
               measures.evaluate_measures(m, list(measures.MEASURES), by=["hospital_branch"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "CartesianProduct" not in plan


def test_dates_read_by_cast_equal_those_read_by_pattern(spark):
    texts = ["2023-01-10", " 2023-01-10 ", "2023-01-10\n", "2023-02-30", "2024-02-29", "0000-01-01", "0001-01-01", "2023-1-1",
             "2023-01-1T", "+2023-01-01", "12023-01-01", "2023-13-01", "2023/01/01", "2023-01-10T00", "", " ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    read, pattern = zip(*df.select(
        parse_date("t").cast("string"), F.try_to_date(F.trim("t"), "yyyy-MM-dd").cast("string")).collect())
    assert read == pattern and read[0] == read[1] == "2023-01-10"
