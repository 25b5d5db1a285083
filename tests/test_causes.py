"""Causes of change, payment breakdowns and patient segments, with answers worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from careops.operators import causes
from careops.operators.ranking import patient_segments
from tests.fixtures import PATIENTS, TREATMENTS, tiny_clinic


def _bills(*groups):
    """Bills from (number, treatment, day, amount, method, status)."""
    return [(f"B{g}-{i}", "P1", treatment, day, amount, method, status)
            for g, (n, treatment, day, amount, method, status) in enumerate(groups) for i in range(n)]


def test_effects_add_up_to_the_change(spark):
    # January: 2 MRI of 100 and 2 ECG of 50. February: three bills in all, one of a new type.
    m = tiny_clinic(spark, treatments=[*TREATMENTS, ("T1", "A1", "Zoom", None, "1.00", None)], billing=_bills(
        (2, "T1", "2023-01-10", "100.00", "Cash", "Paid"), (2, "T2", "2023-01-31", "50.00", "Cash", "Failed"),
        (1, "T1", "2023-02-01", "120.00", "Cash", "Paid"), (1, "T2", "2023-02-28", "50.00", None, None),
        (1, "T9", "2023-02-03", "30.00", "Cash", "Paid"), (3, "T4", "2023-02-03", "N/A", "Cash", "Paid"),
        (3, "T4", "2023-03-01", "70.00", "Cash", "Paid")))
    january, february = ("2023-01", "2023-01"), ("2023-02", "2023-02")
    found = {r[0]: r[1:] for r in causes.revenue_change_effects(m, january, february).collect()}
    assert found == {
        "MRI": pytest.approx((2, 1, 200, 120, -50, -50, 20)), "ECG": pytest.approx((2, 1, 100, 50, -25, -25, 0)),
        None: pytest.approx((0, 1, 0, 30, 0, 30, 0))}
    # Means are monthly, and a period without bills leaves everything to the mix.
    longer = {r[0]: r[1:] for r in causes.revenue_change_effects(m, ("2022-11", "2022-12"), ("2023-01", "2023-02")).collect()}
    assert longer["MRI"] == pytest.approx((0, 1.5, 0, 160, 0, 160, 0))


def test_days_of_many_failures_form_episodes(spark):
    day = lambda i: dt.date(2023, 1, 20) + dt.timedelta(i)
    failed = {i: 9 if i in (20, 21, 24) else 1 for i in range(26)}
    m = tiny_clinic(spark, billing=_bills(
        *((n, "T1", str(day(i)), "2.00", "Cash", "Failed") for i, n in failed.items()),
        *((10 - n, "T1", str(day(i)), "2.00", "Cash", "Paid") for i, n in failed.items()),
        (9, "T1", str(day(20)), "2.00", None, "Failed"), (9, "T1", "soon", "2.00", "Cash", "Failed")))
    expected = [10 * 21 / 202 + 10 * 30 / 212, 10 * 41 / 242]
    assert sorted(map(tuple, causes.payment_failure_episodes(m).collect())) == [
        ("Cash", day(20), day(21), 20, 18, pytest.approx(expected[0]), Decimal("36.00")),
        ("Cash", day(24), day(24), 10, 9, pytest.approx(expected[1]), Decimal("18.00"))]
    assert causes.payment_failure_episodes(m, deviations=30).count() == 0


def test_patients_are_scored_by_fifths(spark):
    # P1 came once, P5 five times but long ago; P6 never completed a visit, and P7 is unknown.
    visits = [(f"A{p}{i}", f"P{p}", "D1", f"20{24 - p}-0{i + 1}-01", "9:00:00", None, "Completed")
              for p in (1, 2, 3, 4, 5, 7) for i in range(p)]
    m = tiny_clinic(
        spark, patients=[(f"P{p}", *PATIENTS[0][1:]) for p in range(1, 7)],
        appointments=[*visits, ("A9", "P6", "D1", "2024-01-01", "9:00:00", None, "No-show")],
        billing=[("B1", "P1", "T1", None, " 1,000.00 ", "Cash", "Paid"), ("B2", "P3", "T1", None, "5.00", "Cash", "Paid")])
    assert {tuple(r)[:1] + tuple(r)[2:] for r in patient_segments(m).collect()} == {
        ("P1", 1, Decimal("1000.00"), 5, 1, 5, "occasional"), ("P2", 2, Decimal("0.00"), 4, 2, 1, "occasional"),
        ("P3", 3, Decimal("5.00"), 3, 3, 4, "occasional"), ("P4", 4, Decimal("0.00"), 2, 4, 1, "lapsed"),
        ("P5", 5, Decimal("0.00"), 1, 5, 1, "lapsed")}
