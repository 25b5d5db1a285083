"""Follow-up lists on a hand-made clinic, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from careops.operators import followup
from careops.operators.identity import identity_map
from careops.operators.ranking import in_buckets, with_position
from tests.fixtures import TREATMENTS, tiny_clinic


def _rows(df):
    return {tuple(r) for r in df.collect()}


def _visits(patient, *visits):
    """Appointments of one patient from (date, time, status); ids follow the order given."""
    return [(f"{patient}-{i}", patient, "D1" if i % 2 else "D3", day, time, None, status)
            for i, (day, time, status) in enumerate(visits, 1)]


@pytest.fixture(scope="module")
def clinic(spark):
    return tiny_clinic(spark, appointments=[
        *_visits("P1", ("2023-01-01", "9:00:00", "No-show"), ("2023-01-01", "10:00:00", "No-show"),
                 ("2023-01-01", "11:00:00", "Completed"), ("2023-01-03", "8:00:00", "No-show"),
                 ("2023-01-08", "8:00:00", "Cancelled"), ("2023-01-09", "8:00:00", "Scheduled"),
                 ("bad date", "8:00:00", "No-show")),
        # The unreadable time comes first in its day, so a completed visit parts the two missed ones.
        *_visits("P2", ("2023-02-01", "7:00:00", "Completed"), ("2023-02-01", "noon", "No-show"),
                 ("2023-02-02", "7:00:00", "No-show")),
        *_visits("P3", ("2023-03-01", "7:00:00", "No-show"), ("2023-03-02", None, None),
                 ("2023-03-05", "7:00:00", "No-show"), ("2023-03-06", "7:00:00", "Scheduled"))])


def test_runs_of_missed_visits(clinic):
    assert _rows(followup.repeat_no_show_patients(clinic)) == {
        ("P1", "Ana Ito", "5550000001", 2, 1, "P1-6", dt.date(2023, 1, 9)),
        ("P3", "Bo Roy", None, 2, 2, "P3-4", dt.date(2023, 3, 6))}
    assert {r[0]: r[3:5] for r in _rows(followup.repeat_no_show_patients(clinic, 1))}["P2"] == (1, 1)


def test_days_until_the_next_visit(clinic):
    # Cardio (odd visits): 0 days for P1-1, 1 and 1 for P3; P2-3 has no next visit. Neuro: 0, 6 and 0 days.
    assert {r[0]: r[1:] for r in _rows(followup.doctor_rebooking_gap(clinic))} == {
        "Cardio": (4, 1, pytest.approx(2 / 3), 1.0), "Neuro": (3, 0, 2.0, 0.0)}


def test_retry_uses_the_method_that_worked_last(spark):
    bill = lambda i, patient, day, method, status: (i, patient, "T1", day, " 1,000.00 ", method, status)
    m = tiny_clinic(spark, billing=[
        bill("B1", "P1", "2023-01-01", "Cash", "Failed"), bill("B1", "P1", "2023-01-01", "Cash", "Failed"),
        bill("B2", "P1", "2023-03-01", "Insurance", "Paid"), bill("B3", "P1", "2023-03-01", "Card", "Paid"),
        bill("B3", "P1", "2023-03-01", "Cash", "Paid"), bill("B4", "P1", None, "Insurance", "Paid"),
        bill("B5", "P2", None, None, "Failed"), bill("B6", "P2", "2023-01-01", "Cash", "Failed"),
        bill("B6", "P2", "2023-02-01", None, "Paid")])
    assert _rows(followup.failed_payment_retry_list(m)) == {
        ("B1", "P1", dt.date(2023, 1, 1), Decimal("1000.00"), "Cash", "Card", dt.date(2023, 3, 1)),
        ("B5", "P2", None, Decimal("1000.00"), None, None, None)}


def test_value_is_followed_to_its_last_stage(spark):
    # T1 is listed twice with another cost, T5 has no visit and no bill.
    m = tiny_clinic(spark, treatments=[*TREATMENTS, ("T1", "A1", "MRI", None, "5.00", None), ("T5", "A9", "ECG", None, "N/A", None)])
    assert _rows(followup.revenue_leakage(m)) == {
        ("North", "Collected", 1, Decimal("1000.00")), ("North", "Failed", 1, Decimal("300.01")),
        ("South", "Outstanding", 1, Decimal("200.00")), ("South", "Collected", 1, Decimal("400.00")),
        (None, "Unbilled", 1, Decimal("0.00"))}
    assert _rows(followup.unbilled_treatments(m)) == {("T5", None, Decimal("0.00"))}


def test_forecast_follows_season_and_growth(spark):
    visits, count = [], {"2022-04": 2, "2022-05": 6, "2023-04": 4, "2023-05": 99}
    for month, n in count.items():
        visits += [(f"{month}-{i}", "P1", "D1" if i % 4 else "D2", f"{month}-10", None, None, None) for i in range(n)]
    m = tiny_clinic(spark, appointments=visits)
    forecast = lambda clinic: {tuple(r)[:2]: tuple(r)[2:] for r in followup.doctor_visit_forecast(
        clinic, dt.date(2023, 4, 1), months=2).collect()}
    got = forecast(m)
    # April doubled over the year, so 12 visits are expected in May. In the last twelve months D1 had 3 visits and
    # D2 one in April 2023, and 4 and 2 in May 2022.
    assert got["D1", "2023-05"] == (pytest.approx(12 * 7 / 10), 74) and got["D2", "2023-05"] == (pytest.approx(12 * 3 / 10), 25)
    assert got["D3", "2023-06"] == (0.0, 0) and len(got) == 6
    # What comes after the history changes nothing that is expected.
    earlier = tiny_clinic(spark, appointments=[v for v in visits if v[3] < "2023-05"])
    assert {k: v[0] for k, v in forecast(earlier).items()} == {k: v[0] for k, v in got.items()}
    assert set(forecast(tiny_clinic(spark, appointments=[])).values()) == {(0.0, 0)}


def test_records_of_one_person(spark):
    # Made-up register: few names, so that many records are linked, some only through others.
    draw = random.Random(8)
    pick = lambda *values: draw.choice([*values, None, "", " "])
    rows = [(f"P{i}", pick("Ana", "ana ", "Bo", "Zoë", "Zoe"), pick("2000-01-01", " 2000-01-01 ", "2001-02-03", "2000/01/01"),
             pick(*(f"L{n}" for n in range(9)), "l3 "), pick(*(f"{n}@example.com" for n in range(40))),
             pick(*(str(n) for n in range(40)))) for i in range(300)]
    rows += [(f"Q{i}", "Hot", "1999-09-09", f"n{i // 2}", f"{(i + 1) // 2}@example.com", None) for i in range(40)]
    df = spark.createDataFrame(rows, "patient_id string, first_name string, date_of_birth string, last_name string, "
                                     "email string, contact_number string")
    same = lambda v: (v or "").strip().lower()
    linked = lambda a, b: (same(a[1]) == same(b[1]) != "" and same(a[2]) == same(b[2]) != "" and "/" not in a[2]
                           and any(same(x) == same(y) != "" for x, y in zip(a[3:], b[3:])))
    people = {r[0]: {r[0]} for r in rows}
    for a in rows:
        for b in rows:
            if linked(a, b) and people[a[0]] is not people[b[0]]:
                people[a[0]] |= people[b[0]]
                people.update(dict.fromkeys(people[a[0]], people[a[0]]))
    assert _rows(identity_map(df)) == {(i, min(p), len(p)) for i, p in people.items()}
    assert max(map(len, people.values())) == 40  # a chain from end to end
    assert identity_map(df.limit(0)).count() == 0


def test_ranks_spread_values_beside_an_extreme_one(spark):
    values = [Decimal(i % 5000) for i in range(6000)] + [Decimal(10) ** 17, None, None]
    rows = spark.createDataFrame([(v,) for v in values], "v decimal(22,2)")
    known = sorted(v for v in values if v is not None)
    got = {(r.v, r.lower, r.same, r.total) for r in with_position(rows, "v").collect()}
    first = {v: 2 + i for i, v in reversed(list(enumerate(known)))} | {None: 0}
    assert got == {(v, first[v], values.count(v), len(values)) for v in set(values)}
    # No task orders more than a few of the 5,001 distinct values.
    sizes = in_buckets(rows.distinct(), "v").groupBy("_bucket").count()
    assert max(r["count"] for r in sizes.collect()) < 20
    assert with_position(rows.where("v is null"), "v").count() == 2
