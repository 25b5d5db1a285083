"""Reports on the hand-made clinic, each beside the rows worked out by hand."""

from __future__ import annotations

import pytest

from careops.operators import attribution, revenue
from tests.fixtures import  tiny_clinic


@pytest.fixture(scope="module")
def clinic(spark):
    return tiny_clinic(spark)


def as_text(df):
    return sorted(" ".join(map(str, row)) for row in df.collect())


def test_insurers_keep_their_exact_names(clinic):
    got = {row[0]: tuple(map(str, row[1:])) for row in revenue.revenue_by_insurer(clinic).collect()}
    assert got == {"CareOne": ("1", "3", "1500.01", "500.00"), "CareOne ": ("1", "1", "450.00", "450.00"),
                   None: ("1", "1", "None", "None")}


@pytest.mark.parametrize(("via", "amounts"), [("patient", ["3000.02", "1950.01", "None"]), ("lineage", ["1300.01", "650.00"])])
def test_doctors_are_ranked_within_their_specialization(clinic, via, amounts):
    got = {row.doctor_id: (str(row.total_revenue), row.rank_in_specialization)
           for row in attribution.doctor_revenue_rank(clinic, via).collect()}
    assert got == dict(zip(("D1", "D2", "D3"), zip(amounts, (1, 2, 1))))


def test_biggest_spenders_come_with_their_bills(clinic):
    got = [(row.patient_id, row.total_bills, str(row.total_spend)) for row in revenue.top_spending_patients(clinic, 2).collect()]
    assert sorted(got) == [("P1", 3, "1500.01"), ("P2", 1, "450.00")]
