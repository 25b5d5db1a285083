"""Approximate jobs stay within their stated error of a brute-force answer."""

from __future__ import annotations

import bisect
import os

from pyspark.sql import functions as F

from careops.operators import approx, ranking
from careops.sources.tables import Clinic


def test_distinct_patients_within_five_percent(spark, data_root):
    m = Clinic.read(spark, os.path.join(data_root, "sf0.01"))
    got = {r[0]: r[1] for r in approx.approx_distinct_patients_by_branch(m).collect()}
    exact = {
        r[0]: r[1]
        for r in m.raw_appointments.join(m.doctors, "doctor_id")
        .groupBy("hospital_branch")
        .agg(F.countDistinct("patient_id"))
        .collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def test_spend_quantiles_within_one_percent_of_rank(spark, data_root):
    m = Clinic.read(spark, os.path.join(data_root, "sf0.01"))
    spends = sorted(r["total_spend"] for r in ranking.patient_spend(m).collect() if r["total_spend"] is not None)
    n = len(spends)
    rows = ranking.approx_patient_spend_quantiles(m).collect()
    assert [r["quantile"] for r in rows] == [0.5, 0.9, 0.99]
    for q, v in rows:
        lo, hi = bisect.bisect_left(spends, v), bisect.bisect_right(spends, v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
