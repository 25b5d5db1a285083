"""The no-show model: its mean matches the past, and odd histories still give a risk."""

from __future__ import annotations

import tempfile

import pytest

from careops.plans.risk import no_show_risk
from careops.sources.tables import Clinic
from tests.fixtures import APPOINTMENTS, tiny_clinic


def _out():
    return tempfile.mkdtemp(prefix="careops-risk-") + "/run"


def test_held_back_visits_confirm_the_mean_risk(spark, data_root):
    out = _out()
    m = Clinic.read(spark, f"{data_root}/sf0.01")
    scored = no_show_risk(m, out)
    assert scored.count() == m.raw_appointments.where("status = 'Scheduled'").count()
    assert scored.where("no_show_risk is null or no_show_risk not between 0 and 1").isEmpty()
    check = spark.read.parquet(f"{out}/held_back").first()
    assert check["visits"] > 1000 and check["mean_risk"] == pytest.approx(check["no_show_share"], abs=0.04)


@pytest.mark.parametrize("past, risk", [([], None), (["Completed"], 0.0), (["No-show"], 1.0)])
def test_one_sided_histories(spark, past, risk):
    visits = [("A5", "P9", None, "soon", None, None, "Scheduled")]
    visits += [(*a[:6], status) for a in APPOINTMENTS[:4] for status in past]
    got = no_show_risk(tiny_clinic(spark, appointments=visits), _out()).collect()
    assert [tuple(r) for r in got] == [("A5", "P9", None, None, risk)]
