"""Each job with reference SQL returns the same rows as that SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from careops.plans import jobs
from careops.reference import REFERENCE_SQL
from tests.compare import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, con, REFERENCE_SQL[name])
