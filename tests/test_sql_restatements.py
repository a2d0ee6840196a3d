"""Each job with a DuckDB restatement returns the same rows over the sample tables."""

import pytest

from matchlake import jobs
from matchlake.plans import sqlfiles

import compare
from samples import data_dir

SAMPLES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request):
    root = data_dir() / request.param
    if not root.exists():
        pytest.skip(f"no sample {request.param}")
    return str(root), compare.duck(root)


@pytest.mark.parametrize("name", sqlfiles.available())
def test_job_matches_its_sql_restatement(spark, sample, name):
    root, con = sample
    ok, msg = compare.diff(getattr(jobs, name)(spark, root), con, name)
    assert ok, msg
