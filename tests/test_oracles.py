"""Each fully determined job equals its DuckDB statement on the shipped tables."""

import os

import pytest

from frames import compare
from scholarisk.plans.catalog import JOBS
from scholarisk.plans.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    problems = compare(JOBS[name](spark, data_dir), data_dir, ORACLES[name])
    assert not problems, problems
