"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from salescope import jobs
from salescope.compare import diff_rows

from reference_tables import duck_over
from oracle_map import ORACLES

DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_root, dataset, name):
    base = data_root / dataset
    got = [tuple(r) for r in getattr(jobs, name)(spark, str(base)).collect()]
    want = duck_over(base).execute(ORACLES[name]).fetchall()
    problems = diff_rows(got, want)
    assert not problems, "\n".join(problems)
