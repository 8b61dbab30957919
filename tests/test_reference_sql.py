"""Every job with reference SQL returns exactly the SQL's rows on the odd and small tables."""

from __future__ import annotations

import pytest

from leadpulse import jobs
from leadpulse.jobs_sql import BY_JOB

from tests.conftest import assert_same_rows


@pytest.mark.parametrize("name", sorted(BY_JOB))
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_job_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_root

    tables_dir = f"{data_root()}/{folder}"
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, BY_JOB[name])
