"""Test that jobs run successfully on empty input tables."""

import pytest

from tickerloom.jobs import get_all_jobs

JOBS = {
    name: job for name, job in get_all_jobs().items() if not name.startswith("land_")
}
# These two jobs still return a row for the economic series, which are not tied to a ticker.
EXPECTED_ROW_COUNTS = {"full_ingest_run": 1, "missing_topics": 1}


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    assert len(result_df.collect()) == EXPECTED_ROW_COUNTS.get(name, 0)
    assert "void" not in dict(result_df.dtypes).values()
