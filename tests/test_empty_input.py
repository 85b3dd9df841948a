"""Every job runs on a data directory with no input rows."""

import pytest

from rosterwire import schema
from rosterwire.plans.catalog import JOBS
from tests import samples

EMPTY_INPUT_ROW_COUNTS = {
    "crew_column_profile": len(schema.CREW_COLUMNS),
    "feed_volume_forecast": 7 * 24,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_without_input(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
