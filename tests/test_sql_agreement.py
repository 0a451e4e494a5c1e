"""Every job with independent SQL gives the same rows as the SQL, on two scales."""

import pytest

from tests.compare import assert_same, duck
from tests.conftest import sf_folder
from tidemart.jobs import JOBS
from tidemart.plans.check_sql import all_sql

SQL = {name: text for name, text in all_sql().items() if name in JOBS}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, sf):
    folder = sf_folder(sf)
    assert_same(JOBS[name](spark, folder), duck(folder), SQL[name])
