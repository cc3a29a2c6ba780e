"""Validate every job with an exactly specified result against an independent DuckDB query."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from curbline.catalog import JOBS
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, get_reference_sql

_DAYLIGHT_SAVING = {"spark.sql.session.timeZone": "America/New_York"}

# Each case is (data directory fixture name, session settings, optional year override).
CASES = {
    "sample": ("sample_dir", {}, None),
    "awkward_as_if_large": (
        "awkward_dir",
        {**LARGE_DATA_SETTINGS, **_DAYLIGHT_SAVING},
        None,
    ),
    "awkward_in_another_year": ("awkward_dir", {}, 2018),
    "empty": ("empty_dir", {}, None),
}


def compare(spark, name, folder, settings, year):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    job = JOBS[name]
    query = get_reference_sql(name)
    options = {}
    if year and "year" in inspect.signature(job).parameters:
        query = query.replace("2017", str(year))
        options = {"year": year}
    assert_matches_sql(job(session, folder, **options), folder, query)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.path == request.path:
            name = item.callspec.params["name"]
            case = item.callspec.params["case"]
            fixture_name, settings, year = CASES[case]
            folder = request.getfixturevalue(fixture_name)
            futures[name, case] = pool.submit(
                compare, spark, name, folder, settings, year
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(comparisons, name, case):
    comparisons[name, case].result()
