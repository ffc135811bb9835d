"""Compare each job that has a reference SQL query against it, on sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tablewright.catalog import discover_jobs
from tests.support import assert_matches_sql

DATASET_NAMES = ["sample", "awkward", "barren", "empty"]


def find_jobs_with_sql():
    for name, job in discover_jobs().items():
        sql_module = f"{job.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param((job, sql), id=name)


@pytest.fixture(scope="module", params=list(find_jobs_with_sql()))
def comparisons(request, spark):
    """Compare one job with its reference SQL on all datasets, concurrently to reduce test time."""
    job, sql = request.param
    data_dirs = {
        dataset: request.getfixturevalue(f"{dataset}_dir") for dataset in DATASET_NAMES
    }

    def compare(data_dir):
        assert_matches_sql(job(spark, data_dir), data_dir, sql)

    with ThreadPoolExecutor() as pool:
        return {
            dataset: pool.submit(compare, data_dir)
            for dataset, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("tables", DATASET_NAMES)
def test_job_matches_reference_sql(comparisons, tables):
    comparisons[tables].result()
