"""Check that each job with a companion SQL file returns the same rows as the SQL query."""

from pathlib import Path

import pytest

import roadledger
from roadledger.jobs import JOB_PACKAGES, discover_batch_jobs
from roadledger.plans.statements import load_job_sql
from tests.support.compare import assert_matches_sql

JOBS = [job for job in discover_batch_jobs().values() if load_job_sql(job)]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_sql_query(result_of, data_dir, job):
    assert_matches_sql(result_of(job), data_dir, load_job_sql(job))


def test_every_sql_file_has_matching_job():
    root = Path(roadledger.__file__).parent.parent
    package_dirs = [root.joinpath(*package.split(".")) for package in JOB_PACKAGES]
    sql_files = [
        path for package_dir in package_dirs for path in package_dir.rglob("*.sql")
    ]
    assert sorted(path.stem for path in sql_files) == sorted(
        job.__name__ for job in JOBS
    )
