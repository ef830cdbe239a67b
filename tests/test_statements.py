"""Test that each job with a reference SQL statement returns the same rows as that statement."""

import pytest

from fleetspark.cli import get_jobs
from fleetspark.plans.sql import load_statements
from tests.support import assert_matches_statement

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_statement(
        get_jobs()[name](spark, data_dir), data_dir, STATEMENTS[name]
    )
