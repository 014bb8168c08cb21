"""Erased users are gone from every stored version, and nothing else is."""

import pytest

from starflow import jobs
from starflow.plans import erasure
from starflow.sources import tables as t
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, scale):
    root = data_dir(scale)
    assert_same_rows(jobs.erase_cancelled_users(spark, root), duck(root), erasure.ERASE_CANCELLED_USERS_SQL)
