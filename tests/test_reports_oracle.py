"""Every report with an SQL statement returns exactly its rows."""

import pytest

from rookline.operators import sql as report_sql
from rookline.plans import reports

from oracle import assert_same_rows, run_sql

ORDERED = {"dataset_list", "elo_diff_winrates", "common_openings", "opening_winrates", "archive_opening_counts"}


@pytest.mark.parametrize("name", report_sql.names())
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_report_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job = getattr(reports, name)
    expected = run_sql(folder, report_sql.statement(name))
    assert_same_rows(job(spark, folder), expected, ordered=name in ORDERED)
