"""Test that every report with a reference SQL query returns the same rows as that query."""

from itertools import product
from pathlib import Path

import pytest

from paydown.cli import get_reports
from paydown.queries import sql
from tests.comparing import assert_same_rows, computed_ahead, run_sql

EXACT_REPORTS = [
    name
    for name in get_reports()
    if Path(sql.__file__).with_name(f"{name}.sql").exists()
]


@pytest.fixture(scope="module")
def report_results(request, spark, finely_sliced, small_folder, awkward_folder):
    inputs = {
        "sample": (spark, small_folder),
        "awkward": (finely_sliced, awkward_folder),
    }

    def run_report_and_sql(name, data):
        session, folder = inputs[data]
        return get_reports()[name](session, folder).toArrow(), run_sql(
            folder, sql.load_query(name)
        )

    with computed_ahead(request, run_report_and_sql) as results:
        yield results


@pytest.mark.parametrize(
    ("name", "data"), list(product(EXACT_REPORTS, ("sample", "awkward")))
)
def test_report_matches_reference_sql(report_results, name, data):
    actual, expected = report_results[name, data].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
