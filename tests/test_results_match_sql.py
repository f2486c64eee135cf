"""Check that every report and job with a DuckDB reference query returns the same result as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_matches_sql
from wardcast.cli import JOBS
from wardcast.plans.catalog import REPORTS
from wardcast.streaming import results_sql


def get_reference_sql(function) -> str | None:
    """Return the function's SQL constant from its sibling ``_sql`` module, or ``results_sql`` if it has no sibling."""
    sql_module = f"{function.__module__}_sql"
    return getattr(
        import_module(sql_module) if find_spec(sql_module) else results_sql,
        function.__name__.upper(),
        None,
    )


FUNCTIONS_WITH_SQL = [
    function for function in (*REPORTS, *JOBS) if get_reference_sql(function)
]


def test_all_reference_queries_are_discovered():
    assert len(FUNCTIONS_WITH_SQL) == 79


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
@pytest.mark.parametrize(
    "function", FUNCTIONS_WITH_SQL, ids=lambda function: function.__name__
)
def test_result_matches_reference_sql(spark, request, function, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(function(spark, data_dir), get_reference_sql(function), data_dir)
