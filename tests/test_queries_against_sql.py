"""Tests that every query with a reference SQL statement matches DuckDB's result for that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from riskframe.plans import (
    bureau,
    bureau_sql,
    imputation,
    imputation_sql,
    loans,
    loans_sql,
    trips,
    trips_sql,
)
from tests.support import assert_matches_sql

MODULES = (
    (trips, trips_sql),
    (bureau, bureau_sql),
    (imputation, imputation_sql),
    (loans, loans_sql),
)
SQL_QUERY_CASES = {
    name: (getattr(query_module, name), sql)
    for query_module, sql_module in MODULES
    for constant_name, sql in vars(sql_module).items()
    if constant_name.endswith("_SQL")
    and (name := constant_name.removesuffix("_SQL").lower())
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""

    def compare_with_sql(name: str, data_dir: str) -> None:
        query, sql = SQL_QUERY_CASES[name]
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare_with_sql, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERY_CASES)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
