"""Check that every query with an SQL definition returns exactly the same rows as that definition."""

import pytest

from playtally.definitions import load_sql_definition
from playtally.registry import discover_queries
from tests.datasets import derive_dataset, emptied, lopsided
from tests.support import (
    HUGE_INPUT_SETTINGS,
    assert_matches_sql,
    run_checks_concurrently,
    settings,
)

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if load_sql_definition(query)
}

pytestmark = pytest.mark.parametrize("name", QUERIES_WITH_SQL)


def compare_all(request, spark, data_dir):
    def check_query(name):
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, data_dir), QUERIES_WITH_SQL[name], data_dir
        )

    return run_checks_concurrently(request, spark, check_query)


@pytest.fixture(scope="module")
def on_small_data(request, spark, small_data):
    return compare_all(request, spark, small_data)


@pytest.fixture(scope="module")
def with_huge_plans(request, spark, tiny_data):
    with settings(spark, HUGE_INPUT_SETTINGS):
        return compare_all(request, spark, tiny_data)


@pytest.fixture(scope="module")
def on_lopsided_data(request, spark, tiny_data, tmp_path_factory):
    with settings(spark, HUGE_INPUT_SETTINGS):
        return compare_all(
            request,
            spark,
            derive_dataset(tiny_data, tmp_path_factory.mktemp("lopsided"), lopsided),
        )


@pytest.fixture(scope="module")
def on_empty_data(request, spark, tiny_data, tmp_path_factory):
    return compare_all(
        request,
        spark,
        derive_dataset(tiny_data, tmp_path_factory.mktemp("empty"), emptied),
    )


def test_query_matches_sql(on_small_data, name):
    on_small_data[name].result()


def test_query_matches_sql_with_huge_input_settings(with_huge_plans, name):
    with_huge_plans[name].result()


def test_query_matches_sql_with_duplicates_nulls_and_ties(on_lopsided_data, name):
    on_lopsided_data[name].result()


def test_query_matches_sql_on_empty_tables(on_empty_data, name):
    on_empty_data[name].result()
