"""Test that every query with a SQL equivalent matches DuckDB, and that all queries handle empty tables."""

import pytest

from tests.support import limits, odd_tables
from tests.support.results import (
    QUERIES,
    STATEMENTS,
    assert_same_rows,
    run_queries,
    run_sql,
    selected_queries,
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return odd_tables.write(
        dict.fromkeys(odd_tables.SCHEMAS, ()), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="module")
def sample_results(spark, sample_dir, request):
    return run_queries(spark, sample_dir, selected_queries(request))


@pytest.fixture(scope="module")
def odd_results(spark, odd_dir, request):
    with limits.tiny():
        return run_queries(spark, odd_dir, selected_queries(request))


@pytest.fixture(scope="module")
def empty_results(spark, empty_dir, request):
    return run_queries(spark, empty_dir, selected_queries(request))


def assert_matches_sql(table, data_dir, query_name):
    columns, rows = run_sql(data_dir, STATEMENTS[query_name])
    assert table.column_names == columns
    assert_same_rows(table, rows)


@pytest.mark.parametrize("name", STATEMENTS)
def test_sample_tables(sample_results, sample_dir, name):
    assert_matches_sql(sample_results[name].result(), sample_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_edge_case_tables_with_all_keys_treated_as_hot(odd_results, odd_dir, name):
    table = odd_results[name].result()
    assert len(table) > 0
    if name in STATEMENTS:
        assert_matches_sql(table, odd_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(empty_results, empty_dir, name):
    table = empty_results[name].result()
    if name in STATEMENTS:
        assert_matches_sql(table, empty_dir, name)
    elif name == "lsh_recall_sweep":
        assert_same_rows(
            table, [(n_hashes, 0, 0, 0, None) for n_hashes in (50, 100, 200)]
        )
    else:
        assert len(table) == 0
