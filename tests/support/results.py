"""Helpers for running the built-in queries and comparing results."""

import importlib
import inspect
import math
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb

from starsift import plans
from starsift.workspace import scratch_scope


def _discover_queries():
    """Return the queries in ``starsift.plans`` and their SQL (uppercase constants in ``<module>_sql``), by name."""
    names = [module.name for module in pkgutil.iter_modules(plans.__path__)]
    modules = {
        name: importlib.import_module(f"{plans.__name__}.{name}") for name in names
    }
    queries, statements = {}, {}
    for module_name, module in modules.items():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_and_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_and_public and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
                if sql := getattr(
                    modules.get(f"{module_name}_sql"), name.upper(), None
                ):
                    statements[name] = sql
    return queries, statements


QUERIES, STATEMENTS = _discover_queries()


def selected_queries(request):
    """Return the distinct ``name`` parameter values of the selected tests that use the requesting fixture."""
    items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return list(dict.fromkeys(item.callspec.params["name"] for item in items))


def run_queries(spark, data_dir, names):
    """Run queries concurrently, since a single query leaves most cores idle; return a completed future per name."""

    def run_query(name):
        with scratch_scope(spark):
            return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def run_sql(data_dir, sql):
    """Run a DuckDB statement over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_rows(result):
    """Return the rows of a DataFrame or an Arrow table as tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_same_rows(result, expected):
    """Assert that the rows are equal regardless of order, comparing floats with a tolerance of 1e-9."""

    def sort_key(row):
        return repr([v for v in row if not isinstance(v, float)]), [
            round(v, 6) for v in row if isinstance(v, float)
        ]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual = result if isinstance(result, list) else collect_rows(result)
    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def read_part_files(output_dir):
    """Return the text of the part files in ``output_dir``, concatenated in filename order."""
    return "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(Path(output_dir).glob("part-*"))
    )
