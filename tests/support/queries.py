"""Discover the built-in queries, run them concurrently and compare them with their reference SQL."""

import importlib
import inspect
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa

from textkin.sources.tables import SCHEMAS

MODULES = ("matching", "features", "evaluation", "dashboard", "ingestion", "streams")

QUERIES = {
    name: function
    for module in (importlib.import_module(f"textkin.plans.{name}") for name in MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

SQL = {
    name: text
    for name, function in QUERIES.items()
    if (
        text := getattr(
            importlib.import_module(f"{function.__module__}_sql"), name.upper(), None
        )
    )
}


def get_selected_query_names(request):
    """Return the query names that parametrise the selected tests in the requesting module."""
    items = (item for item in request.session.items if item.module is request.module)
    return list(dict.fromkeys(item.callspec.params["name"] for item in items))


@contextmanager
def running(spark, folder, names):
    """Yield result futures by query name. Small queries mostly wait, so they run concurrently."""

    def run_query(name):
        return QUERIES[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run_query, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(folder, query):
    """Run a DuckDB query over the Parquet tables in ``folder`` and return an Arrow table."""
    with (
        TemporaryDirectory() as spill_dir,
        duckdb.connect(
            config={"memory_limit": "8GB", "temp_directory": spill_dir}
        ) as connection,
    ):
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(query))


def _sorted_rows(table):
    def sort_key(row):
        return [
            (value is None, f"{value:.9e}" if type(value) is float else value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert equal column names and rows, ignoring row order and rounding error in float sums."""
    assert actual.column_names == expected.column_names
    schema = pa.schema(zip(actual.column_names, actual.schema.types))
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected.cast(schema))
    for actual_row, expected_row in zip(actual, expected):
        is_close = (
            a == b
            or (type(a) is type(b) is float and math.isclose(a, b, rel_tol=1e-12))
            for a, b in zip(actual_row, expected_row)
        )
        assert all(is_close) or actual_row == expected_row
    assert len(actual) == len(expected)


def scores(pairs_df):
    """Collect pairs into a ``{(doc1, doc2): similarity}`` dict, asserting that they are unique."""
    rows = pairs_df.select("doc1", "doc2", "similarity").collect()
    by_pair = {(doc1, doc2): score for doc1, doc2, score in rows}
    assert len(by_pair) == len(rows)
    return by_pair
