"""Helpers for comparing a named query with its DuckDB reference SQL."""

import importlib
import importlib.util
import re

from mainstreet.plans.catalog import discover_queries
from tests.support import assert_same_rows, connect_duckdb, get_executed_plan

QUERIES = discover_queries()
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_query_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def assert_matches_sql(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_query_sql(name))
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df, expected.fetchall())
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", get_executed_plan(result_df)
    )
