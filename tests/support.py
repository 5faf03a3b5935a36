"""Helpers for building small inputs and comparing results."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mainstreet.frames import create_local_df
from mainstreet.operators.skew import ROWS_PER_TASK_SETTING
from mainstreet.schema import FEED_LINES
from mainstreet.sources.store import DECLARED_SCHEMAS

HOT_KEY_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_TASK_SETTING: "10",
}

at = datetime.fromisoformat


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a table name or a DDL string."""
    return create_local_df(
        spark, rows, DECLARED_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    )


def row(table, **values):
    """Build a row for ``table``, filling unspecified columns with null."""
    columns = DECLARED_SCHEMAS[table].names
    assert set(values) <= set(columns)
    return tuple(values.get(column) for column in columns)


def make_feed_line_rows(
    feed, *documents, file_name=None, received="2019-04-01", first_id=1
):
    """Build feed_lines rows, serializing non-string documents as JSON."""
    raw_lines = [d if isinstance(d, str) else json.dumps(d) for d in documents]
    name = file_name or f"{feed}.json"
    return [
        (n, feed, name, at(received), line)
        for n, line in enumerate(raw_lines, first_id)
    ]


def lines(spark, feed, *documents, **kwargs):
    return create_local_df(
        spark, make_feed_line_rows(feed, *documents, **kwargs), FEED_LINES
    )


def write_parquet(path, table, rows):
    schema = DECLARED_SCHEMAS[table]
    records = [dict(zip(schema.names, values, strict=True)) for values in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(folder, **tables):
    """Write all declared tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in DECLARED_SCHEMAS:
        write_parquet(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in DECLARED_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def sql_rows(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def row_multiset(rows):
    """Count occurrences of each row in an iterable or DataFrame, converting arrays to tuples."""
    return Counter(
        map(_to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""

    def sort_rows(rows):
        def sort_key(values):
            non_floats = [
                repr(value) for value in values if not isinstance(value, float)
            ]
            return non_floats, [value for value in values if isinstance(value, float)]

        return sorted(row_multiset(rows).elements(), key=sort_key)

    def approx_row(values):
        return tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in values
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), (
        set(actual) ^ set(expected),
        len(actual),
        len(expected),
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == approx_row(expected_row), (actual_row, expected_row)


def read_json_documents(folder):
    """Read JSON documents from all part files under ``folder``, excluding ``_revisions``."""
    paths = sorted(Path(folder).rglob("part-*"))
    texts = (path.read_text() for path in paths if "_revisions" not in path.parts)
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def get_file_mtimes(folder):
    """Map each file under ``folder`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def measure_rows_read(spark, action):
    """Run ``action()`` and return its result and the number of rows its jobs read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return result, sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def metric_totals(df):
    """Execute ``df`` and return ``scanned`` and ``shuffled`` row counts and ``shuffled_bytes``."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    metrics_by_node = {
        "Scan": {"scanned": "numOutputRows"},
        "Exchange": {
            "shuffled": "shuffleRecordsWritten",
            "shuffled_bytes": "shuffleBytesWritten",
        },
    }
    totals = Counter()
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        stack += map(node.children().apply, range(node.children().size()))
        for key, metric in metrics_by_node.get(node.nodeName().split()[0], {}).items():
            totals[key] += node.metrics().apply(metric).value()
    return totals
