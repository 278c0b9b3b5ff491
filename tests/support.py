"""Shared test helpers for writing small input tables and comparing results."""

import hashlib
import math
import os
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.operators import partitioning
from tidemill.sources.tables import SCHEMAS, table_path

NAN = float("nan")
INF = float("inf")


def write_tables(folder, **tables):
    """Write Parquet input tables from tuples or dicts, filling missing columns with nulls."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
            for row in rows
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), table_path(folder, name))
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(table_path(folder, table_name)).to_pylist()


def run_sql(folder, sql):
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(sql).to_arrow_table()


def sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples, sorted by the non-float columns."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    sort_key_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_key_indices]
    )


def is_close(actual, expected, tolerance=1e-9):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            is_close(a, e, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(result, expected, tolerance=1e-9):
    actual = sorted_rows(result)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, folder, sql, tolerance=1e-9):
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), actual_field.name
    assert_rows(actual, sorted_rows(expected), tolerance)


def held_out(keys, seed, fraction=0.25):
    """Return the holdout set: the first ``fraction`` of the keys when sorted by seeded MD5 hash."""

    def hash_key(key):
        parts = key if isinstance(key, tuple) else (key,)
        return hashlib.md5(":".join(map(str, (seed, *parts))).encode()).hexdigest()

    sorted_keys = sorted(keys, key=hash_key)
    return set(sorted_keys[: math.ceil(len(sorted_keys) * fraction)])


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stop_after_write(store, table, when=True):
    """Inject a failure right after a batch is appended to ``table`` and expect the streaming query to fail."""
    if not when:
        yield
        return
    original_append = store.append

    def append_and_fail(name, *args):
        result = original_append(name, *args)
        if name == table:
            raise RuntimeError("stopped for the test")
        return result

    with patch.object(store, "append", append_and_fail), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        yield


@contextmanager
def settings(spark, **values):
    """Temporarily override ``spark.sql.*`` settings. Underscores in keyword names stand for dots."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_values = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def another_cluster(spark):
    """Simulate more shuffle partitions, different split and batch sizes, fewer cores and no small-input repartitioning."""
    overrides = {
        "shuffle_partitions": 23,
        "files_maxPartitionBytes": "8k",
        "execution_arrow_maxRecordsPerBatch": 50,
    }
    with settings(spark, **overrides), patch.multiple(
        partitioning, FULL_TASK_BYTES=1, cores=lambda _: 3
    ):
        yield


@contextmanager
def traffic(spark):
    """Yield a counter of bytes ``collected``, ``shuffled`` and ``written`` by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                collected=stage.resultSize(),
                shuffled=stage.shuffleWriteBytes(),
                written=stage.outputBytes(),
            )
