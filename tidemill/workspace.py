"""Manage intermediate results in the shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_app_dirs: dict[tuple, str] = {}
_app_dirs_lock = threading.Lock()
_intermediate_paths: ContextVar[list[str]] = ContextVar("short_lived")
_materialized_paths: WeakKeyDictionary[DataFrame | RDD, str] = WeakKeyDictionary()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and the fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return (checkpoint_dir or Path(tempfile.gettempdir()).as_uri()).rstrip("/")


def get_or_create_app_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, which is created on first use and deleted on exit."""
    sc = spark.sparkContext
    cache_key = sc.applicationId, spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _app_dirs_lock:
        if cache_key not in _app_dirs:
            file_system, app_dir = resolve_hadoop_path(
                spark, f"{get_checkpoint_dir(spark)}/tidemill-{uuid.uuid4().hex}"
            )
            file_system.mkdirs(app_dir)
            file_system.deleteOnExit(app_dir)
            _app_dirs[cache_key] = app_dir.toString()
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(app_dir.toString())
        return _app_dirs[cache_key]


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under :func:`get_or_create_app_dir`."""
    return f"{get_or_create_app_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *folders_by: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new Parquet table under :func:`get_or_create_app_dir` and return that table.

    This truncates lineage, keeps generated ids stable, and gives the optimiser size statistics for join planning.
    The output is partitioned by ``folders_by``, so filters on those columns benefit from partition pruning.
    """
    path = new_temp_path(df.sparkSession, "step")
    _intermediate_paths.get([]).append(path)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy=list(folders_by) or None
    )
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def _delete_path(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def release_tables(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`, which must no longer be in use. Other DataFrames are ignored."""
    for table in tables:
        if table in _materialized_paths:
            _delete_path(table.sparkSession, _materialized_paths.pop(table))


def replace_materialized_table(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Materialise ``new_df``, then delete the previous iteration's ``old_df`` with :func:`release_tables`."""
    materialized_df = materialize(new_df)
    release_tables(old_df)
    return materialized_df


def release_rdd(spark: SparkSession, rdd: RDD) -> None:
    """Delete the files of an RDD returned by :func:`replace_materialized_rdd`. Other RDDs are ignored."""
    if rdd in _materialized_paths:
        _delete_path(spark, _materialized_paths.pop(rdd))


def replace_materialized_rdd(
    spark: SparkSession, old_rdd: RDD, new_rdd: RDD[T]
) -> RDD[T]:
    """Like :func:`replace_materialized_table`, for an RDD of a few large objects such as a model passed between jobs."""
    path = new_temp_path(spark, "objects")
    new_rdd.saveAsPickleFile(path, batchSize=1)
    materialized_rdd = spark.sparkContext.pickleFile(path, minPartitions=1)
    _materialized_paths[materialized_rdd] = path
    release_rdd(spark, old_rdd)
    return materialized_rdd


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialised within the block on exit, so they do not accumulate in a long-running session."""
    paths: list[str] = []
    token = _intermediate_paths.set(paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in paths:
            _delete_path(spark, path)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build`` and delete its intermediate tables."""
    outer_paths = _intermediate_paths.get([])
    with short_lived_tables(spark):
        result = materialize(build())
        _intermediate_paths.get().remove(_materialized_paths[result])
        outer_paths.append(_materialized_paths[result])
    return result


@contextmanager
def cached(*tables: DataFrame) -> Iterator[None]:
    """Persist tables for the duration of the block. Lineage is preserved, so they can be recomputed after executor loss."""
    for table in tables:
        table.persist()
    try:
        yield
    finally:
        for table in tables:
            table.unpersist()


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string such as ``"id bigint, name string"`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to a single Arrow record batch."""
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results without starting a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_batches([to_record_batch(rows, arrow_schema(schema))]), schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], at_once: int | None = None
) -> list[T]:
    """Run independent Spark actions concurrently to use idle cores, at most ``at_once`` at a time (default: all)."""
    with ThreadPoolExecutor(at_once or max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def run_concurrently_by_name(
    spark: SparkSession, names: Collection[str], action: Callable[[str], T]
) -> dict[str, T]:
    """Run ``action(name)`` for each name with :func:`run_concurrently` and return the results keyed by name."""
    return dict(
        zip(
            names,
            run_concurrently(spark, *(partial(action, name) for name in names)),
            strict=True,
        )
    )
