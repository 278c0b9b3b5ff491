"""Read and write whole files, such as reports, text files and archives, as DataFrames with one row per file."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_extract,
    substring_index,
    when,
    xxhash64,
)

from tidemill.operators.partitioning import FULL_TASK_BYTES, cores, task_count
from tidemill.workspace import resolve_hadoop_path, create_small_dataframe

BYTES_PER_BATCH = 32 << 20


def file_name_for_id(file_id: Column, suffix: Column | str) -> Column:
    """Build the file name ``id-<file_id><suffix>``, from which :func:`read_files_with_ids` parses the ID."""
    return concat(lit("id-"), file_id.cast("string"), lit(suffix))


def _resolve_folder_uri(spark: SparkSession, directory: str) -> str:
    """Resolve an existing directory through any mount table to a full URI, for tasks that access it without Hadoop."""
    file_system, path = resolve_hadoop_path(spark, directory)
    return file_system.resolvePath(path).toString()


def _get_filesystem_and_path(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def read_files(spark: SparkSession, input_dir: str, pattern: str = "*") -> DataFrame:
    """Read the non-empty files in ``input_dir`` that match the glob ``pattern`` as ``(name, content)`` rows."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(input_dir)
    )
    # Coalesce because Spark's per-file open cost of several megabytes leaves only a few small files per partition.
    return files_df.select(
        substring_index("path", "/", -1).alias("name"), "content"
    ).coalesce(task_count(files_df))


def read_files_with_ids(
    spark: SparkSession, input_dir: str, *suffixes: str
) -> DataFrame:
    """Return ``(id, name, content)`` for each file in ``input_dir`` whose lowercased name ends in one of ``suffixes``.

    Spark's built-in reader skips empty files and names that start with ``_`` or a dot, so this lists the directory
    once and opens the files directly in the tasks. ``id`` is parsed from names of the form ``id-<number>.<extension>``
    if the number is unique, and is otherwise a hash of the name.
    """
    uri = _resolve_folder_uri(spark, input_dir)
    file_system, root = _get_filesystem_and_path(uri)
    listing = file_system.get_file_info(fs.FileSelector(root))
    matching_files = [
        info
        for info in listing
        if info.is_file and info.base_name.lower().endswith(suffixes)
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs, _ = _get_filesystem_and_path(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch["name"].to_pylist(), start=1):
                with source_fs.open_input_file(f"{root}/{name}") as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes > BYTES_PER_BATCH or end == batch.num_rows:
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    parsed_id = regexp_extract("name", r"\Aid-(-?\d+)\.\w+\z", 1).try_cast("bigint")
    candidate_id = coalesce(parsed_id, xxhash64("name"))
    file_id = when(
        count("*").over(Window.partitionBy(candidate_id)) == 1, candidate_id
    ).otherwise(xxhash64("name"))
    names_df = create_small_dataframe(
        spark, ((info.base_name,) for info in matching_files), "name string"
    )
    num_partitions = max(
        cores(spark), sum(info.size for info in matching_files) // FULL_TASK_BYTES
    )
    partitioned_df = names_df.select(file_id.alias("id"), "name").repartition(
        num_partitions, "name"
    )
    return partitioned_df.mapInArrow(
        read_partition, "id bigint, name string, content binary"
    )


def write_files(files_df: DataFrame, output_dir: str) -> int:
    """Write each ``(name, content)`` row as a file in ``output_dir`` from the executors and return the file count.

    Each file is written under a temporary name and renamed when complete, overwriting any existing file, so task
    retries and job reruns are idempotent.
    """
    file_system, output_path = resolve_hadoop_path(files_df.sparkSession, output_dir)
    file_system.mkdirs(output_path)
    uri = _resolve_folder_uri(files_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, root = _get_filesystem_and_path(uri)
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"], strict=True
            ):
                if "/" in name:
                    raise ValueError(f"not a plain file name: {name!r}")
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with target_fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_py() or b"")
                target_fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    return (
        files_df.select("name", col("content").cast("binary"))
        .mapInArrow(write_partition, "name string")
        .count()
    )
