"""Read and write ZIP archives as rows. Archives are extracted in the reading task; corrupt ones never fail a job."""

from __future__ import annotations

import io
import warnings
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct, when
from pyspark.sql.types import StructType

from tidemill.workspace import arrow_schema, to_record_batch

ENTRY_SCHEMA = "entry_no int, entry_name string, content binary, problem string"
BYTES_PER_BATCH = 32 << 20
# Stay below Spark's 2 GiB limit for a single binary value.
MAX_ENTRY_BYTES = (1 << 31) - (1 << 26)


def _iter_zip_entries(data: bytes | None) -> Iterator[tuple]:
    # Catch broadly: the ZIP reader and each decompressor raise many unrelated exception types on corrupt input.
    try:
        archive = zipfile.ZipFile(io.BytesIO(data or b""))
    except Exception as error:
        yield 0, None, None, repr(error) if data else "no content"
        return
    yield 0, None, None, None
    files = (info for info in archive.infolist() if not info.filename.endswith("/"))
    for entry_no, info in enumerate(files, start=1):
        try:
            if info.file_size > MAX_ENTRY_BYTES:
                raise ValueError(f"{info.file_size} bytes are too many for one value")
            content, error_message = archive.read(info), None
        except MemoryError:
            raise
        except Exception as error:
            content, error_message = None, repr(error)
        yield entry_no, info.filename, content, error_message


def unpack(archives_df: DataFrame, zip_col: str) -> DataFrame:
    """Explode the ZIP bytes in ``zip_col`` into ``(entry_no, entry_name, content, problem)`` rows.

    Entry 0 represents the archive itself, and its files follow in directory order. ``problem`` holds the error for an
    unreadable archive or file. ``zip_col`` is dropped and the other columns are repeated on every row.
    """
    base_schema = archives_df.drop(zip_col).schema
    entry_schema = arrow_schema(ENTRY_SCHEMA)

    def explode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_batch(
            batch: pa.RecordBatch, row_indices: list[int], entries: list[tuple]
        ) -> pa.RecordBatch:
            columns = (
                batch.select(base_schema.names).take(row_indices).columns
                + to_record_batch(entries, entry_schema).columns
            )
            return pa.record_batch(columns, base_schema.names + entry_schema.names)

        for batch in batches:
            row_indices, entries, buffered_bytes = [], [], 0
            for row_index, data in enumerate(batch[zip_col]):
                for entry in _iter_zip_entries(data.as_py()):
                    row_indices.append(row_index)
                    entries.append(entry)
                    buffered_bytes += len(entry[2] or b"")
                    if buffered_bytes > BYTES_PER_BATCH:
                        yield build_batch(batch, row_indices, entries)
                        row_indices, entries, buffered_bytes = [], [], 0
            if entries:
                yield build_batch(batch, row_indices, entries)

    return archives_df.mapInArrow(
        explode_archives,
        StructType(base_schema.fields + StructType.fromDDL(ENTRY_SCHEMA).fields),
    )


def _build_zip(entries: list[dict]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for entry in entries:
            # ZipInfo defaults to a fixed timestamp, which keeps the output bytes deterministic.
            archive.writestr(zipfile.ZipInfo(entry["entry_name"]), entry["content"])
    return buffer.getvalue()


def collect_zip() -> Column:
    """Aggregate a group's entries with non-null ``content`` into a ZIP archive, ordered by ``entry_no``."""

    @arrow_udf("binary")
    def zip_entries(archives: pa.Array) -> pa.Array:
        return pa.array(
            [_build_zip(entries.as_py()) for entries in archives], pa.binary()
        )

    entry = when(
        col("content").isNotNull(), struct("entry_no", "entry_name", "content")
    )
    return zip_entries(sort_array(collect_list(entry)))
