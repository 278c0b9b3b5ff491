"""Incrementally updated tables, stored as a log of versioned writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemill.operators.cleaning import deduplicate_by_precedence
from tidemill.sources.store import FolderStore, write_parquet
from tidemill.workspace import new_temp_path

SEGMENT_NAME_PATTERN = re.compile(r"(\d+)-(\d+)-[0-9a-f]+(?:-by-(\w+))?")


class _Segment(NamedTuple):
    """A directory covering versions ``first`` to ``last``. If ``key`` is set, its rows replace earlier rows by key."""

    first: int
    last: int
    key: str | None
    path: str

    @property
    def writes(self) -> int:
        return self.last - self.first + 1


class LogStore:
    """Log-structured Parquet tables under ``root`` that support appends and upserts from one writer at a time.

    Each write creates a new segment that is committed by Spark's ``_SUCCESS`` marker, so a job can safely fail at any
    point. Writes with an explicit ``version``, such as a streaming batch ID, are idempotent.
    Once ``compact_after`` segments of the same tier accumulate, they are compacted into one. This keeps both the
    rewrites per row and the segments opened per read logarithmic in the number of writes.
    """

    def __init__(self, spark: SparkSession, root: str, *, compact_after: int = 16):
        if compact_after < 2:
            raise ValueError("it takes two folders to merge")
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_after = compact_after
        self._folders = FolderStore(spark, root)

    def append(self, name: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append rows to the table and return them as stored."""
        return self._write(name, df, version)

    def upsert(
        self, name: str, changes_df: DataFrame, key: str, version: int | None = None
    ) -> None:
        """Insert or replace rows by ``key``, which must be non-null and unique in ``changes_df``."""
        self._write(name, changes_df, version, key)

    def replace(
        self,
        name: str,
        df: DataFrame,
        version: int | None = None,
        key: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``. ``key`` is required if the table will receive upserts later."""
        return self._write(name, df, version, key, replaces=True)

    def exists(self, name: str, before: int | None = None) -> bool:
        """Return whether the table has a committed write, considering only versions below ``before`` if given."""
        return bool(_get_active_segments(self._complete(name), before))

    def read(self, name: str, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot prior to ``before``, which must be the latest or next version."""
        segments = _get_active_segments(self._complete(name), before)
        if not segments:
            raise FileNotFoundError(f"no table {name!r} in {self.root}")
        return self._combined(segments).drop("_write")

    def superseded(self, name: str) -> list[str]:
        """List the table's superseded segment directories, for a retention job to remove."""
        return self._folders.superseded(name)

    def _write(
        self,
        name: str,
        df: DataFrame,
        version: int | None,
        key: str | None = None,
        *,
        replaces: bool = False,
    ) -> DataFrame:
        committed_segments = self._complete(name)
        active_segments = _get_active_segments(committed_segments)
        latest_version = active_segments[-1].last if active_segments else -1
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{name!r} is at write {latest_version} and cannot take write {version}"
            )
        if version > latest_version:
            for segment in set(committed_segments) - set(active_segments):
                self._folders.set_aside(name, segment.path)
            if not replaces:
                self._compact(name, active_segments)
            segment_df = (
                df.withColumn("_write", lit(version).cast("bigint")) if key else df
            )
            active_segments = [
                self._store(name, segment_df, 0 if replaces else version, version, key)
            ]
        return self.spark.read.schema(df.schema).parquet(active_segments[-1].path)

    def _store(
        self, name: str, df: DataFrame, first: int, last: int, key: str | None
    ) -> _Segment:
        path = f"{self.root}/{name}/{first:010d}-{last:010d}-{uuid.uuid4().hex[:8]}" + (
            f"-by-{key}" if key else ""
        )
        write_parquet(df, path)
        return _Segment(first, last, key, path)

    def _compact(self, name: str, segments: Sequence[_Segment]) -> None:
        while (
            len(segments) >= self.compact_after
            and segments[-self.compact_after].writes <= segments[-1].writes
        ):
            older = segments[: -self.compact_after]
            to_merge = segments[-self.compact_after :]
            merged_df = self._combined(to_merge).hint("rebalance")
            segments = [
                *older,
                self._store(
                    name,
                    merged_df,
                    to_merge[0].first,
                    to_merge[-1].last,
                    to_merge[-1].key,
                ),
            ]

    def _combined(self, segments: Sequence[_Segment]) -> DataFrame:
        base_path, *delta_paths = (segment.path for segment in segments)
        key = segments[-1].key
        if not key or not delta_paths:
            return self.spark.read.parquet(base_path, *delta_paths)
        changes_df = deduplicate_by_precedence(
            self.spark.read.parquet(*delta_paths),
            key,
            col("_write"),
            count_as="_writes",
        )
        base_df = self.spark.read.parquet(base_path)
        return changes_df.select(base_df.columns).unionByName(
            base_df.join(changes_df.select(key), key, "left_anti")
        )

    def _complete(self, name: str) -> list[_Segment]:
        paths = (
            marker.removesuffix("/_SUCCESS")
            for marker in self._folders.find(f"{name}/*/_SUCCESS")
        )
        matches = (
            (SEGMENT_NAME_PATTERN.fullmatch(path.rpartition("/")[2]), path)
            for path in paths
        )
        return [
            _Segment(int(match[1]), int(match[2]), match[3], path)
            for match, path in matches
            if match
        ]


def _get_active_segments(
    committed_segments: Sequence[_Segment], before: int | None = None
) -> list[_Segment]:
    """Return the segments that end below version ``before`` and are not covered by another such one, oldest first."""
    active: list[_Segment] = []
    for segment in sorted(
        committed_segments,
        key=lambda segment: (segment.first, -segment.last, segment.path),
    ):
        if (before is None or segment.last < before) and (
            not active or active[-1].last < segment.first
        ):
            active.append(segment)
    return active


def create_temp_log_store(spark: SparkSession) -> LogStore:
    """Create an empty log store that lasts for the lifetime of the Spark application."""
    return LogStore(spark, new_temp_path(spark, "logs"))
