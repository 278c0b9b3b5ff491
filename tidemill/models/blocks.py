"""Process a DataFrame as blocks of NumPy arrays, for models that are fitted from sums over all rows.

Each pass sends the current parameters to the tasks, reduces the blocks within each task, and combines the results by
tree aggregation. Blocks keep their lineage, so they are recomputed if an executor is lost.

Blocks are stored in an RDD because DataFrames support neither caching NumPy arrays nor tree aggregation.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

T = TypeVar("T")
Block = dict[str, np.ndarray]

MERGE_FAN_IN = 32


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def _to_arrays(column: pa.Array) -> np.ndarray | tuple[np.ndarray, ...]:
    if pa.types.is_map(column.type):
        row_indices = np.repeat(
            np.arange(len(column), dtype=np.int32), np.diff(column.offsets)
        )
        return row_indices, column.keys.to_numpy(), column.items.to_numpy()
    return (
        to_matrix(column)
        if pa.types.is_list(column.type)
        else column.to_numpy(zero_copy_only=False)
    )


def _to_block(batch: pa.RecordBatch) -> Block:
    return dict(zip(batch.schema.names, map(_to_arrays, batch.columns), strict=True))


def map_blocks(df: DataFrame, func: Callable[[Iterator[Block]], Iterator[T]]) -> RDD[T]:
    """Apply ``func`` to each partition, passing its rows in order as blocks of named arrays.

    Array columns become dense matrices. Map columns become sparse matrices in COO format: (row indices, keys, values).
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(_to_block(batch) for batch in batches if batch.num_rows):
            yield pa.record_batch({"result": [pickle.dumps(result)]})

    return df.mapInArrow(process_partition, "result binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    if values.dtype.kind != "i" or not values.size or values.min() < 0:
        return values
    return values.astype(np.min_scalar_type(values.max()))


@contextmanager
def cached_blocks(df: DataFrame, narrow: Collection[str] = ()) -> Iterator[RDD[Block]]:
    """Yield ``df`` as an RDD of blocks, cached in memory (spilling to disk) for repeated passes.

    Non-negative integer columns listed in ``narrow`` are downcast to the smallest dtype that fits their values.
    """

    def downcast_blocks(partition: Iterator[Block]) -> Iterator[Block]:
        return (
            block | {name: _downcast(block[name]) for name in narrow}
            for block in partition
        )

    blocks = map_blocks(df, downcast_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def tree_reduce(results: RDD[T], merge: Callable[[T, T], T]) -> T | None:
    """Merge all results with a fan-in of at most about ``MERGE_FAN_IN`` per task. Return ``None`` if there are none."""

    def merge_optional(left: T | None, right: T | None) -> T | None:
        return right if left is None else left if right is None else merge(left, right)

    num_partitions = results.getNumPartitions()
    if num_partitions <= MERGE_FAN_IN:
        return results.fold(None, merge_optional)
    return results.treeAggregate(
        None,
        merge_optional,
        merge_optional,
        math.ceil(math.log(num_partitions, MERGE_FAN_IN)),
    )


def sum_elementwise(results: RDD[tuple]) -> tuple | None:
    """Sum tuples of numbers or arrays element-wise."""
    return tree_reduce(
        results,
        lambda left, right: tuple(a + b for a, b in zip(left, right, strict=True)),
    )


@contextmanager
def gathered(results: RDD[T]) -> Iterator[RDD[T]]:
    """Compute and cache a few model-sized results in parallel, then yield them coalesced into a single partition."""
    results.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Count on the JVM to fill the cache without sending every result through a Python worker again.
        results._jrdd.count()
        yield results.coalesce(1)
    finally:
        results.unpersist()
