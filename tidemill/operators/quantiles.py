"""Exact order statistics for datasets of any size, in bounded memory.

Spark's built-in exact ``percentile`` collects every distinct value in one task. Here each pass builds a histogram
over the range known to contain a target rank, then narrows that range to one bucket. Only bucket aggregates are
shuffled, and a trillion uniformly distributed values take four passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, try_divide, when

from tidemill.functions.numeric import is_finite
from tidemill.workspace import create_small_dataframe

BUCKETS = 2048


class Extent(NamedTuple):
    """The count, minimum and maximum of a series."""

    n: int
    low: Any
    high: Any


class _Range(NamedTuple):
    series: Any
    low: Any
    high: Any
    below: int


def finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the finite values in ``columns`` to ``(series, value)`` rows, where ``series`` is the column name."""
    doubles_df = df.select(*(col(name).cast("double") for name in columns))
    return doubles_df.unpivot([], list(columns), "series", "value").where(
        is_finite("value")
    )


def compute_extents(values: DataFrame) -> dict[Any, Extent]:
    """Collect the count, min and max of each series in ``(series, value)`` rows. Assumes a small number of series."""
    rows = (
        values.groupBy("series")
        .agg(count("value"), F.min("value"), F.max("value"))
        .collect()
    )
    return {series: Extent(*extent) for series, *extent in rows}


def values_at_ranks(
    values: DataFrame, extents: Mapping[Any, Extent], ranks: Mapping[Any, Iterable[int]]
) -> dict[tuple[Any, int], Any]:
    """Return the value at each requested zero-based rank of each series, keyed by ``(series, rank)``."""
    rank_values = {}
    pending = {
        _Range(name, extents[name].low, extents[name].high, 0): set(targets)
        for name, targets in ranks.items()
    }
    while pending:
        next_pending = defaultdict(set)
        for (interval, targets), (counts, lows, highs) in zip(
            pending.items(), _histograms(values, pending), strict=True
        ):
            end_ranks = interval.below + np.cumsum(counts)
            for rank in targets:
                bucket = np.searchsorted(end_ranks, rank, side="right")
                start_rank = int(end_ranks[bucket] - counts[bucket])
                low = lows[bucket].item()
                high = highs[bucket].item()
                if low == high or rank in (start_rank, end_ranks[bucket] - 1):
                    rank_values[interval.series, rank] = (
                        low if rank == start_rank else high
                    )
                else:
                    next_pending[_Range(interval.series, low, high, start_rank)].add(
                        rank
                    )
        pending = next_pending
    return rank_values


def _histograms(
    values: DataFrame, intervals: Iterable[_Range]
) -> list[list[np.ndarray]]:
    """Return the count, min and max of each interval's non-empty buckets, in ascending value order."""
    series_type, value_type = (
        values.schema[name].dataType.simpleString() for name in ("series", "value")
    )
    rows = [
        (i, interval.series, interval.low, interval.high)
        for i, interval in enumerate(intervals)
    ]
    ranges = create_small_dataframe(
        values.sparkSession,
        rows,
        f"at int, series {series_type}, lo {value_type}, hi {value_type}",
    )
    # Avoid overflow and underflow in the differences: widen integers to decimal and halve only very large doubles.
    if value_type == "double":
        scale = when(is_finite(col("hi") - col("lo")), 1.0).otherwise(0.5)
        value, low, high = (col(name) * scale for name in ("value", "lo", "hi"))
    else:
        value, low, high = (
            col(name).cast("decimal(20, 0)") for name in ("value", "lo", "hi")
        )
    bucket = floor(
        try_divide((value - low).cast("double"), (high - low).cast("double")) * BUCKETS
    )
    buckets = (
        values.join(broadcast(ranges), "series")
        .where(col("value").between(col("lo"), col("hi")))
        .groupBy("at", bucket.alias("bucket"))
        .agg(
            count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .toArrow()
        .sort_by([("at", "ascending"), ("low", "ascending")])
    )
    split_indices = np.searchsorted(buckets["at"].to_numpy(), np.arange(1, len(rows)))
    columns = (
        np.split(buckets[name].to_numpy(), split_indices)
        for name in ("n", "low", "high")
    )
    return [list(histogram) for histogram in zip(*columns, strict=True)]


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    extents: Mapping[str, Extent] | None = None,
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of each column's finite values, using linear interpolation.

    Quantiles are ``None`` for a column with no finite values. Supplying precomputed ``extents`` saves one pass.
    """
    values = finite_values(df, columns)
    extents = compute_extents(values) if extents is None else extents
    # Fractions avoid floating-point error, so a position such as 0.7 * 90 stays integral and selects an exact value.
    exact_probs = [Fraction(str(p)) for p in probabilities]
    positions = {
        name: [p * (extent.n - 1) for p in exact_probs]
        for name, extent in extents.items()
    }
    ranks = {
        name: {*map(math.floor, targets), *map(math.ceil, targets)}
        for name, targets in positions.items()
    }
    rank_values = values_at_ranks(values, extents, ranks)

    def interpolate(name: str, position: Fraction) -> float:
        lower = rank_values[name, math.floor(position)]
        upper = rank_values[name, math.ceil(position)]
        weight = position % 1
        return lower if lower == upper else lower * (1 - weight) + upper * weight

    return {
        name: (
            [interpolate(name, pos) for pos in positions[name]]
            if name in extents
            else [None] * len(probabilities)
        )
        for name in columns
    }
