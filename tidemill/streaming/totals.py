"""Stored aggregates that are updated incrementally per batch and support retractions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    lit,
    log10,
    sort_array,
    struct,
    when,
)

from tidemill.sources.log_store import LogStore

DIGITS_PER_UNIT = 8
MIN_UNIT_EXPONENT = -304


def _to_scaled_decimal(measure: str, value: Column) -> Column:
    """Encode ``value * sign`` as a decimal ``amount`` times a ``unit`` (a power of 10**8, or ``value`` if not finite).

    Amounts with the same unit sum exactly, so retracting a value of any magnitude leaves no rounding error.
    """
    is_finite = F.abs(value) < math.inf
    exponent = greatest(
        floor(log10(F.abs(value)) / DIGITS_PER_UNIT) * DIGITS_PER_UNIT,
        lit(MIN_UNIT_EXPONENT),
    )
    unit = when(is_finite, F.pow(lit(10.0), exponent)).otherwise(value)
    amount = when(is_finite, value / unit).when(~is_finite, 1.0) * col("sign")
    return struct(
        lit(measure).alias("measure"),
        unit.alias("unit"),
        amount.cast("decimal(38, 17)").alias("amount"),
    )


def _sum_scaled_decimals(measure: str) -> Column:
    def add_part(acc: Column, part: Column) -> Column:
        return acc + when(
            part["measure"] == measure, part["amount"] * part["unit"]
        ).otherwise(0.0)

    return aggregate("_parts", lit(0.0), add_part)


@dataclass(frozen=True)
class RunningTotals:
    """A stored aggregate table with the row ``count`` and the ``sums`` for each ``group``.

    Each batch applies a signed changelog and rewrites only the affected groups, without rereading earlier input.
    Exact partial sums are stored alongside the rounded totals, so results do not depend on batch boundaries.
    ``labels`` are columns that are functionally dependent on the group key.
    """

    store: LogStore
    name: str
    group: str
    sums: Sequence[str]
    count: str
    labels: Sequence[str] = ()

    def update(self, changelog_df: DataFrame, batch_id: int) -> None:
        """Add rows with ``sign`` 1 and retract rows with ``sign`` -1. Idempotent for a repeated ``batch_id``."""
        keys = [self.group, *self.labels]
        measures = {self.count: lit(1.0)} | {name: col(name) for name in self.sums}
        scaled_measures = array(
            *(_to_scaled_decimal(name, value) for name, value in measures.items())
        )
        parts_df = changelog_df.select(
            *keys, inline(scaled_measures), lit(True).alias("touched")
        )
        if self.store.exists(self.name, before=batch_id):
            previous_df = self.store.read(self.name, before=batch_id)
            parts_df = parts_df.unionByName(
                previous_df.select(*keys, inline("_parts"), lit(False).alias("touched"))
            )
        is_updated = bool_or("touched").alias("touched")
        part = struct("measure", "unit", "amount")
        grouped_df = (
            parts_df.groupBy(*keys, "measure", "unit")
            .agg(F.sum("amount").alias("amount"), is_updated)
            .groupBy(*keys)
            .agg(
                sort_array(collect_list(when(col("amount") != 0, part))).alias(
                    "_parts"
                ),
                is_updated,
            )
        )
        totals = _sum_scaled_decimals(self.count).cast("bigint").alias(self.count), *(
            _sum_scaled_decimals(name).alias(name) for name in self.sums
        )
        self.store.upsert(
            self.name,
            grouped_df.where("touched").select(*keys, *totals, "_parts"),
            self.group,
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current totals for all non-empty groups."""
        return self.store.read(self.name).where(col(self.count) > 0).drop("_parts")
