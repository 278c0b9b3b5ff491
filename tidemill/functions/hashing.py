"""Seeded randomness that depends on a row's key only, so retries and storage order never change it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, md5, xxhash64


def seeded_digest(seed: int, *keys: str) -> Column:
    """The MD5 hex of ``seed:key:...``, which any other system can recompute."""
    return md5(
        concat_ws(":", lit(str(seed)), *(col(key).cast("string") for key in keys))
    )


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """A uniform 64-bit number; much cheaper than :func:`seeded_digest`."""
    return xxhash64(lit(seed), *keys)
