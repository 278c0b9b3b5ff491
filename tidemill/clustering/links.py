"""Closest pairs of points between groups, using branch and bound on progressively finer grids.

A *patch* is the set of points with the same ``owner`` in one cell. The distance between two patches has a lower bound
from their bounding boxes and an upper bound from their extreme points. Patch pairs that cannot contain the closest
pair are pruned, large ones are subdivided, and individual points are compared only within small pairs. This avoids
a cross join between two dense groups.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tidemill.clustering.grid import (
    bounding_box,
    cell_index,
    length,
    replicate_to_neighbours,
    with_cell,
)
from tidemill.operators.joins import lookup_join
from tidemill.operators.partitioning import repartition_if_small
from tidemill.workspace import release_tables, materialize

# Maximum number of pairwise point comparisons for one patch pair.
MAX_COMPARISONS = 512 * 512
# A power of two, so that finer cells nest exactly.
SPLIT_FACTOR = 16

LINK_ORDER = ("distance", "low_id", "high_id")
_PATCH_KEYS = ("owner", "cx", "cy")


def _summarise_patches(points: DataFrame, side: float) -> DataFrame:
    """Compute each patch's point count, bounding box, and extreme points in the four diagonal directions."""
    x, y = col("x"), col("y")
    corners = [
        min_by(axis, projection).alias(f"{axis}_{i}")
        for i, projection in enumerate((x + y, x - y, y - x, -x - y))
        for axis in "xy"
    ]
    patches = (
        with_cell(points, side)
        .groupBy(*_PATCH_KEYS)
        .agg(count("*").alias("n"), *bounding_box(), *corners)
    )
    # A patch of identical points cannot be split, but is deduplicated before comparison, so count it as one point.
    return patches.withColumn("n", expr("if(x0 = x1 AND y0 = y1, 1, n)"))


def _box_distance() -> Column:
    """Return the minimum distance between the bounding boxes of patches ``p`` and ``q``."""
    dx, dy = (
        expr(f"greatest(p.{axis}0 - q.{axis}1, q.{axis}0 - p.{axis}1, 0)")
        for axis in "xy"
    )
    return length(dx, dy)


def _corner_distance() -> Column:
    """Return the minimum distance between the extreme points of patches ``p`` and ``q``."""
    sq_distances = (
        " + ".join(
            f"(p.{axis}_{i} - q.{axis}_{j}) * (p.{axis}_{i} - q.{axis}_{j})"
            for axis in "xy"
        )
        for i in range(4)
        for j in range(4)
    )
    return expr(f"sqrt(least({', '.join(sq_distances)}))")


def _prune_patch_pairs(pairs: DataFrame, max_distance: Column) -> DataFrame:
    """Keep the patch pairs that may contain their owners' closest points, and add the upper bound ``best``."""
    bounds = materialize(
        pairs.where(_box_distance() <= max_distance).select(
            least("p.owner", "q.owner").alias("a"),
            greatest("p.owner", "q.owner").alias("b"),
            *(
                col(f"{patch}.{name}").alias(f"{patch}_{name}")
                for patch in "pq"
                for name in _PATCH_KEYS
            ),
            (col("p.n").cast("double") * col("q.n")).alias("comparisons"),
            _box_distance().alias("gap"),
            _corner_distance().alias("known"),
        )
    )
    keyed_bounds = bounds.withColumn("owners", concat_ws(":", "a", "b"))
    upper_bounds = materialize(
        keyed_bounds.groupBy("owners").agg(F.min("known").alias("best"))
    )
    joined = lookup_join(
        keyed_bounds, upper_bounds, "owners", row_id=struct(*bounds.columns)
    )
    candidates = materialize(joined.where(col("gap") <= col("best")).drop("owners"))
    release_tables(bounds, upper_bounds)
    return candidates


def _points_in_patches(pairs: DataFrame, points: DataFrame, side: float) -> DataFrame:
    """Return the points that belong to any patch in ``pairs``."""
    keys = array(
        *(xxhash64(*(f"{patch}_{name}" for name in _PATCH_KEYS)) for patch in "pq")
    )
    distinct_keys = pairs.select(explode(keys).alias("patch")).distinct()
    keyed_points = with_cell(points, side).withColumn("patch", xxhash64(*_PATCH_KEYS))
    return lookup_join(
        keyed_points, distinct_keys, "patch", "left_semi", row_id="id"
    ).select("owner", "id", "x", "y")


def _expand_patch_pairs(
    pairs: DataFrame, parts: DataFrame, cx: Column, cy: Column
) -> DataFrame:
    """Join both patches of each pair to their ``parts`` (sub-patches or points), added as structs ``p`` and ``q``."""
    parts = materialize(parts)
    pairs = repartition_if_small(pairs, *pairs.columns)
    for patch in "pq":
        join_keys = [f"{patch}_{name}" for name in _PATCH_KEYS]
        pairs = pairs.join(
            parts.select("owner", cx, cy, struct("*")).toDF(*join_keys, patch),
            join_keys,
        )
    return pairs


def _search_links(
    points: DataFrame, radius: float, side: float, *, closest: bool
) -> DataFrame:
    """Find links between owners within ``radius``. Unless ``closest`` is set, any point pair in range is enough."""
    patches = materialize(_summarise_patches(points, side))
    replicated = replicate_to_neighbours(
        patches.select("cx", "cy", struct("*").alias("p")), math.ceil(radius / side)
    )
    pairs = replicated.join(
        patches.select("cx", "cy", struct("*").alias("q")), ["cx", "cy"]
    )
    pairs = _prune_patch_pairs(
        pairs.where(col("p.owner") != col("q.owner")), lit(radius)
    )
    max_distance = least("best", lit(radius))
    links = []
    while True:
        if not closest:
            links.append(pairs.where(col("best") <= radius).select("a", "b"))
            pairs = pairs.where(col("best") > radius)
        if pairs.where(col("comparisons") > MAX_COMPARISONS).isEmpty():
            break
        subpatches = _summarise_patches(
            _points_in_patches(pairs, points, side), side / SPLIT_FACTOR
        )
        side = side / SPLIT_FACTOR
        pairs = _prune_patch_pairs(
            _expand_patch_pairs(
                pairs,
                subpatches,
                *(cell_index(col(axis), SPLIT_FACTOR) for axis in ("cx", "cy")),
            ),
            max_distance,
        )

    distinct_points = (
        _points_in_patches(pairs, points, side)
        .groupBy("owner", "x", "y")
        .agg(F.min("id").alias("id"))
    )
    distance = length(col("p.x") - col("q.x"), col("p.y") - col("q.y"))
    sort_fields = zip(
        (distance, least("p.id", "q.id"), greatest("p.id", "q.id")),
        LINK_ORDER,
        strict=True,
    )
    closest_links = (
        _expand_patch_pairs(
            pairs,
            distinct_points,
            cell_index(col("x"), side),
            cell_index(col("y"), side),
        )
        .where(distance <= max_distance)
        .groupBy("a", "b")
        .agg(
            F.min(struct(*(value.alias(name) for value, name in sort_fields))).alias(
                "link"
            )
        )
    )
    if closest:
        return closest_links.select("a", "b", "link.*")
    return reduce(DataFrame.unionByName, links, closest_links.drop("link"))


def find_closest_links(points: DataFrame, radius: float) -> DataFrame:
    """Return the closest point pair, as the ``LINK_ORDER`` columns, for each owner pair ``a < b`` within ``radius``.

    ``points`` must have an ``owner`` column. The cost is linear if few owners share any square of side ``radius``.
    """
    # Use cells slightly wider than the radius so that rounding cannot put a matching pair two cells apart.
    return _search_links(points, radius, radius * 1.001, closest=True)


def find_adjacent_owners(points: DataFrame, radius: float, side: float) -> DataFrame:
    """Return owner pairs ``a < b`` within ``radius``, possibly with duplicates. ``side`` is the initial cell size."""
    return _search_links(points, radius, side, closest=False)
