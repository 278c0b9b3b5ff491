"""Identify settlements by clustering tract coordinates with four algorithms."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, var_pop, when

from tidemill.clustering.complete_linkage import (
    approximate_complete_linkage,
    complete_linkage,
)
from tidemill.clustering.density import density_clusters
from tidemill.clustering.kmeans import (
    Run,
    fit_kmeans,
    lloyd,
    nearest_centroid,
    cache_point_blocks,
    select_initial_centroids,
)
from tidemill.clustering.single_linkage import single_linkage_clusters
from tidemill.functions.arrays import constant_array
from tidemill.functions.numeric import all_finite, sum_or_zero
from tidemill.reporting import report
from tidemill.sources.store import TableStore, Target, open_store
from tidemill.sources.tables import read_table
from tidemill.workspace import run_concurrently, materialize, create_small_dataframe

Centroids = Sequence[Sequence[float]]

COORDINATE_COLUMNS = ("x", "y")
CLUSTERS = 5
ELBOW_RANGE = range(1, 11)
SEED = 42

# A DBSCAN core point has at least MIN_POINTS points, including itself, within RADIUS.
MIN_POINTS, RADIUS = 4, 0.5
# Default centroids for cluster assignment: one per map quadrant.
QUADRANT_CENTROIDS = ((-3000, 3000), (3000, 3000), (-3000, -3000), (3000, -3000))


def tracts_to_points(tracts_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the tracts with finite coordinates as ``(id, x, y)`` points, plus any extra columns."""
    return tracts_df.where(all_finite(COORDINATE_COLUMNS)).select(
        col("tract_id").alias("id"), *COORDINATE_COLUMNS, *extra_columns
    )


def _read_points(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return tracts_to_points(read_table(spark, folder, "house_tracts"), *extra_columns)


def _restore_tract_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "tract_id")


def _label_points(points_df: DataFrame, run: Run | None) -> DataFrame:
    if run is None:
        return points_df.limit(0).select("id", lit(0).alias("cluster"))
    return points_df.select(
        "id", nearest_centroid(COORDINATE_COLUMNS, run.centroids)[0].alias("cluster")
    )


def run_kmeans_restarts(
    points_df: DataFrame,
    store: TableStore,
    clusters: int = 4,
    num_starts: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Return the clusters of each random k-means restart and write the best run's labels to ``point_clusters``."""
    with cache_point_blocks(points_df, COORDINATE_COLUMNS, seed) as blocks:
        initialisations = select_initial_centroids(blocks, clusters, num_starts)
        runs = (
            lloyd(blocks, [centroids for _, centroids in initialisations])
            if initialisations
            else []
        )
    best_run = min(runs, key=lambda run: run.cost, default=None)
    store.replace(
        "point_clusters", _restore_tract_id(_label_points(points_df, best_run))
    )
    rows = [
        (
            run_id,
            cluster_id,
            int(tract_ids[cluster_id]),
            *run.centroids[cluster_id],
            int(run.sizes[cluster_id]),
            run.cost,
            run is best_run,
        )
        for run_id, ((tract_ids, _), run) in enumerate(
            zip(initialisations, runs, strict=True)
        )
        for cluster_id in range(clusters)
    ]
    return create_small_dataframe(
        points_df.sparkSession,
        rows,
        "run int, cluster int, start_tract_id bigint, x double, y double, points bigint, cost double, is_best boolean",
    )


def _fit_kmeans_runs(
    points_df: DataFrame, cluster_counts: Sequence[int]
) -> dict[int, Run]:
    with cache_point_blocks(points_df, COORDINATE_COLUMNS, SEED) as blocks:
        return fit_kmeans(blocks, cluster_counts)


def _elbow_table(spark: SparkSession, runs: dict[int, Run]) -> DataFrame:
    rows = [
        (k, int(run.sizes.sum()), run.inertia, run.centroids.tolist())
        for k, run in runs.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "k int, points bigint, inertia double, centroids array<array<double>>",
    )


def compare_clusterings(points_df: DataFrame, store: TableStore) -> DataFrame:
    """Run four clustering algorithms on the same points and summarise each result.

    Writes each point's label per method (null for noise) to ``cluster_labels``, and also writes ``elbow_curve``.
    """
    spark = points_df.sparkSession

    def run_kmeans() -> DataFrame:
        runs = _fit_kmeans_runs(points_df, ELBOW_RANGE)
        store.replace("elbow_curve", _elbow_table(spark, runs))
        return _label_points(
            points_df, runs.get(min(CLUSTERS, len(runs)))
        ).withColumnRenamed("cluster", "cluster_id")

    def run_dbscan() -> DataFrame:
        labels_df = density_clusters(points_df, RADIUS, MIN_POINTS)
        return labels_df.withColumn(
            "cluster_id", when(col("role") != "noise", col("cluster_id"))
        )

    methods = {
        "complete_linkage_approx": lambda: approximate_complete_linkage(
            points_df, CLUSTERS
        ),
        "single_linkage": lambda: single_linkage_clusters(points_df, CLUSTERS),
        "dbscan": run_dbscan,
        "kmeans_fit": run_kmeans,
    }
    results = zip(methods, run_concurrently(spark, *methods.values()), strict=True)
    label_dfs = (
        labels_df.select(lit(name).alias("method"), "id", "cluster_id")
        for name, labels_df in results
    )
    all_labels_df = store.replace(
        "cluster_labels", _restore_tract_id(reduce(DataFrame.unionByName, label_dfs))
    )

    cluster_stats_df = (
        all_labels_df.join(_restore_tract_id(points_df), "tract_id")
        .groupBy("method", "cluster_id")
        .agg(
            count("*").alias("n"),
            (count("*") * (var_pop("x") + var_pop("y"))).alias("inertia"),
        )
    )
    placeholders_df = create_small_dataframe(
        spark, [(name, 0) for name in methods], "method string, n bigint"
    )
    cluster_size = when(col("cluster_id").isNotNull(), col("n")).otherwise(0)
    return (
        cluster_stats_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("method")
        .agg(
            F.sum("n").alias("points"),
            count("cluster_id").alias("clusters"),
            F.sum(col("n") - cluster_size).alias("noise_points"),
            F.max(cluster_size).alias("largest_cluster"),
            sum_or_zero(when(cluster_size > 0, col("inertia"))).alias("inertia"),
        )
    )


def assign_clusters(
    spark: SparkSession, folder: str, centroids: Centroids = QUADRANT_CENTROIDS
) -> DataFrame:
    """Return each tract's nearest centroid and the distance to it; both are null without finite coordinates."""
    cluster, distance = (
        when(all_finite(COORDINATE_COLUMNS), column)
        for column in nearest_centroid(COORDINATE_COLUMNS, centroids)
    )
    tracts_df = read_table(spark, folder, "house_tracts")
    return tracts_df.select(
        "tract_id", cluster.alias("cluster"), distance.alias("distance")
    )


def kmeans_lloyd(
    spark: SparkSession, folder: str, centroids: Centroids | None = None
) -> DataFrame:
    """Run k-means once from the given centroids, defaulting to the first four distinct points in id order."""
    with cache_point_blocks(_read_points(spark, folder), COORDINATE_COLUMNS) as blocks:
        initialisations = select_initial_centroids(
            blocks, 4 if centroids is None else 1
        )
        rows = []
        if initialisations:
            initial_centroids = (
                initialisations[0][1] if centroids is None else centroids
            )
            (run,) = lloyd(blocks, [initial_centroids])
            rows = [
                (i, *initial_centroids[i], *run.centroids[i], int(size), run.cost)
                for i, size in enumerate(run.sizes)
            ]
    schema = "cluster int, start_x double, start_y double, x double, y double, points bigint, cost double"
    return create_small_dataframe(spark, rows, schema)


def kmeans_restarts(
    spark: SparkSession,
    folder: str,
    clusters: int = 4,
    num_starts: int = 100,
    target: Target = None,
) -> DataFrame:
    """Run k-means with random restarts and flag the lowest-cost run."""
    return run_kmeans_restarts(
        _read_points(spark, folder), open_store(spark, target), clusters, num_starts
    )


def kmeans_fit(spark: SparkSession, folder: str, clusters: int = CLUSTERS) -> DataFrame:
    """Fit k-means from well-separated seeds and return the cluster and centroid of each tract with coordinates."""
    points_df = _read_points(spark, folder)
    run = next(iter(_fit_kmeans_runs(points_df, [clusters]).values()), None)
    coords_by_axis = run.centroids.T if run else ((), ())
    centroid_columns = {
        f"centroid_{name}": get(constant_array(coords_by_axis[axis]), "cluster")
        for axis, name in enumerate(COORDINATE_COLUMNS)
    }
    return _restore_tract_id(_label_points(points_df, run)).withColumns(
        centroid_columns
    )


def elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the k-means inertia for k = 1 to 10. Choose k at the elbow, where the curve starts to flatten."""
    return _elbow_table(
        spark, _fit_kmeans_runs(_read_points(spark, folder), ELBOW_RANGE)
    )


def dbscan(
    spark: SparkSession,
    folder: str,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Return the DBSCAN role and cluster (-1 for noise) of each tract with coordinates. Logs the cluster count."""
    labels_df = materialize(
        density_clusters(_read_points(spark, folder), radius, min_points)
    )
    is_cluster_representative = (col("role") == "core") & (
        col("id") == col("cluster_id")
    )
    report(
        "density clusters",
        labels_df.agg(count_if(is_cluster_representative).alias("clusters")),
    )
    return _restore_tract_id(labels_df)


def single_linkage(
    spark: SparkSession, folder: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Run exact single-linkage clustering on tracts with coordinates. Outliers may form singleton clusters."""
    return _restore_tract_id(
        single_linkage_clusters(_read_points(spark, folder), clusters)
    )


def complete_linkage_by_survey(
    spark: SparkSession, folder: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Run exact complete-linkage clustering per ``survey_id`` on tracts with coordinates."""
    points_df = (
        _read_points(spark, folder, "survey_id")
        .dropna(subset="survey_id")
        .withColumnRenamed("survey_id", "group")
    )
    return _restore_tract_id(
        complete_linkage(points_df, clusters).select(
            "id", col("group").alias("survey_id"), "cluster_id"
        )
    )


def complete_linkage_approx(
    spark: SparkSession, folder: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Group tracts with coordinates into compact clusters by running complete linkage on a summary of the points."""
    return _restore_tract_id(
        approximate_complete_linkage(_read_points(spark, folder), clusters)
    )


def clustering_comparison(
    spark: SparkSession, folder: str, target: Target = None
) -> DataFrame:
    """Compare complete linkage, single linkage, DBSCAN and k-means by cluster size, noise and inertia."""
    return compare_clusterings(_read_points(spark, folder), open_store(spark, target))
