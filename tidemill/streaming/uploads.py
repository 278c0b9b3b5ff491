"""Deduplicate streaming uploads, filter their archives with person detection, and maintain daily totals."""

from __future__ import annotations

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemill.models.stand_ins import digest_detector
from tidemill.operators.inference import Loader
from tidemill.plans.uploads import (
    explode_annotations,
    detect_people_in_uploads,
    unreadable,
    write_filtered_archives,
)
from tidemill.sources.files import file_name_for_id
from tidemill.sources.log_store import LogStore, create_temp_log_store
from tidemill.streaming.replay import (
    AVAILABLE_NOW_TRIGGER,
    replay_table,
    start_foreach_batch,
)
from tidemill.workspace import run_concurrently, materialize

COUNT_COLUMNS = ("uploads", "bad_archives", "entries", "kept")
ROW_LOCATION_COLUMNS = ("_metadata.file_path", "_metadata.row_index")
GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
# Above this many new uploads per batch (64 MB of location hashes), use a shuffle join instead of a broadcast.
MAX_BROADCAST_UPLOADS = 4_000_000


def _aggregate_daily_counts(detections: DataFrame) -> DataFrame:
    is_archive = col("entry_no") == 0
    conditions = (is_archive, col("status") == "bad_archive", ~is_archive, col("kept"))
    counts = (
        count_if(condition).alias(name)
        for name, condition in zip(COUNT_COLUMNS, conditions, strict=True)
    )
    return detections.groupBy("sent_on").agg(*counts)


def _read_uploads_by_location(locations: DataFrame, schema: StructType) -> DataFrame:
    """Read the uploads at the given ``file`` and ``row`` locations, scanning only the referenced files."""
    spark = locations.sparkSession
    uris = (row["file"] for row in locations.select("file").distinct().collect())
    paths = [GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", unquote(uri)) for uri in uris]
    if not paths:
        return spark.createDataFrame([], schema)
    uploads = (
        spark.read.schema(schema)
        .parquet(*paths)
        .select("*", xxhash64("upload_id", *ROW_LOCATION_COLUMNS).alias("address"))
    )
    join_keys = locations.select(xxhash64(*locations.columns).alias("address"))
    return uploads.join(
        (
            broadcast(join_keys)
            if locations.count() <= MAX_BROADCAST_UPLOADS
            else join_keys
        ),
        "address",
        "semi",
    )


def maintain_person_filter(
    uploads: DataFrame,
    detector: Loader,
    store: LogStore,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Write ``archives/id-<upload>.zip`` for every readable upload, and keep ``daily_uploads`` up to date.

    ``uploads`` is a stream of Parquet files. Each micro-batch appends to ``annotations`` and ``unreadable``.
    Deduplication has no watermark, so every id stays in state and retries are dropped however late they arrive. Only
    ids and row locations go through deduplication; archives of new uploads are then read from their source files.
    """

    def process_batch(locations: DataFrame, batch_id: int) -> None:
        sent_on = col("sent_at").cast("date").alias("sent_on")
        new_uploads = _read_uploads_by_location(
            materialize(locations), uploads.schema
        ).select("upload_id", sent_on, "zip_bytes")
        detections = detect_people_in_uploads(new_uploads, detector)
        totals = _aggregate_daily_counts(detections)
        if store.exists("daily_uploads", before=batch_id):
            combined_totals = totals.unionByName(
                store.read("daily_uploads", before=batch_id)
            )
            totals = combined_totals.groupBy("sent_on").agg(
                *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
            )
        archive_name = file_name_for_id(col("upload_id"), ".zip")
        run_concurrently(
            store.spark,
            lambda: write_filtered_archives(
                detections, archive_name, f"{store.root}/archives"
            ),
            lambda: store.append(
                "annotations", explode_annotations(detections), batch_id
            ),
            lambda: store.append("unreadable", unreadable(detections), batch_id),
            lambda: store.replace("daily_uploads", totals, batch_id),
        )

    deduplicated = (
        uploads.select("upload_id", *ROW_LOCATION_COLUMNS)
        .toDF("upload_id", "file", "row")
        .dropDuplicates(["upload_id"])
    )
    return start_foreach_batch(
        deduplicated, process_batch, store, "annotations", trigger
    )


def person_filter_stream(
    spark: SparkSession, data_dir: str, detector: Loader = digest_detector
) -> DataFrame:
    """Stream the uploads through the person filter and return daily upload and entry counts."""
    store = create_temp_log_store(spark)
    maintain_person_filter(
        replay_table(spark, data_dir, "image_uploads"), detector, store
    ).awaitTermination()
    return store.read("daily_uploads")
