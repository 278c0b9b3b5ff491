"""Extract uploaded image archives, run object detection, and re-archive the images that contain a person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    length,
    lit,
    min_by,
    nullif,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tidemill.functions.text import format_fixed_point
from tidemill.models.stand_ins import digest_detector
from tidemill.operators.cleaning import drop_exact_duplicates
from tidemill.operators.inference import Loader, apply_model
from tidemill.operators.partitioning import repartition_if_small
from tidemill.sources.archives import collect_zip, unpack
from tidemill.sources.files import file_name_for_id, read_files_with_ids, write_files
from tidemill.sources.store import FolderStore
from tidemill.sources.tables import read_table
from tidemill.workspace import run_concurrently, materialize, new_temp_path

# Magic bytes of PNG and JPEG files.
IMAGE_SIGNATURES = (b"\x89PNG", b"\xff\xd8\xff")

BOXES_SCHEMA = "array<struct<class_id: int, confidence: double, x1: double, y1: double, x2: double, y2: double>>"
BOX_COORDINATES = ("x1", "y1", "x2", "y2")
IMAGES_PER_BATCH = 64

# The person class ID, the exclusive confidence threshold, and the caption's offset above its box in pixels.
PERSON, MIN_CONFIDENCE, CAPTION_RISE = 0, 0.5, 5


def extract_entries(uploads_df: DataFrame) -> DataFrame:
    """Extract the entries of each uploaded archive and add a ``status`` column.

    The status is ``ok`` or ``bad_archive`` for entry 0 (the archive itself), and ``image``, ``not_image`` or
    ``bad_entry`` for a file. Images are identified by magic bytes, not by file name.
    """
    content = col("content")
    has_error = col("problem").isNotNull()
    is_png, is_jpeg = (
        substring(content, 1, len(signature)) == lit(signature)
        for signature in IMAGE_SIGNATURES
    )
    status = (
        when(col("entry_no") == 0, when(has_error, "bad_archive").otherwise("ok"))
        .when(has_error, "bad_entry")
        .when(is_png | is_jpeg, "image")
        .otherwise("not_image")
    )
    return unpack(uploads_df, "zip_bytes").withColumn("status", status)


def with_detections(entries_df: DataFrame, detector: Loader) -> DataFrame:
    """Add a ``boxes`` column with the bounding boxes detected in each image, or null for non-image entries."""
    image_bytes = when(col("status") == "image", col("content"))
    return entries_df.withColumn(
        "boxes", apply_model(detector, image_bytes, BOXES_SCHEMA, IMAGES_PER_BATCH)
    )


def build_person_annotations(boxes: Column) -> Column:
    """Build the box, caption and caption anchor, in integer pixels, for each person above the confidence threshold."""

    def build_annotation(box: Column, index: Column) -> Column:
        coordinates = {name: box[name].cast("int") for name in BOX_COORDINATES}
        fields = {
            "box_no": index,
            **coordinates,
            "caption": concat(lit("person "), format_fixed_point(box["confidence"], 2)),
            "anchor_x": coordinates["x1"],
            "anchor_y": coordinates["y1"] - CAPTION_RISE,
        }
        is_person = (box["class_id"] == PERSON) & (box["confidence"] > MIN_CONFIDENCE)
        return when(
            is_person, struct(*(value.alias(name) for name, value in fields.items()))
        )

    return array_compact(transform(boxes, build_annotation))


def detect_people_in_uploads(uploads_df: DataFrame, detector: Loader) -> DataFrame:
    """Materialize the entries with person annotations in ``marks``, retaining content only for images with a person."""
    detections_df = (
        with_detections(extract_entries(uploads_df), detector)
        .withColumn("marks", build_person_annotations(col("boxes")))
        .drop("boxes")
    )
    has_person = (array_size("marks") > 0).eqNullSafe(True)
    return materialize(
        detections_df.withColumns(
            {"kept": has_person, "content": when(has_person, col("content"))}
        )
    )


def explode_annotations(
    detections_df: DataFrame, annotations_col: Column | str = "marks"
) -> DataFrame:
    """Return one row per person annotation."""
    exploded_df = detections_df.select(
        "upload_id", "entry_no", "entry_name", inline(annotations_col)
    )
    return exploded_df.select(
        "upload_id",
        "entry_no",
        "box_no",
        "entry_name",
        *BOX_COORDINATES,
        "caption",
        "anchor_x",
        "anchor_y",
    )


def unreadable(detections_df: DataFrame) -> DataFrame:
    """Return the archives and entries that could not be read, with the error message."""
    return detections_df.dropna(subset="problem").select(
        "upload_id", "entry_no", "entry_name", "status", "problem"
    )


def write_filtered_archives(
    detections_df: DataFrame, archive_name: Column, folder: str
) -> int:
    """Write one ZIP (possibly empty) per readable upload, containing its retained images unchanged and in order."""
    filtered_df = detections_df.where(col("kept") | (col("status") == "ok"))
    return write_files(
        filtered_df.groupBy(archive_name.alias("name")).agg(
            collect_zip().alias("content")
        ),
        folder,
    )


def with_annotated_images(detections_df: DataFrame, painter: Loader) -> DataFrame:
    """Replace each retained image with an annotated JPEG, or flag it as unreadable if it cannot be decoded.

    ``painter`` maps a list of ``{"content": bytes, "marks": [...]}`` to JPEG bytes, with ``None`` for each failure.
    """
    painter_input = when(col("kept"), struct("content", "marks"))
    rendered_df = detections_df.withColumn(
        "content", apply_model(painter, painter_input, "binary", 1)
    )
    decode_failed = col("kept") & col("content").isNull()
    error = when(decode_failed, "the picture cannot be decoded").otherwise(
        col("problem")
    )
    return materialize(
        rendered_df.withColumns(
            {"kept": col("kept") & ~decode_failed, "problem": error}
        )
    )


def run_person_filter(
    spark: SparkSession,
    source: str,
    target: str,
    detector: Loader,
    painter: Loader | None = None,
) -> DataFrame:
    """Filter a folder of ZIP files for images of people, and return a summary row per archive.

    Writes the ``archives`` folder (one filtered ZIP per readable input, with the same name) and the ``annotations``
    and ``unreadable`` tables to ``target``. A rerun fully overwrites each of the three outputs. Images are archived
    unchanged or, if a ``painter`` is given, with their bounding boxes and captions rendered.
    """
    uploads_df = read_files_with_ids(spark, source, ".zip").toDF(
        "upload_id", "name", "zip_bytes"
    )
    detections_df, store = detect_people_in_uploads(uploads_df, detector), FolderStore(
        spark, target
    )
    if painter is not None:
        detections_df = with_annotated_images(detections_df, painter)
    run_concurrently(
        spark,
        lambda: store.publish(
            "archives",
            lambda folder: write_filtered_archives(detections_df, col("name"), folder),
        ),
        lambda: store.replace("annotations", explode_annotations(detections_df)),
        lambda: store.replace("unreadable", unreadable(detections_df)),
    )
    retained_entries = collect_list(when(col("kept"), struct("entry_no", "entry_name")))
    return detections_df.groupBy("upload_id").agg(
        min_by("status", "entry_no").alias("status"),
        F.max("entry_no").alias("entries"),
        count_if(col("status") == "image").cast("int").alias("images"),
        sort_array(retained_entries)["entry_name"].alias("kept_names"),
    )


def _read_deduplicated_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the uploads and drop the exact duplicate rows caused by retries."""
    uploads_df = drop_exact_duplicates(
        read_table(spark, folder, "image_uploads"), "upload_id"
    )
    return repartition_if_small(
        uploads_df.select("upload_id", "zip_bytes"), "upload_id"
    )


def archive_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List each archived file with its size, SHA-256 digest and status, plus one row per unreadable archive."""
    entries_df = extract_entries(_read_deduplicated_uploads(spark, folder)).where(
        col("status") != "ok"
    )
    size = length("content").cast("bigint").alias("size_bytes")
    digest = sha2("content", 256).alias("sha256")
    return entries_df.select(
        "upload_id", "entry_no", "entry_name", size, digest, "status"
    )


def detect_objects(
    spark: SparkSession, folder: str, detector: Loader = digest_detector
) -> DataFrame:
    """Return one row per detected box. A non-image entry yields one row: ``box_no`` -1, its status as ``error``."""
    entries_df = with_detections(
        extract_entries(_read_deduplicated_uploads(spark, folder)).where(
            col("status") != "ok"
        ),
        detector,
    )
    error = nullif("status", lit("image")).alias("error")
    boxes_df = entries_df.select(
        "upload_id", "entry_no", error, posexplode_outer("boxes").alias("box_no", "box")
    )
    result_df = boxes_df.dropna(how="all", subset=["box_no", "error"]).fillna(
        {"box_no": -1}
    )
    return result_df.select("upload_id", "entry_no", "box_no", "box.*", "error")


def person_annotations(
    spark: SparkSession, folder: str, detector: Loader = digest_detector
) -> DataFrame:
    """Return the bounding box, caption and caption anchor of each person detected with confidence above 0.5."""
    return explode_annotations(
        with_detections(
            extract_entries(_read_deduplicated_uploads(spark, folder)), detector
        ),
        build_person_annotations(col("boxes")),
    )


def person_filter_archives(
    spark: SparkSession,
    folder: str,
    detector: Loader = digest_detector,
    target: str | None = None,
    painter: Loader | None = None,
) -> DataFrame:
    """Stage the stored uploads as ZIP files and run the person filter on them end to end."""
    uploads_df = _read_deduplicated_uploads(spark, folder)
    staging_path = new_temp_path(spark, "uploads")
    write_files(
        uploads_df.select(file_name_for_id(col("upload_id"), ".zip"), "zip_bytes").toDF(
            "name", "content"
        ),
        staging_path,
    )
    return run_person_filter(
        spark,
        staging_path,
        target or new_temp_path(spark, "person-filter"),
        detector,
        painter,
    )
