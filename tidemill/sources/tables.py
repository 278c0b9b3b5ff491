"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "raw_customers": (
        "line_no bigint, customer_id bigint, email string, country string, created_at string, loaded_on date"
    ),
    "raw_orders": (
        "line_no bigint, order_id bigint, customer_id bigint, order_status string, created_at string, loaded_on date"
    ),
    "raw_products": "line_no bigint, product_id bigint, product_name string, category string, price double",
    "raw_order_items": "line_no bigint, order_item_id bigint, order_id bigint, product_id bigint, quantity double",
    "country_reports": "edition_id bigint, kind string, file_text string",
    "house_tracts": (
        "tract_id bigint, survey_id bigint, x double, y double, crime_rate double, large_lot_share double, "
        "industry_share double, riverside double, air_pollution double, rooms double, old_share double, "
        "job_distance double, road_access double, tax_rate double, pupils_per_teacher double, green_share double, "
        "low_income_share double, median_value double"
    ),
    "specimens": (
        "specimen_id bigint, features array<double>, malignant int, cell_length double, cell_width double, "
        "core_length double, core_width double, tissue int"
    ),
    "passengers": (
        "passenger_id bigint, survived int, pclass int, sex string, age double, sibsp int, parch int, fare double, "
        "ticket string, cabin string, embarked string"
    ),
    "letter_images": "image_id bigint, letter int, pixels array<smallint>",
    "films": "film_id bigint, title string, overview string, vote_count double, vote_average double",
    "review_files": "file_id bigint, file_name string, file_bytes binary",
    "image_uploads": "upload_id bigint, sent_at timestamp_ntz, file_name string, zip_bytes binary",
    "encoder_weights": "encoder_id bigint, layer string, row_no int, weights array<float>",
}


def table_path(input_dir: str, name: str) -> str:
    """Return the table's path: a Parquet file or directory named ``<name>.parquet``."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))
