"""Jobs that write the shop's tables: the full load, the joined order lines and incremental order upserts."""

from __future__ import annotations

import datetime
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tidemill.operators.joins import prefilter_lookup
from tidemill.operators.partitioning import cores, repartition_if_small
from tidemill.plans.shop_cleaning import (
    DEFAULT_OPTIONS,
    TABLES,
    CleaningOptions,
    CleanShop,
    Shop,
    deduplicate_versions,
    clean,
    version_precedence,
    build_quality_report,
)
from tidemill.plans.shop_reports import (
    order_lines,
    order_totals,
    sales_per_customer,
    sales_per_day,
    sales_per_product,
)
from tidemill.reporting import report, row_counts
from tidemill.sources.csv import read_csv, write_csv
from tidemill.sources.log_store import LogStore, create_temp_log_store
from tidemill.sources.store import TableStore, Target, open_store
from tidemill.sources.tables import SCHEMAS, read_table
from tidemill.workspace import (
    cached,
    run_concurrently_by_name,
    materialize,
    new_temp_path,
)

REPORTS = {
    "customer_orders": sales_per_customer,
    "product_sales": sales_per_product,
    "daily_orders": sales_per_day,
}

# Exports whose text fields may contain line breaks.
TEXT_TABLES = ("customers", "orders", "products")

ORDER_VERSIONS = "order_versions"
DELIVERY_START = datetime.date(2024, 10, 1)


def read_export(
    spark: SparkSession, source: str | Mapping[str, str], table: str, multiline: bool
) -> DataFrame:
    """Read a raw table from its CSV files. If ``line_no`` is absent, it is derived from file order."""
    raw_name = f"raw_{table}"
    csv_options = {
        "optional": ["loaded_on"],
        "position": "line_no",
        "multiline": multiline,
        "keep_empty_text": True,
    }
    return read_csv(
        spark,
        f"{source}/{raw_name}" if isinstance(source, str) else source[table],
        SCHEMAS[raw_name],
        **csv_options,
    )


def load_shop(
    spark: SparkSession,
    source: str | Mapping[str, str],
    target: Target,
    options: CleaningOptions = DEFAULT_OPTIONS,
    multiline: Collection[str] = TEXT_TABLES,
) -> DataFrame:
    """Read and clean four CSV exports, build three reports, and overwrite all seven tables.

    ``source`` contains the folders ``raw_customers``, ``raw_orders``, ``raw_products`` and ``raw_order_items``, or maps
    ``customers``, ``orders``, ``products`` and ``order_items`` to a file or folder each. Files of tables listed in
    ``multiline`` are not splittable (one task per file); omit tables without embedded line breaks so that large files
    can be split. ``target`` is a folder or a ``jdbc:`` URL. Logs violations per rule and returns the row count of each
    written table. The job is idempotent and can be rerun after an interruption at any point.
    """
    store = open_store(spark, target)

    def read_and_deduplicate(table: str) -> DataFrame:
        raw_df = read_export(spark, source, table, table in multiline)
        return materialize(deduplicate_versions(raw_df, table, options).drop("line_no"))

    deduplicated_tables = run_concurrently_by_name(spark, TABLES, read_and_deduplicate)
    shop = Shop(deduplicated_tables, scans=deduplicated_tables, options=options)
    checked_tables = {table: shop.checked(table) for table in TABLES}
    with cached(checked_tables["orders"], checked_tables["order_items"]):
        cleaned_tables = run_concurrently_by_name(
            spark,
            TABLES,
            lambda table: store.replace(table, clean(checked_tables[table], table)),
        )
        report("violations", build_quality_report(checked_tables))
    clean_shop = CleanShop(cleaned_tables, scans=cleaned_tables)
    with cached(order_totals(clean_shop)):
        report_tables = run_concurrently_by_name(
            spark, REPORTS, lambda name: store.replace(name, REPORTS[name](clean_shop))
        )
    return report("rows_loaded", row_counts(cleaned_tables | report_tables))


def store_order_lines(shop: Shop, store: TableStore) -> DataFrame:
    """Overwrite and return the ``order_lines`` table, logging its row count."""
    order_lines_df = store.replace("order_lines", order_lines(shop))
    report("rows_loaded", row_counts({"order_lines": order_lines_df}))
    return order_lines_df


def _latest_order_versions(raw_orders_df: DataFrame) -> DataFrame:
    return deduplicate_versions(
        raw_orders_df.where(col("order_id").isNotNull()), "orders"
    ).drop("versions")


def initialise_order_versions(raw_orders_df: DataFrame, store: LogStore) -> None:
    """Initialise the upsert target table with the latest version of each order."""
    store.replace(ORDER_VERSIONS, _latest_order_versions(raw_orders_df), key="order_id")


def upsert_orders(batch_df: DataFrame, store: LogStore) -> DataFrame:
    """Upsert a batch of raw orders into ``order_versions`` and return the merged table with each row's ``outcome``.

    Only orders that are new (``inserted``) or supersede the stored version (``updated``) are written, in one atomic
    commit; all others are ``kept``. Updates require strictly higher precedence, so replaying a batch is a no-op.
    """
    existing_df = store.read(ORDER_VERSIONS).select(
        "order_id", version_precedence("orders").alias("held")
    )
    is_new = col("held").isNull()
    changes_df = materialize(
        _latest_order_versions(batch_df)
        .join(prefilter_lookup(existing_df, batch_df, "order_id"), "order_id", "left")
        .where(is_new | (version_precedence("orders") > col("held")))
        .withColumn("outcome", when(is_new, "inserted").otherwise("updated"))
        .drop("held")
    )
    store.upsert(ORDER_VERSIONS, changes_df.drop("outcome"), "order_id")
    merged_df = store.read(ORDER_VERSIONS).join(
        changes_df.select("order_id", "outcome"), "order_id", "left"
    )
    return merged_df.fillna("kept", "outcome")


def order_etl(spark: SparkSession, folder: str, target: Target = None) -> DataFrame:
    """Export the four raw tables to gzipped CSV, run the full load, and return the row count per written table."""
    export_dir = new_temp_path(spark, "shop-exports")

    def export_table(name: str) -> None:
        raw_df = read_table(spark, folder, name)
        has_enough_partitions = 2 * raw_df.rdd.getNumPartitions() >= cores(spark)
        write_csv(
            (
                raw_df
                if has_enough_partitions
                else repartition_if_small(raw_df, "line_no")
            ),
            f"{export_dir}/{name}",
            compression="gzip",
        )

    run_concurrently_by_name(spark, [f"raw_{table}" for table in TABLES], export_table)
    return load_shop(spark, export_dir, target)


def order_lines_table(
    spark: SparkSession, folder: str, target: Target = None
) -> DataFrame:
    """Write and return the joined customer, order, item and product rows that underlie the sales reports."""
    return store_order_lines(Shop.read(spark, folder), open_store(spark, target))


def orders_merge_delivery(
    spark: SparkSession, folder: str, start: datetime.date = DELIVERY_START
) -> DataFrame:
    """Write the orders loaded before ``start``, upsert those loaded on or after it, and return each order's outcome."""
    raw_orders_df = read_table(spark, folder, "raw_orders")
    store = create_temp_log_store(spark)
    initialise_order_versions(raw_orders_df.where(col("loaded_on") < start), store)
    return upsert_orders(raw_orders_df.where(col("loaded_on") >= start), store)
