"""Incrementally update the customer table and two sales reports from streams of raw shop data.

The results match those of the batch jobs regardless of batch boundaries, arrival order and restarts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    timestamp_diff,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.temporal import parse_timestamp
from tidemill.operators.cleaning import apply_rules, earliest_precedence
from tidemill.operators.joins import lookup_join, prefilter_lookup
from tidemill.plans.shop_cleaning import (
    COLUMNS,
    Shop,
    deduplicate_versions,
    value_rules,
)
from tidemill.plans.shop_reports import (
    completed_orders,
    is_completed,
    order_date,
    order_totals,
)
from tidemill.sources.log_store import LogStore, create_temp_log_store
from tidemill.streaming.replay import (
    AVAILABLE_NOW_TRIGGER,
    replay_table,
    start_foreach_batch,
)
from tidemill.streaming.totals import RunningTotals
from tidemill.streaming.versions import deduplicate_to_changelog
from tidemill.workspace import run_concurrently, materialize

# Makes orders with a null timestamp sort after all others.
NULL_TIMESTAMP_SENTINEL = (1 << 63) - 1


def maintain_customers(
    raw_customers: DataFrame,
    store: LogStore,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert cleaned rows into ``customers``. Streaming state holds each customer's highest-precedence version."""
    deduplicated_df = deduplicate_versions(
        raw_customers.where(col("customer_id").isNotNull()), "customers"
    )
    changes_df = apply_rules(deduplicated_df, value_rules("customers")).select(
        *COLUMNS["customers"], "versions"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only if the batch is fully computed, so materialize it even if a replay skips the write.
        store.upsert("customers", materialize(batch_df), "customer_id", batch_id)

    return start_foreach_batch(changes_df, upsert_batch, store, "customers", trigger)


def _maintain_report(
    changelog_df: DataFrame,
    lookups: Mapping[str, DataFrame],
    report: RunningTotals,
    measures: Mapping[str, Column],
    trigger: Mapping[str, object],
) -> StreamingQuery:
    """Join each changelog batch to the static ``lookups``, keyed by join column, and apply it to the report."""
    lookup_dfs = run_concurrently(
        report.store.spark, *(partial(materialize, df) for df in lookups.values())
    )

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = changes_df = materialize(
            batch_df.withColumn("change", monotonically_increasing_id())
        )
        for key, lookup_df in zip(lookups, lookup_dfs, strict=True):
            joined_df = lookup_join(
                joined_df,
                prefilter_lookup(lookup_df, changes_df, key),
                key,
                row_id="change",
                probe=changes_df,
            )
        report.update(joined_df.withColumns(dict(measures)), batch_id)

    return start_foreach_batch(
        changelog_df, update_report, report.store, report.name, trigger
    )


def daily_totals(store: LogStore) -> RunningTotals:
    """Return the running totals for the daily sales report."""
    return RunningTotals(
        store,
        "daily_orders",
        "order_date",
        ("total_products", "total_revenue"),
        "total_orders",
    )


def maintain_daily_orders(
    raw_orders: DataFrame,
    shop: Shop,
    store: LogStore,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally update :func:`daily_totals`. The customers, products and items in ``shop`` are static."""
    parsed_df = raw_orders.withColumn("created_at", parse_timestamp(col("created_at")))
    orders_df = apply_rules(parsed_df, value_rules("orders")).withColumn(
        "order_date", when(is_completed(), order_date())
    )
    epoch_seconds = timestamp_diff(
        "SECOND", expr("timestamp_ntz'1970-01-01 00:00:00'"), "created_at"
    )
    precedence = coalesce(epoch_seconds, lit(NULL_TIMESTAMP_SENTINEL)), col("line_no")
    changelog_df = deduplicate_to_changelog(
        orders_df, "order_id", precedence, ["order_id", "customer_id", "order_date"]
    )
    lookups = {
        "order_id": order_totals(shop),
        "customer_id": shop.scans["customers"].select("customer_id").distinct(),
    }
    measures = {"total_products": col("quantity"), "total_revenue": col("revenue")}
    return _maintain_report(
        changelog_df.dropna(), lookups, daily_totals(store), measures, trigger
    )


def product_totals(store: LogStore) -> RunningTotals:
    """Return the running totals for the product sales report."""
    sum_cols = "total_quantity_sold", "total_revenue"
    return RunningTotals(
        store,
        "product_sales",
        "product_id",
        sum_cols,
        "items",
        labels=("product_name",),
    )


def maintain_product_sales(
    raw_items: DataFrame,
    shop: Shop,
    store: LogStore,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally update :func:`product_totals`. The customers, orders and products in ``shop`` are static."""
    items_df = apply_rules(raw_items, value_rules("order_items"))
    changelog_df = deduplicate_to_changelog(
        items_df,
        "order_item_id",
        [earliest_precedence("line_no")],
        ["order_id", "product_id", "quantity"],
    )
    lookups = {
        "order_id": completed_orders(shop).select("order_id"),
        "product_id": shop.cleaned("products")
        .drop("category")
        .dropna(subset="product_name"),
    }
    measures = {
        "total_quantity_sold": col("quantity"),
        "total_revenue": col("quantity") * col("price"),
    }
    return _maintain_report(
        changelog_df, lookups, product_totals(store), measures, trigger
    )


def customers_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw customers into the cleaned customer table and return it, with the raw row count per ID."""
    store = create_temp_log_store(spark)
    maintain_customers(
        replay_table(spark, folder, "raw_customers"), store
    ).awaitTermination()
    return store.read("customers")


def daily_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream new, updated and late-arriving orders into the daily sales report and return it."""
    store = create_temp_log_store(spark)
    shop = Shop.read(spark, folder, "customers", "products", "order_items")
    maintain_daily_orders(
        replay_table(spark, folder, "raw_orders"), shop, store
    ).awaitTermination()
    return daily_totals(store).read()


def product_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order items, which may contain duplicates, into the product sales report and return it."""
    store = create_temp_log_store(spark)
    shop = Shop.read(spark, folder, "customers", "orders", "products")
    maintain_product_sales(
        replay_table(spark, folder, "raw_order_items"), shop, store
    ).awaitTermination()
    return product_totals(store).read().drop("items")
