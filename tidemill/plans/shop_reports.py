"""Sales reports over the cleaned shop tables. Only completed orders count as sales.

Items are pre-aggregated per order, and orders per customer, before the next join. This avoids join skew from
very large orders or high-volume customers, and allows orders to be counted without a distinct count.
An inner join to a parent table also enforces the foreign key, so no report validates a key twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    months_between,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)

from tidemill.functions.numeric import sum_or_zero
from tidemill.functions.temporal import period_start, whole_days_between
from tidemill.operators.joins import lookup_join
from tidemill.operators.ordering import number_rows
from tidemill.plans.shop_cleaning import Shop
from tidemill.sources.tables import read_table

GRAINS = ("month", "season", "year")

# A theta sketch with 2**13 nominal entries has a standard error near 1% and is exact for smaller sets.
SKETCH_BITS = 13


def is_completed() -> Column:
    """Return a predicate that matches completed orders."""
    return col("order_status") == "completed"


def order_date() -> Column:
    """Return the calendar date of a cleaned order."""
    return col("created_at").cast("date").alias("order_date")


def join_products(shop: Shop, items_df: DataFrame) -> DataFrame:
    """Inner join order items to products and add each item's ``revenue``."""
    products_df = shop.repaired("products")
    joined_df = lookup_join(
        items_df,
        products_df,
        "product_id",
        row_id="order_item_id",
        probe=shop.scans["order_items"],
    )
    return joined_df.withColumn("revenue", col("quantity") * col("price"))


def join_orders(shop: Shop, items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Inner join order items to ``orders_df``."""
    return lookup_join(
        items_df,
        orders_df,
        "order_id",
        row_id="order_item_id",
        probe=shop.scans["order_items"],
    )


def completed_orders(shop: Shop) -> DataFrame:
    """Return the cleaned orders whose status is completed."""
    return shop.cleaned("orders").where(is_completed())


def sold_items(shop: Shop) -> DataFrame:
    """Return the items of completed orders with product columns and revenue."""
    items_df = join_orders(
        shop, shop.repaired("order_items"), completed_orders(shop).select("order_id")
    )
    return join_products(shop, items_df)


def order_totals(shop: Shop) -> DataFrame:
    """Aggregate quantity and revenue for each order with items, regardless of status."""
    return (
        join_products(shop, shop.repaired("order_items"))
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
    )


def customer_totals(shop: Shop) -> DataFrame:
    """Aggregate completed orders by customer ID, including orders without items."""
    orders_df = shop.repaired("orders").where(is_completed())
    return (
        orders_df.join(order_totals(shop), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            sum_or_zero("quantity").alias("total_items"),
            sum_or_zero("revenue").alias("total_spent"),
            F.min("created_at").alias("first_order_date"),
            F.max("created_at").alias("last_order_date"),
        )
    )


def sales_per_customer(shop: Shop, *, keep_incomplete: bool = False) -> DataFrame:
    """Aggregate sales per buyer, excluding those with a null email or country unless ``keep_incomplete`` is set."""
    customers_df = shop.repaired("customers").drop("created_at")
    if not keep_incomplete:
        customers_df = customers_df.dropna(subset=["email", "country"])
    lifetime_days = whole_days_between(col("first_order_date"), col("last_order_date"))
    return customers_df.join(customer_totals(shop), "customer_id").withColumn(
        "customer_lifetime_days", lifetime_days
    )


def sales_per_product(shop: Shop, *, keep_incomplete: bool = False) -> DataFrame:
    """Aggregate sales per product sold, excluding those with a null name unless ``keep_incomplete`` is set."""
    products_df = shop.repaired("products").select("product_id", "product_name")
    totals_df = (
        sold_items(shop)
        .groupBy("product_id")
        .agg(
            sum_or_zero("quantity").alias("total_quantity_sold"),
            sum_or_zero("revenue").alias("total_revenue"),
        )
    )
    return (products_df if keep_incomplete else products_df.dropna()).join(
        totals_df, "product_id"
    )


def sales_per_day(shop: Shop) -> DataFrame:
    """Aggregate completed orders by day, excluding orders with no date or no items."""
    orders_df = completed_orders(shop).where(col("created_at").isNotNull())
    return (
        orders_df.join(order_totals(shop), "order_id")
        .groupBy(order_date())
        .agg(
            count("*").alias("total_orders"),
            sum_or_zero("quantity").alias("total_products"),
            sum_or_zero("revenue").alias("total_revenue"),
        )
    )


def order_lines(shop: Shop) -> DataFrame:
    """Return one row per item of a completed order, plus one per completed order without items."""
    orders_df = lookup_join(
        shop.repaired("orders").where(is_completed()),
        shop.repaired("customers").select("customer_id", "country"),
        "customer_id",
        row_id="order_id",
        probe=shop.scans["orders"],
    )
    items_df = join_products(shop, shop.repaired("order_items"))
    empty_orders_df = orders_df.join(
        items_df.select("order_id").distinct(), "order_id", "left_anti"
    )
    lines_df = join_orders(shop, items_df, orders_df).unionByName(
        empty_orders_df, allowMissingColumns=True
    )
    return lines_df.select(
        "order_id",
        "order_item_id",
        "customer_id",
        "country",
        col("created_at").alias("order_created_at"),
        "product_id",
        "product_name",
        "quantity",
        "price",
        "revenue",
    )


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise completed orders, items, spend and lifetime in days for each customer with an email and country."""
    return sales_per_customer(Shop.read(spark, folder))


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise quantity sold and revenue for each product with a non-null name."""
    return sales_per_product(Shop.read(spark, folder))


def daily_orders_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise completed orders, units sold and revenue by day. Days without sales are omitted."""
    return sales_per_day(Shop.read(spark, folder))


def customer_value_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank buyers with an email and country by spend rounded to four decimals, breaking ties by lowest ID."""
    spend_df = customer_order_summary(spark, folder).select(
        "customer_id", "total_orders", "total_spent"
    )
    ranked_df = number_rows(
        spend_df, [F.round("total_spent", 4).desc(), "customer_id"], "place", start=1
    )
    return ranked_df.select("customer_id", "place", "total_orders", "total_spent")


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate distinct products sold, orders, quantity and revenue by category, including the null category."""
    return (
        sold_items(Shop.read(spark, folder))
        .groupBy("category")
        .agg(
            count_distinct("product_id").alias("products_sold"),
            count_distinct("order_id").alias("total_orders"),
            sum_or_zero("quantity").alias("total_quantity"),
            sum_or_zero("revenue").alias("total_revenue"),
        )
    )


def country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customers, buyers, orders and revenue by country, including the null country."""
    shop = Shop.read(spark, folder)
    return (
        shop.cleaned("customers")
        .join(customer_totals(shop), "customer_id", "left")
        .groupBy("country")
        .agg(
            count("*").alias("customers"),
            count("total_orders").alias("buyers"),
            coalesce(F.sum("total_orders"), lit(0)).alias("total_orders"),
            sum_or_zero("total_spent").alias("total_revenue"),
        )
    )


def period_orders_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up daily sales to months, seasons and years for seasonality analysis."""
    periods = (
        struct(
            lit(grain).alias("grain"),
            period_start(col("order_date"), grain).alias("period_start"),
        )
        for grain in GRAINS
    )
    return (
        daily_orders_summary(spark, folder)
        .select(inline(array(*periods)), "*")
        .groupBy("grain", "period_start")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("total_orders", "total_products", "total_revenue")
            )
        )
    )


def order_status_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each status's share of daily orders for anomaly detection. Null dates form their own group."""
    orders_df = Shop.read(spark, folder, "customers", "orders").cleaned("orders")
    counts_df = orders_df.groupBy(order_date(), "order_status").agg(
        count("*").alias("n")
    )
    return counts_df.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("order_date"))
    )


def customer_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Count new customers and those who ever purchased by sign-up date, to evaluate promotions."""
    shop = Shop.read(spark, folder, "customers", "orders")
    buyers_df = (
        shop.repaired("orders").where(is_completed()).select("customer_id").distinct()
    )
    return (
        shop.cleaned("customers")
        .join(buyers_df.withColumn("bought", lit(True)), "customer_id", "left")
        .groupBy(col("created_at").cast("date").alias("signup_date"))
        .agg(count("*").alias("customers"), count("bought").alias("buyers"))
    )


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention by first-purchase cohort, with active and last-seen customer counts."""
    orders_df = completed_orders(
        Shop.read(spark, folder, "customers", "orders")
    ).dropna(subset="created_at")
    months_df = orders_df.groupBy("customer_id").agg(
        collect_set(trunc(order_date(), "month")).alias("months")
    )
    activity_df = months_df.select(
        "months",
        array_min("months").alias("cohort_month"),
        array_max("months").alias("last"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity_df.withColumn("month", explode("months"))
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            count_if(col("month") == col("last")).alias("last_seen"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_customers"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            col("last_seen").alias("last_seen_customers"),
        )
    )


def product_orders_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's line count and approximate distinct order count from the raw order items."""
    sketch = theta_sketch_agg("order_id", SKETCH_BITS)
    # The union trims the sketch to its nominal size, making it independent of row order and duplicates.
    approx_orders = theta_sketch_estimate(theta_union(sketch, sketch, SKETCH_BITS))
    return (
        read_table(spark, folder, "raw_order_items")
        .where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(count("*").alias("raw_lines"), approx_orders.alias("approx_orders"))
    )
