"""Clean the shop's four raw exports: customers, orders, products and order items.

Cleaning has two steps. First, rows are deduplicated by primary key, keeping the latest version in timestamped tables
and the first exported row otherwise. Then data quality rules drop rows that cannot be joined and null out invalid
values. A discarded duplicate is never restored, even if the rules drop the retained version.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemill.functions.numeric import non_negative_or_null
from tidemill.functions.temporal import parse_timestamp
from tidemill.functions.text import normalise_category, email_or_null
from tidemill.operators.cleaning import (
    Rule,
    apply_rules,
    count_violations,
    earliest_precedence,
    deduplicate_by_precedence,
    missing_id,
    latest_precedence,
)
from tidemill.operators.joins import flag_parent_exists, find_orphans
from tidemill.sources.tables import read_table

# The columns of each cleaned table; the first is its primary key.
COLUMNS = {
    "customers": ("customer_id", "email", "country", "created_at"),
    "orders": ("order_id", "customer_id", "order_status", "created_at"),
    "products": ("product_id", "product_name", "category", "price"),
    "order_items": ("order_item_id", "order_id", "product_id", "quantity"),
}
TABLES = tuple(COLUMNS)
PARENT_TABLES = {
    "customers": (),
    "orders": ("customers",),
    "products": (),
    "order_items": ("orders", "products"),
}

# Valid order statuses; any other value is mapped to 'unknown'.
ORDER_STATUSES = ("completed", "pending", "cancelled", "returned")


def get_primary_key(table: str) -> str:
    """Return the primary key column name of a shop table."""
    return COLUMNS[table][0]


@dataclass(frozen=True)
class CleaningOptions:
    """Per-shop cleaning configuration.

    ``time_format`` is a Spark datetime pattern for ``created_at``. With ``undated_wins``, a version with a missing or
    unparseable timestamp is treated as the latest. Foreign keys are validated against the raw parent tables, so an
    item is kept even if cleaning drops its order, unless ``cascade`` is set.
    """

    time_format: str | None = None
    undated_wins: bool = True
    cascade: bool = False


DEFAULT_OPTIONS = CleaningOptions()


def version_precedence(
    table: str, options: CleaningOptions = DEFAULT_OPTIONS
) -> Column:
    """Return the precedence expression that determines which version of a key deduplication keeps."""
    if "created_at" in COLUMNS[table]:
        return latest_precedence(
            "created_at", "line_no", undated_wins=options.undated_wins
        )
    return earliest_precedence("line_no")


def deduplicate_versions(
    raw_df: DataFrame, table: str, options: CleaningOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Parse timestamps and deduplicate raw rows by primary key, adding a ``versions`` count."""
    if "created_at" in COLUMNS[table]:
        raw_df = raw_df.withColumn(
            "created_at", parse_timestamp(col("created_at"), options.time_format)
        )
    return deduplicate_by_precedence(
        raw_df.select("line_no", *COLUMNS[table]),
        get_primary_key(table),
        version_precedence(table, options),
    )


def value_rules(table: str) -> list[Rule]:
    """Return the rules that flag, null out or normalise a value without dropping the row."""
    if table in ("products", "order_items"):
        column = "price" if table == "products" else "quantity"
        return [
            Rule(
                f"negative_{column}",
                col(column) < 0,
                repair={column: non_negative_or_null(col(column))},
            )
        ]
    invalid_date = Rule("invalid_date", col("created_at").isNull())
    if table == "orders":
        status = normalise_category(col("order_status"), ORDER_STATUSES, "unknown")
        return [
            invalid_date,
            Rule(
                "invalid_status", status == "unknown", repair={"order_status": status}
            ),
        ]
    email = col("email")
    return [
        Rule(
            "invalid_email",
            email.isNotNull() & email_or_null(email).isNull(),
            repair={"email": email_or_null(email)},
        ),
        Rule("missing_email", email.isNull()),
        invalid_date,
    ]


def all_rules(table: str) -> list[Rule]:
    """Return the table's rules in evaluation order. They require the foreign key flags from :meth:`Shop.checked`."""
    foreign_key_rules = [
        Rule(
            f"orphan_{get_primary_key(parent).removesuffix('_id')}",
            col(f"in_{parent}").isNull(),
            drop=True,
        )
        for parent in PARENT_TABLES[table]
    ]
    return [missing_id(COLUMNS[table]), *foreign_key_rules, *value_rules(table)]


def clean(checked_df: DataFrame, table: str) -> DataFrame:
    """Apply all cleaning rules to the output of :meth:`Shop.checked`."""
    return apply_rules(checked_df, all_rules(table)).select(*COLUMNS[table])


def build_quality_report(checked_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count input rows, violations per rule and output rows for each checked table."""
    count_dfs = (
        count_violations(df, all_rules(table)).select(
            lit(table).alias("table_name"), "rule", "n"
        )
        for table, df in checked_tables.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


@dataclass(frozen=True)
class Shop:
    """Deduplicated tables (``winners``) and cheap-to-scan tables with the same keys (``scans``), such as raw ones."""

    winners: Mapping[str, DataFrame]
    scans: Mapping[str, DataFrame]
    options: CleaningOptions = DEFAULT_OPTIONS

    @classmethod
    def from_raw(
        cls,
        raw_tables: Mapping[str, DataFrame],
        options: CleaningOptions = DEFAULT_OPTIONS,
    ) -> Shop:
        """Deduplicate raw tables keyed by ``customers``, ``orders``, ``products`` and ``order_items``."""
        return cls(
            {
                table: deduplicate_versions(df, table, options)
                for table, df in raw_tables.items()
            },
            raw_tables,
            options,
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str, *tables: str) -> Shop:
        """Read and deduplicate the given raw Parquet tables, or all four by default."""
        return cls.from_raw(
            {
                table: read_table(spark, folder, f"raw_{table}")
                for table in tables or TABLES
            }
        )

    def repaired(self, table: str) -> DataFrame:
        """Clean the table without foreign key checks, for callers that enforce them through inner joins."""
        rules = [missing_id(COLUMNS[table]), *value_rules(table)]
        return apply_rules(self.winners[table], rules).select(*COLUMNS[table])

    def checked(self, table: str) -> DataFrame:
        """Return the deduplicated rows with a flag per foreign key indicating whether the parent row exists."""
        df = self.winners[table]
        for parent in PARENT_TABLES[table]:
            parent_df = (
                self.cleaned(parent) if self.options.cascade else self.scans[parent]
            )
            df = flag_parent_exists(
                df,
                parent_df,
                get_primary_key(parent),
                f"in_{parent}",
                row_id=get_primary_key(table),
                probe=self.scans[table],
            )
        return df

    def cleaned(self, table: str) -> DataFrame:
        """Return the fully cleaned table."""
        return clean(self.checked(table), table)


class CleanShop(Shop):
    """Shop tables that are already cleaned and need no further validation."""

    def repaired(self, table: str) -> DataFrame:
        """Return the table unchanged."""
        return self.winners[table]

    cleaned = repaired


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each customer. Invalid emails and timestamps become null; the row is kept."""
    return Shop.read(spark, folder, "customers").cleaned("customers")


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order whose customer exists, with status and timestamp normalised."""
    return Shop.read(spark, folder, "customers", "orders").cleaned("orders")


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """The first row of every product. A negative price becomes null; a free product stays free."""
    return Shop.read(spark, folder, "products").cleaned("products")


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first row for each item whose order and product exist. Negative quantities become null."""
    return Shop.read(spark, folder, "orders", "products", "order_items").cleaned(
        "order_items"
    )


def order_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count input rows, violations per cleaning rule and output rows for each shop table."""
    shop = Shop.read(spark, folder)
    return build_quality_report({table: shop.checked(table) for table in TABLES})


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw rows that reference a missing customer, order or product, once per foreign key violation."""
    raw_tables = {table: read_table(spark, folder, f"raw_{table}") for table in TABLES}
    orphan_dfs = (
        find_orphans(
            raw_tables[table],
            raw_tables[parent],
            get_primary_key(parent),
            row_id="line_no",
        ).select(
            lit(f"raw_{table}").alias("child_table"),
            "line_no",
            lit(get_primary_key(parent)).alias("key_column"),
            col(get_primary_key(parent)).alias("missing_id"),
        )
        for table in TABLES
        for parent in PARENT_TABLES[table]
    )
    return reduce(DataFrame.unionByName, orphan_dfs)
