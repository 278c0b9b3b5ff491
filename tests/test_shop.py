from datetime import date, datetime

import pytest

from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    sorted_rows,
    run_sql,
    traffic,
    write_tables,
)
from tidemill.operators import joins
from tidemill.plans import shop_cleaning, shop_load, shop_reports, shop_sql
from tidemill.plans.shop_cleaning import TABLES, CleaningOptions, Shop
from tidemill.sources.csv import write_csv
from tidemill.sources.log_store import LogStore
from tidemill.sources.store import FolderStore
from tidemill.sources.tables import read_table

EARLY, LATE = date(2024, 1, 1), date(2024, 12, 1)

# All email addresses are synthetic.
EDGE_CASE_TABLES = {
    "raw_customers": [
        (1, 1, "old@x.example", "UA", "2024-01-01 00:00:00", EARLY),
        (2, 1, "new@x.example", "UA", "2024-02-01 00:00:00", EARLY),
        (3, 2, "b+tag@x.example", "PL", "2024-01-05 00:00:00", EARLY),
        (4, 3, "undated@x.example", "", "bad", EARLY),
        (5, 3, "dated@x.example", "DE", "2024-03-01 00:00:00", EARLY),
        (6, None, "noid@x.example", "FR", "2024-01-01 00:00:00", EARLY),
        (7, 4, "їв²@x.example", None, "2024-03-10 02:30:00", EARLY),
        (8, 5, "end@x.example\n", " UA", "2024-1-01 00:00:00", EARLY),
        (9, 2**62, "", "UA", "2024-01-01 00:00:00\n", EARLY),
        (10, 6, None, "UA", "0000-01-01 00:00:00", EARLY),
        (11, 7, None, "UA", "2023-02-29 00:00:00", EARLY),
        (12, 8, None, "UA", "2024-01-01 23:59:60", EARLY),
    ],
    "raw_products": [
        (1, 10, 'pen, "blue"\r\n\\', "office", 2.5),
        (2, 10, "pen2", "office", 9.0),
        (3, 11, "", None, 0.0),
        (4, 12, "ink", "office", -1.0),
        (5, 13, None, "Office", NAN),
        (6, None, "lost", "office", -2.0),
        (7, 14, "priceless", "art", INF),
    ],
    "raw_orders": [
        (1, 100, 1, "Completed", "2024-01-01 23:00:00", EARLY),
        (2, 101, 1, "completed", "2024-01-02 01:00:00", EARLY),
        (3, 102, 2, "COMPLETED", "2024-01-01 10:00:00", LATE),
        (4, 103, 3, "completed", "bad", EARLY),
        (5, 104, 99, "completed", "2024-01-03 00:00:00", EARLY),
        (6, 105, 1, "completed ", "2024-01-04 00:00:00", EARLY),
        (7, 106, 1, "completed", "2024-01-05 00:00:00", EARLY),
        (8, 106, None, "completed", "2024-01-05 00:00:00", LATE),
        (9, None, 1, None, None, LATE),
        (10, 103, 3, "returned", "2024-06-01 00:00:00", LATE),
        (11, 107, 4, "completed", "2023-12-31 00:00:00", LATE),
    ],
    "raw_order_items": [
        (1, 1, 100, 10, 2.0),
        (2, 2, 100, 11, 1.0),
        (3, 3, 102, 10, 4.0),
        (4, 4, 103, 12, 3.0),
        (5, 5, 103, 10, -5.0),
        (6, 6, 104, 10, 1.0),
        (7, 7, 999, 10, -1.0),
        (8, 8, 105, 10, 7.0),
        (9, 7, 100, 10, 1.0),
        (10, 9, 107, 13, NAN),
        (11, 10, 998, 99, 1.0),
        (12, None, 100, 10, 1.0),
        (13, 11, 106, 14, 0.5),
        (14, 12, 101, 99, 1.0),
    ],
}

QUERIES = [
    (shop_cleaning.clean_customers, shop_sql.CLEAN_CUSTOMERS),
    (shop_cleaning.clean_orders, shop_sql.CLEAN_ORDERS),
    (shop_cleaning.clean_products, shop_sql.CLEAN_PRODUCTS),
    (shop_cleaning.clean_order_items, shop_sql.CLEAN_ORDER_ITEMS),
    (shop_cleaning.order_quality_report, shop_sql.ORDER_QUALITY_REPORT),
    (shop_cleaning.orphan_rows, shop_sql.ORPHAN_ROWS),
    (shop_reports.customer_order_summary, shop_sql.CUSTOMER_ORDER_SUMMARY),
    (shop_reports.product_sales_summary, shop_sql.PRODUCT_SALES_SUMMARY),
    (shop_reports.daily_orders_summary, shop_sql.DAILY_ORDERS_SUMMARY),
    (shop_reports.customer_value_ranking, shop_sql.CUSTOMER_VALUE_RANKING),
    (shop_reports.category_sales, shop_sql.CATEGORY_SALES),
    (shop_reports.country_sales, shop_sql.COUNTRY_SALES),
    (shop_reports.period_orders_summary, shop_sql.PERIOD_ORDERS_SUMMARY),
    (shop_reports.order_status_shares, shop_sql.ORDER_STATUS_SHARES),
    (shop_reports.customer_signups, shop_sql.CUSTOMER_SIGNUPS),
    (shop_reports.customer_retention, shop_sql.CUSTOMER_RETENTION),
    (shop_load.order_etl, shop_sql.ROWS_LOADED),
    (shop_load.order_lines_table, shop_sql.ORDER_LINES),
    (shop_load.orders_merge_delivery, shop_sql.MERGED_ORDER_VERSIONS),
]
parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **EDGE_CASE_TABLES)


@parametrize_queries
def test_query_matches_sql(spark, small, query, sql):
    assert_matches_sql(query(spark, small), small, sql)


@parametrize_queries
def test_query_matches_sql_on_edge_cases_with_salted_joins(
    spark, odd, no_broadcast, query, sql
):
    assert_matches_sql(query(spark, odd), odd, sql)


def test_customer_summary_matches_expected_values(spark, odd):
    assert_rows(
        shop_reports.customer_order_summary(spark, odd),
        [
            (
                1,
                "new@x.example",
                "UA",
                2,
                3.0,
                5.0,
                datetime(2024, 1, 1, 23),
                datetime(2024, 1, 2, 1),
                0,
            ),
            (3, "undated@x.example", "", 1, 3.0, 0.0, None, None, None),
        ],
    )


def test_quality_report_matches_expected_values(spark, odd):
    report = {}
    for table, rule, row_count in sorted_rows(
        shop_cleaning.order_quality_report(spark, odd)
    ):
        report.setdefault(table, {})[rule] = row_count
    common = {"duplicate_key": 1, "missing_id": 1}
    assert report == {
        "customers": {"rows_in": 12, "duplicate_key": 2, "missing_id": 1, "rows_out": 9}
        | {"invalid_email": 3, "missing_email": 6, "invalid_date": 6},
        "products": {"rows_in": 7, **common, "negative_price": 1, "rows_out": 5},
        "orders": {"rows_in": 11, "duplicate_key": 2, "missing_id": 2, "rows_out": 6}
        | {"orphan_customer": 1, "invalid_date": 1, "invalid_status": 1},
        "order_items": {
            "rows_in": 14,
            **common,
            "orphan_order": 2,
            "orphan_product": 1,
            "rows_out": 9,
        }
        | {"negative_quantity": 1},
    }


def test_retention_matches_expected_values(spark, tmp_path):
    purchases = [
        (1, "2023-12-31 23:59:59"),
        (1, "2024-01-01 00:00:00"),
        (1, "2024-01-20 08:00:00"),
        (3, "bad"),
    ]
    purchases += [
        (2, "2023-12-01 00:00:00"),
        (3, "2023-12-05 00:00:00"),
        (3, "2024-03-05 00:00:00"),
    ]
    orders = [
        (i, i, customer_id, "completed", created_at)
        for i, (customer_id, created_at) in enumerate(purchases)
    ]
    returned_order = (99, 99, 2, "returned", "2023-01-01 00:00:00")
    folder = write_tables(
        tmp_path,
        raw_orders=[*orders, returned_order],
        raw_customers=[(n, n) for n in (1, 2, 3)],
    )
    months = [(0, 3, 3, 1.0, 1), (1, 3, 1, 1 / 3, 1), (3, 3, 1, 1 / 3, 1)]
    assert_rows(
        shop_reports.customer_retention(spark, folder),
        [(date(2023, 12, 1), *month) for month in months],
    )


def test_incomplete_customers_and_products_can_be_kept(spark, odd):
    shop = Shop.read(spark, odd)
    assert [
        row[0]
        for row in sorted_rows(
            shop_reports.sales_per_customer(shop, keep_incomplete=True)
        )
    ] == [1, 2, 3, 4]
    assert [
        row[0]
        for row in sorted_rows(
            shop_reports.sales_per_product(shop, keep_incomplete=True)
        )
    ] == [10, 11, 12, 13]


def test_cascade_drops_items_of_dropped_orders(spark, odd):
    raw_dfs = {table: read_table(spark, odd, f"raw_{table}") for table in TABLES}
    default_ids = {
        row[0] for row in sorted_rows(Shop.from_raw(raw_dfs).cleaned("order_items"))
    }
    cascade_ids = {
        row[0]
        for row in sorted_rows(
            Shop.from_raw(raw_dfs, CleaningOptions(cascade=True)).cleaned("order_items")
        )
    }
    assert default_ids - cascade_ids == {6, 11}


def test_approx_order_count_is_within_tolerance(spark, small):
    exact_sql = "SELECT product_id, count(*), count(DISTINCT order_id) FROM raw_order_items WHERE product_id IS NOT NULL"
    expected = sorted_rows(run_sql(small, f"{exact_sql} GROUP BY 1"))
    actual = sorted_rows(shop_reports.product_orders_approx(spark, small))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        abs(a[2] - e[2]) <= max(2, 0.05 * e[2])
        for a, e in zip(actual, expected, strict=True)
    )


def test_approx_order_count_ignores_duplicates_and_row_order(spark, tmp_path):
    estimates = set()
    for num_rows, num_files in ((50_000, 1), (130_000, 1), (130_000, 5)):
        items_df = spark.range(num_rows, 0, -1, num_files).selectExpr(
            "id % 50000 AS order_id", "1L AS product_id"
        )
        items_df.write.parquet(
            f"{tmp_path}/{num_rows}-{num_files}/raw_order_items.parquet"
        )
        estimates.add(
            shop_reports.product_orders_approx(
                spark, f"{tmp_path}/{num_rows}-{num_files}"
            ).first()["approx_orders"]
        )
    assert list(estimates) == [pytest.approx(50_000, rel=0.05)]


def test_approx_order_count_is_zero_for_product_without_orders(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        raw_order_items=[(1, 1, None, 5), (2, 2, 7, 6), (3, 3, 7, 6), (4, 4, 7, None)],
    )
    assert_rows(
        shop_reports.product_orders_approx(spark, folder), [(5, 1, 0), (6, 2, 1)]
    )


def export(spark, folder, target):
    for table in TABLES:
        write_csv(read_table(spark, folder, f"raw_{table}"), f"{target}/raw_{table}")
    return str(target)


def test_load_overwrites_existing_tables(spark, tiny, odd, tmp_path, caplog):
    target = str(tmp_path / "tables")
    shop_load.load_shop(spark, export(spark, tiny, tmp_path / "first"), target)
    with caplog.at_level("INFO", logger="tidemill"):
        counts_df = shop_load.load_shop(
            spark, export(spark, odd, tmp_path / "second"), target
        )
    for name, sql in shop_sql.LOADED_TABLES.items():
        assert_matches_sql(spark.read.parquet(f"{target}/{name}"), odd, sql)
    assert_matches_sql(counts_df, odd, shop_sql.ROWS_LOADED)
    assert "orphan_product" in caplog.text


def test_loads_plain_csv_with_custom_timestamp_format(spark, tmp_path):
    # The email address is synthetic.
    csv_files = {
        "raw_customers/a.csv": "Email,customer_id,x,country,created_at\r\na@x.example,1,,UA,10/03/2024 02:30\r\n,1,,,",
        "raw_orders/a.csv": "order_id,customer_id,order_status,created_at\n7,1,completed,11/03/2024 09:00\n",
        "raw_products/b.csv": "product_id,product_name,category,price\n5,later file and longer,,9\n",
        "raw_products/a.csv": "product_id,product_name,category,price\n5,pen,,2\n5,later line,,8\n",
        "raw_order_items/a.csv": "order_item_id,order_id,product_id,quantity\n1,7,5,3\n1,7,5,4\n2,7,5,many\n",
    }
    for name, text in csv_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    store = FolderStore(spark, f"{tmp_path}/tables")
    options = CleaningOptions("dd/MM/yyyy HH:mm", undated_wins=False)
    paths = {
        table: f"{tmp_path}/raw_{table}" + "/a.csv" * (table != "products")
        for table in TABLES
    }
    shop_load.load_shop(spark, paths, store, options, multiline=["customers"])
    assert_rows(
        store.read("customers"),
        [(1, "a@x.example", "UA", datetime(2024, 3, 10, 2, 30))],
    )
    assert_rows(store.read("daily_orders"), [(date(2024, 3, 11), 1, 3.0, 6.0)])


def test_merges_small_batch_into_large_table(spark, odd, monkeypatch):
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: len(df.columns) == 1)
    assert_matches_sql(
        shop_load.orders_merge_delivery(spark, odd), odd, shop_sql.MERGED_ORDER_VERSIONS
    )


def test_upsert_orders_is_idempotent(spark, odd, tmp_path):
    store = LogStore(spark, str(tmp_path))
    raw_df = read_table(spark, odd, "raw_orders")
    shop_load.initialise_order_versions(raw_df.where(raw_df.loaded_on == EARLY), store)
    first_run = sorted_rows(
        shop_load.upsert_orders(raw_df.where(raw_df.loaded_on == LATE), store)
    )
    assert {row[0]: row[-1] for row in first_run if row[-1] != "kept"} == {
        102: "inserted",
        106: "updated",
        107: "inserted",
    }
    second_run = sorted_rows(
        shop_load.upsert_orders(raw_df.where(raw_df.loaded_on == LATE), store)
    )
    assert second_run == [(*row[:-1], "kept") for row in first_run]
    assert sorted_rows(store.read(shop_load.ORDER_VERSIONS)) == [
        row[:-1] for row in first_run
    ]


def test_full_load_writes_fewer_bytes_than_order_items_csv(spark, tmp_path):
    items = [(10**12 + i, 10**12 + i, 100, 10, 1.0) for i in range(50_000)]
    folder = write_tables(tmp_path, **EDGE_CASE_TABLES | {"raw_order_items": items})
    with traffic(spark) as io_metrics:
        counts_df = shop_load.order_etl(spark, folder)
    assert_matches_sql(counts_df, folder, shop_sql.ROWS_LOADED)
    assert (
        0 < io_metrics["written"] < sum(len(",".join(map(str, item))) for item in items)
    )
