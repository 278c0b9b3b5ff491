import random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    sorted_rows,
    settings,
    write_tables,
)
from tests.test_shop import EDGE_CASE_TABLES
from tidemill.operators import joins
from tidemill.plans import shop_sql
from tidemill.plans.shop_cleaning import Shop
from tidemill.sources.log_store import LogStore
from tidemill.streaming import shop
from tidemill.streaming.replay import read_parquet_stream
from tidemill.streaming.totals import RunningTotals
from tidemill.workspace import create_small_dataframe

QUERIES = [
    (shop.customers_stream_upsert, shop_sql.CUSTOMERS_WITH_VERSIONS),
    (shop.daily_orders_stream, shop_sql.DAILY_ORDERS_SUMMARY),
    (shop.product_sales_stream, shop_sql.PRODUCT_SALES_SUMMARY),
]

JOBS = {
    "raw_customers": (
        lambda stream, _, store: shop.maintain_customers(stream, store),
        lambda store: store.read("customers"),
        shop_sql.CUSTOMERS_WITH_VERSIONS,
    ),
    "raw_orders": (
        shop.maintain_daily_orders,
        lambda store: shop.daily_totals(store).read(),
        shop_sql.DAILY_ORDERS_SUMMARY,
    ),
    "raw_order_items": (
        shop.maintain_product_sales,
        lambda store: shop.product_totals(store).read().drop("items"),
        shop_sql.PRODUCT_SALES_SUMMARY,
    ),
}


class FailingStore(LogStore):
    """A store that raises in the second micro-batch, just before or just after the batch's final write."""

    def __init__(self, spark, root, after_write):
        super().__init__(spark, root)
        self.after_write = after_write

    def upsert(self, name, changes, key, batch_id=None):
        if batch_id != 1 or self.after_write:
            super().upsert(name, changes, key, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped for the test")


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_stream_matches_batch(spark, small, query, sql):
    assert_matches_sql(query(spark, small), small, sql)


@pytest.mark.parametrize(("query", "sql"), QUERIES[1:], ids=["daily", "products"])
def test_stream_matches_batch_when_only_micro_batches_can_be_broadcast(
    spark, tiny, monkeypatch, query, sql
):
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: len(df.columns) == 1)
    assert_matches_sql(query(spark, tiny), tiny, sql)


@pytest.mark.parametrize("table", JOBS)
@pytest.mark.parametrize(("reverse", "after_write"), [(False, False), (True, True)])
def test_result_is_independent_of_arrival_order_and_restarts(
    spark, tmp_path, table, reverse, after_write
):
    folder = write_tables(tmp_path / "tables", **EDGE_CASE_TABLES)
    rows = EDGE_CASE_TABLES[table]
    batches = [rows[:1] + rows[4:7], rows[1:4], rows[7:]]
    start_query, read_result, sql = JOBS[table]

    def run_stream(store):
        stream = read_parquet_stream(
            spark, f"{tmp_path}/inbox/*", table, files_per_batch=1
        )
        start_query(stream, Shop.read(spark, folder), store).awaitTermination()

    for batch_id, batch in enumerate(batches[::-1] if reverse else batches):
        write_tables(
            tmp_path / "inbox" / str(batch_id),
            **{table: random.Random(batch_id).sample(batch, len(batch))},
        )
        if batch_id == 1:
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                run_stream(FailingStore(spark, f"{tmp_path}/store", after_write))
        else:
            run_stream(LogStore(spark, f"{tmp_path}/store"))
    assert_matches_sql(read_result(LogStore(spark, f"{tmp_path}/store")), folder, sql)


def test_stream_rejects_table_written_by_another_job(spark, tmp_path):
    store = LogStore(spark, f"{tmp_path}/store")
    store.replace("customers", spark.range(1))
    with pytest.raises(FileExistsError):
        shop.maintain_customers(
            read_parquet_stream(
                spark, str(tmp_path), "raw_customers", files_per_batch=1
            ),
            store,
        )


def test_retracted_values_do_not_affect_running_totals(spark, tmp_path):
    totals = RunningTotals(LogStore(spark, str(tmp_path)), "t", "g", ("v",), "n")
    retracted = [1e300, INF, NAN, 123456.789, None, 5e-324]
    for batch_id, changes in enumerate(
        ([(1, v) for v in (0.1, 1e-12, 0.0, *retracted)], [(-1, v) for v in retracted])
    ):
        totals.update(
            create_small_dataframe(
                spark,
                [(7, *change) for change in changes],
                "g int, sign bigint, v double",
            ),
            batch_id,
        )
    assert_rows(totals.read(), [(7, 3, 0.1 + 1e-12)], 1e-16)


def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path):
    class CountingStore(LogStore):
        def read(self, name, before=None):
            df = super().read(name, before)
            rows_read.append(
                sum(
                    pq.read_metadata(urlparse(file).path).num_rows
                    for file in df.inputFiles()
                )
            )
            return df

    rows_read = []
    store = CountingStore(spark, f"{tmp_path}/store", compact_after=3)
    folder = write_tables(tmp_path / "tables", **EDGE_CASE_TABLES)
    for batch_id in range(30):
        # Add new items for one product, plus a row with a lower line number that supersedes the first item.
        items = [
            (n, n, 100, 10, 1.0) for n in range(2048 * batch_id, 2048 * (batch_id + 1))
        ]
        write_tables(
            tmp_path / "inbox" / str(batch_id),
            raw_order_items=[*items, (-1 - batch_id, 0, 100, 11, float(batch_id))],
        )
    with settings(spark, shuffle_partitions=2):
        stream = read_parquet_stream(
            spark, f"{tmp_path}/inbox/*", "raw_order_items", files_per_batch=1
        )
        query = shop.maintain_product_sales(stream, Shop.read(spark, folder), store)
        query.awaitTermination()
    states = [progress.stateOperators[0] for progress in query.recentProgress]
    assert (
        len(states) == 30
        and states[-1].numRowsTotal == 60
        and max(state.numRowsUpdated for state in states) == 3
    )
    lookups = [state.customMetrics["rocksdbGetCount"] for state in states]
    assert max(lookups[15:]) <= max(lookups[:5]) and max(rows_read) <= 16
    assert sorted_rows(shop.product_totals(store).read().drop("product_name")) == [
        (10, 61_439, 61_439.0, 61_439 * 2.5),
        (11, 1, 29.0, 0.0),
    ]
