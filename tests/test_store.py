import os
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, col, lit

from tests.support import assert_matches_sql, sorted_rows, run_sql
from tests.test_shop import export
from tidemill.plans import shop_sql
from tidemill.plans.shop_load import load_shop
from tidemill.sources.csv import read_csv
from tidemill.sources.log_store import LogStore
from tidemill.sources.store import DatabaseStore, FolderStore
from tidemill.workspace import (
    release_tables,
    materialize,
    materialize_result,
    get_checkpoint_dir,
    short_lived_tables,
)


@pytest.fixture
def store(spark, tmp_path):
    return LogStore(spark, str(tmp_path), compact_after=2)


@pytest.fixture
def database(spark, tmp_path):
    """Return the JDBC URL of an in-memory Derby database embedded in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


@pytest.mark.parametrize("kind", [FolderStore, LogStore])
def test_failed_write_preserves_existing_table(spark, tmp_path, kind):
    store = kind(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.replace("t", spark.range(3))
    with pytest.raises(PySparkException):
        store.replace("t", spark.range(100).where(assert_true(col("id") < 99).isNull()))
    assert sorted_rows(store.read("t")) == [(0,), (1,), (2,)]
    store.replace("t", store.read("t").where("id = 0"))
    assert sorted_rows(store.read("t")) == [(0,)]


def test_parquet_readers_see_only_current_version(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    for num_rows in (5, 3, 2):
        store.replace("t", spark.range(num_rows))
        assert (
            pq.read_table(tmp_path / "t").num_rows
            == spark.read.parquet(f"{tmp_path}/t").count()
            == num_rows
        )
    assert [spark.read.parquet(path).count() for path in store.superseded("t")] == [
        5,
        3,
    ]


def test_crash_between_renames_does_not_lose_data(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    store.replace("t", spark.range(3))
    store.set_aside("t", f"{tmp_path}/t")
    assert store.read("t").count() == 3
    assert store.replace("t", spark.range(1)).count() == store.read("t").count() == 1


def test_unmanaged_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "letter.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        FolderStore(spark, str(tmp_path)).replace("t", spark.range(1))
    assert (tmp_path / "t" / "letter.txt").read_text() == "mine"


def test_append_is_idempotent_per_batch_id(spark, store):
    for batch_id, start in ((0, 0), (1, 10), (1, 20)):
        store.append("t", spark.range(start, start + 1), batch_id)
    assert sorted_rows(store.read("t")) == [(0,), (10,)] and sorted_rows(
        store.read("t", before=1)
    ) == [(0,)]
    assert not store.exists("t", before=0)


def test_upserts_and_appends_are_compacted(spark, store):
    for batch_id in range(9):
        batch_df = spark.range(batch_id, batch_id + 2, numPartitions=1).withColumn(
            "v", lit(batch_id)
        )
        store.upsert("t", batch_df, "id")
        store.append("a", batch_df)
        assert sorted_rows(store.read("t")) == [
            (key, min(key, batch_id)) for key in range(batch_id + 2)
        ]
    assert (store.read("a").count(), store.read("a", before=8).count()) == (18, 16)
    for name in ("t", "a"):
        assert len(
            {file.rpartition("/")[0] for file in store.read(name).inputFiles()}
        ) == 2 and store.superseded(name)


def test_loads_shop_into_database(spark, tiny, database, tmp_path):
    DatabaseStore(spark, database).replace("orders", spark.range(5))
    assert_matches_sql(
        load_shop(spark, export(spark, tiny, tmp_path), database),
        tiny,
        shop_sql.ROWS_LOADED,
    )
    for name, sql in shop_sql.LOADED_TABLES.items():
        stored_df = DatabaseStore(spark, database).read(name)
        assert [row[0] for row in sorted_rows(stored_df)] == [
            row[0] for row in sorted_rows(run_sql(tiny, sql))
        ]


def test_duplicate_jdbc_write_leaves_target_table_unchanged(
    spark, database, monkeypatch
):
    store = DatabaseStore(spark, database)
    original_jdbc = DataFrameWriter.jdbc
    store.replace("t", spark.range(2))

    def write_twice(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    with pytest.raises(RuntimeError, match="unchanged"):
        store.replace("t", spark.range(5))
    assert sorted_rows(store.read("t")) == [(0,), (1,)]


def test_read_csv_with_crlf_line_endings_and_inferred_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'n,text\r\n1,"a, ""b"""\r\n2,\r\n')
    assert sorted_rows(read_csv(spark, str(tmp_path), None)) == [
        (1, 'a, "b"'),
        (2, None),
    ]


def test_read_csv_reports_missing_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n1\n")
    with pytest.raises(ValueError, match="price"):
        read_csv(spark, str(tmp_path), "n int, price double")


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with short_lived_tables(spark):
        scoped_df = materialize(spark.range(1))
    assert [
        os.path.exists(urlparse(df.inputFiles()[0]).path)
        for df in (outer_df, scoped_df)
    ] == [True, False]


def test_cleanup_deletes_only_released_intermediate_tables(spark, tmp_path):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(materialize(spark.range(2)))
        return intermediate_dfs[0].where("id = 1")

    result_df = materialize_result(spark, build_result)
    released_df = materialize(spark.range(1))
    external_df = FolderStore(spark, str(tmp_path)).replace("t", result_df)
    release_tables(released_df, external_df)
    exists = [
        os.path.exists(urlparse(df.inputFiles()[0]).path)
        for df in (intermediate_dfs[0], result_df, released_df, external_df)
    ]
    assert exists == [False, True, False, True] and sorted_rows(result_df) == [(1,)]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in materialize(spark.range(1)).inputFiles()[0]
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
