"""Output table stores, backed by a Parquet directory or an existing database.

In both, readers never see a partial write or a mix of two versions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tidemill.workspace import resolve_hadoop_path, materialize, new_temp_path


class TableStore(Protocol):
    """Interface for reading and overwriting tables by name."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table."""

    def read(self, name: str) -> DataFrame:
        """Read the current version of the table."""


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a new Parquet table, adding a ``_SUCCESS`` marker on completion."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path
    )


class FolderStore:
    """Plain Parquet tables at ``<root>/<name>``, readable by any Parquet reader. Supports one writer at a time.

    A new version is written to a staging directory and renamed into place when complete. The previous version is
    archived under ``<root>/_superseded``. If a job fails between the two renames, :meth:`read` falls back to it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, lambda path: write_parquet(df, path))
        )

    def publish(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` to create a staging directory, swap it in as ``name``, and return the published path.

        Refuses to overwrite a directory that this store did not publish.
        """
        path = f"{self.root}/{name}"
        staging_path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex}"
        file_system, ownership_marker = resolve_hadoop_path(
            self.spark, f"{self.root}/_published/{name}"
        )
        target_exists = self._exists(path)
        if target_exists and not file_system.exists(ownership_marker):
            raise FileExistsError(f"{path} was not written by this store")
        write_fn(staging_path)
        file_system.mkdirs(ownership_marker)
        if target_exists:
            self.set_aside(name, path)
        self._move(staging_path, path)
        self.spark.catalog.refreshByPath(path)
        return path

    def read(self, name: str) -> DataFrame:
        """Read the current version of the table."""
        path = f"{self.root}/{name}"
        versions = [path] if self._exists(path) else self.superseded(name)
        if not versions:
            raise FileNotFoundError(f"no table {name!r} in {self.root}")
        return self.spark.read.parquet(versions[-1])

    def superseded(self, name: str) -> list[str]:
        """List the paths of the table's previous versions, oldest first, for a retention job to remove."""
        return self.find(f"_superseded/{name}/[0-9]*")

    def set_aside(self, name: str, path: str) -> None:
        """Archive the directory ``path`` as the table's latest :meth:`superseded` version."""
        next_version = max(
            (
                int(directory.rpartition("/")[2]) + 1
                for directory in self.superseded(name)
            ),
            default=0,
        )
        self._move(path, f"{self.root}/_superseded/{name}/{next_version:010d}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under the root that match the glob ``pattern``."""
        file_system, glob = resolve_hadoop_path(self.spark, f"{self.root}/{pattern}")
        return sorted(
            status.getPath().toString() for status in file_system.globStatus(glob) or []
        )

    def _exists(self, path: str) -> bool:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
        return file_system.exists(hadoop_path)

    def _move(self, old_path: str, new_path: str) -> None:
        (file_system, source), (_, destination) = resolve_hadoop_path(
            self.spark, old_path
        ), resolve_hadoop_path(self.spark, new_path)
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(source, destination):
            raise OSError(f"could not rename {old_path} to {new_path}")


class DatabaseStore:
    """Tables in an existing database, accessed over JDBC. ``options`` are Spark's JDBC options.

    Rows are loaded into a staging table, which is validated by row count and swapped in within one transaction.
    The swap is atomic if the database supports transactional DDL, as PostgreSQL does.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.options = {"batchsize": "10000", "numPartitions": "16", **(options or {})}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a Parquet copy that downstream steps can read in parallel."""
        if not name.isidentifier():
            raise ValueError(f"not a table name: {name!r}")
        materialized_df = materialize(df)
        staging_table = f"{name}_staging"
        materialized_df.write.jdbc(
            self.url, staging_table, mode="overwrite", properties=self.options
        )
        self._swap(staging_table, name, materialized_df.count())
        return materialized_df

    def read(self, name: str) -> DataFrame:
        """Read the current version of the table."""
        return self.spark.read.jdbc(self.url, name, properties=self.options)

    def _swap(self, staging_table: str, name: str, expected_rows: int) -> None:
        jvm = self.spark._jvm
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JdbcOptionsInWrite(
            self.url, name, jvm.PythonUtils.toScalaMap(self.options)
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            target_exists = jdbc.JdbcUtils.tableExists(connection, options)
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            count_result = statement.executeQuery(
                f"SELECT COUNT(*) FROM {staging_table}"
            )
            count_result.next()
            # A task that is retried after committing inserts duplicate rows.
            if count_result.getLong(1) != expected_rows:
                raise RuntimeError(
                    f"{staging_table} does not hold the {expected_rows} rows sent; {name} is unchanged"
                )
            count_result.close()
            if target_exists:
                statement.executeUpdate(f"DROP TABLE {name}")
            statement.executeUpdate(_rename_statement(self.url, staging_table, name))
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def _rename_statement(url: str, old_name: str, new_name: str) -> str:
    if url.startswith(("jdbc:derby:", "jdbc:db2:")):
        return f"RENAME TABLE {old_name} TO {new_name}"
    return f"ALTER TABLE {old_name} RENAME TO {new_name}"


Target = str | TableStore | None


def create_temp_store(spark: SparkSession) -> FolderStore:
    """Create an empty store that lasts for the lifetime of the Spark application."""
    return FolderStore(spark, new_temp_path(spark, "tables"))


def open_store(spark: SparkSession, target: Target) -> TableStore:
    """Open the store for a JDBC URL or directory, or a temporary store for ``None``. A store is returned as is."""
    if not isinstance(target, str):
        return target or create_temp_store(spark)
    return (
        DatabaseStore(spark, target)
        if target.startswith("jdbc:")
        else FolderStore(spark, target)
    )
