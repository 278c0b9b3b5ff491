"""Read and write CSV in the RFC 4180 dialect: header row, double-quoted fields, and quotes escaped by doubling."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tidemill.functions.arrays import has_nulls
from tidemill.operators.ordering import number_rows
from tidemill.workspace import materialize

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files cannot be split across tasks, so limit their size.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, output_dir: str, compression: str | None = None) -> None:
    """Write ``df`` as CSV to a new directory. Nulls are written as empty fields and empty strings as ``""``."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        output_dir, compression=compression
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None,
    *,
    optional: Collection[str] = (),
    position: str | None = None,
    multiline: bool = True,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read CSV files that share the same header. Values that cannot be parsed as their type become null.

    Schema columns are matched by name, ignoring order and case, and extra columns are dropped. A missing column
    raises an error unless it is ``optional`` (filled with null) or the ``position`` column (filled with 1-based row
    numbers, ordered by file name and line). Without a ``schema``, types are inferred in an extra pass.

    Disable ``multiline`` when no field can contain a line break, so that large files can be split across tasks.
    ``keep_empty_text`` reads ``""`` as an empty string rather than null.
    """
    reader = spark.read.options(
        **CSV_OPTIONS,
        multiLine=multiline,
        enforceSchema=False,
        inferSchema=schema is None,
    )
    if keep_empty_text:
        # Spark reads every field equal to nullValue as null, so use a non-empty sentinel.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    if schema is None:
        return reader.csv(path)

    header = [name.lower() for name in reader.csv(path).columns]
    column_types = {
        field.name.lower(): field.dataType for field in StructType.fromDDL(schema)
    }
    missing_cols = set(column_types) - set(header)
    if missing_required := missing_cols - {*optional, position}:
        raise ValueError(f"{path} lacks the columns {sorted(missing_required)}")
    df = reader.csv(
        path,
        StructType(
            [StructField(name, column_types.get(name, StringType())) for name in header]
        ),
    )
    df = df.withColumns(
        {name: lit(None).cast(column_types[name]) for name in missing_cols}
    )
    if position in missing_cols:
        sort_key = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        df = number_rows(
            materialize(df.withColumn("_place", sort_key)),
            ["_place"],
            position,
            start=1,
        )
    return df.select(*column_types)


def _element_names(vector_col: str, width: int) -> list[str]:
    return [f"{vector_col}_{index}" for index in range(width)]


def _to_csv_line(scalar_cols: list[str], vector_col: str) -> Column:
    elements = coalesce(col(vector_col).cast("array<string>"), array())
    return array_join(
        concat(array(*(col(name).cast("string") for name in scalar_cols)), elements),
        ",",
        "",
    )


def write_vector_csv(
    df: DataFrame, vector_col: str, width: int, output_dir: str
) -> None:
    """Write numeric columns followed by one field per element of ``vector_col``, without padding or truncating."""
    scalar_cols = [name for name in df.columns if name != vector_col]
    lines_df = df.select(
        _to_csv_line(scalar_cols, vector_col).alias(
            ",".join([*scalar_cols, *_element_names(vector_col, width)])
        )
    )
    # Each preformatted line is written as a single field; a tab separator stops its commas from triggering quoting.
    lines_df.write.options(header=True, sep="\t").csv(output_dir)


def read_vector_csv(
    spark: SparkSession,
    path: str,
    scalar_schema: str,
    vector_col: str,
    element_type: str,
    width: int,
) -> DataFrame:
    """Read a wide CSV, collecting the ``width`` fields after the ``scalar_schema`` columns into ``vector_col``.

    A line with the wrong field count, or with an empty or unparsable element, is never padded or truncated: its
    vector is null and ``malformed_line`` holds its text.
    """
    element_cols = _element_names(vector_col, width)
    schema = ", ".join(
        [
            scalar_schema,
            *(f"{name} {element_type}" for name in element_cols),
            "malformed_line string",
        ]
    )
    wide_df = spark.read.options(
        **CSV_OPTIONS, columnNameOfCorruptRecord="malformed_line"
    ).csv(path, schema=schema)
    scalar_cols = wide_df.columns[: -width - 1]
    vectors_df = wide_df.selectExpr(
        *scalar_cols,
        f"array({', '.join(element_cols)}) AS {vector_col}",
        "malformed_line",
    )
    incomplete_line = when(
        has_nulls(col(vector_col)), _to_csv_line(scalar_cols, vector_col)
    )
    flagged_df = vectors_df.withColumn(
        "malformed_line", coalesce("malformed_line", incomplete_line)
    )
    return flagged_df.withColumn(
        vector_col, when(col("malformed_line").isNull(), col(vector_col))
    )
