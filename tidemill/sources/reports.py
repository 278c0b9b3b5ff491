"""Parse delimited tables embedded in report files between a preamble and a footer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    col,
    get,
    greatest,
    lit,
    posexplode,
    transform,
)

from tidemill.functions.text import csv_fields, split_lines, unquote


def scan_reports(
    files_df: DataFrame,
    text: str,
    columns: Mapping[str, int | str],
    *,
    preamble: int = 0,
    footer: int = 0,
) -> DataFrame:
    """Return one row per non-empty line between each file's header and footer, with a 1-based ``position``.

    The header is the line after the ``preamble``. ``columns`` maps each output column to a 0-based field index or
    to a header name, which is resolved per file. Values are strings, or null if empty or missing.
    The other columns of ``files_df`` are passed through. Files are parsed in the reading task, without a shuffle.
    """
    other_cols = [name for name in files_df.columns if name != text]
    lines = col("_lines")
    body = F.slice(
        lines,
        preamble + 2,
        greatest(array_size(lines) - (preamble + 1 + footer), lit(0)),
    )
    field_indices = (
        (
            lit(field)
            if isinstance(field, int)
            else array_position("_titles", field).cast("int") - 1
        )
        for field in columns.values()
    )
    return (
        files_df.select(*other_cols, split_lines(col(text)).alias("_lines"))
        .select(
            *other_cols,
            transform(csv_fields(get(lines, preamble)), unquote).alias("_titles"),
            array_remove(body, "").alias("_body"),
        )
        .select(*other_cols, "_body", array(*field_indices).alias("_wanted"))
        # Split inside the generator so downstream filters do not repeat the split for each field they reference.
        .select(
            *other_cols,
            "_wanted",
            posexplode(transform("_body", csv_fields)).alias("position", "_fields"),
        )
        .select(
            *other_cols,
            (col("position") + 1).alias("position"),
            *(
                unquote(get("_fields", get("_wanted", index))).alias(name)
                for index, name in enumerate(columns)
            ),
        )
    )
