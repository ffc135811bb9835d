"""Strict line-by-line parsing of CSV exports, with a rejection reason for each invalid line.

Spark's CSV reader repairs stray quotes, accepts numbers such as "1d" or "NaN", and cannot report
which line or field is invalid. Validation here uses column expressions instead, so it works in
both batch and streaming queries. A lines DataFrame has the columns ``line_id``, ``file_name``,
``line_no`` and ``line_text``; line 1 of each file is its header.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from tablewright.functions.columns import quote_identifiers
from tablewright.operators.joins import join_small
from tablewright.operators.ordering import with_presorted_row_number

_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"

# Fast-path patterns for each supported type: values that are non-empty and too short to overflow.
_PLAIN_VALUE = {
    "string": r'[^",]++|"(?:[^"]++|"")++"',
    "long": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,300}+(?:\.[0-9]++)?",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder as numbered lines. Large files are read in parallel."""
    raw_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        "_metadata.file_block_start",
        col("value").alias("line_text"),
    )
    lines = with_presorted_row_number(
        raw_df, ["file_name", "file_block_start"], "line_id"
    )
    file_offsets = lines.groupBy("file_name").agg(
        (F.min("line_id") - 1).alias("lines_before")
    )
    line_no = (col("line_id") - col("lines_before")).alias("line_no")
    joined_df = join_small(lines, file_offsets, "file_name", spread_by="line_id")
    return joined_df.select("line_id", "file_name", line_no, "line_text")


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the fields of ``schema`` (string, long or double) and a ``fault`` column, null if valid.

    Non-nullable fields are required. ``fault`` holds the first applicable error of ``bad_shape``,
    ``missing_required`` and ``bad_number``, with the leftmost affected field. Most lines match a
    single fast-path regex, are flagged as ``plain``, and skip all other validation.
    """
    line = col("line_text")
    is_plain = col("plain")
    cells = col("cells")
    is_well_formed = is_plain | line.rlike(
        _build_line_pattern([f"(?:{_FIELD})"] * len(schema))
    )
    typed_columns = [
        when(cells[index] != "", cells[index].try_cast(field.dataType)).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]
    error = when(~is_plain, _find_first_error(cells, schema)).alias("fault")
    return (
        lines.withColumn("plain", line.rlike(_build_plain_line_pattern(schema)))
        # explode() stops downstream filters from re-splitting the line for each field they test.
        .withColumn(
            "cells", explode(array(when(is_well_formed, _split_fields(line))))
        ).select(*lines.columns, *typed_columns, "plain", error)
    )


def select_valid_rows(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Return the valid lines as typed rows, with their source line ID and file name."""
    return parsed.filter(_is_valid()).select(
        "line_id", "file_name", *quote_identifiers(schema.names)
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, rejection reason and invalid column."""
    return parsed.filter(_is_rejected()).select(
        "line_id",
        "file_name",
        "line_no",
        "fault.reason",
        "fault.column_name",
        "line_text",
    )


def tally_by_file(parsed: DataFrame) -> DataFrame:
    """Count loaded and rejected lines per file, including header-only files."""
    return parsed.groupBy("file_name").agg(
        count_if(_is_valid()).alias("loaded_rows"),
        count_if(_is_rejected()).alias("rejected_rows"),
    )


def _is_valid() -> Column:
    return expr("line_no != 1 AND fault IS NULL")


def _is_rejected() -> Column:
    """Match rejected lines. ``NOT plain`` lets Spark drop fast-path lines before splitting them."""
    return expr("line_no != 1 AND NOT plain AND fault IS NOT NULL")


def _build_line_pattern(field_patterns: Iterable[str]) -> str:
    return rf"\A{','.join(field_patterns)}\z"


def _build_plain_line_pattern(schema: StructType) -> str:
    return _build_line_pattern(
        f"(?:{_PLAIN_VALUE[field.dataType.typeName()]}){'?' if field.nullable else ''}"
        for field in schema
    )


def _split_fields(line: Column) -> Column:
    """Split a well-formed line into unquoted fields."""

    def unquote(cell: Column) -> Column:
        inner = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), inner).otherwise(cell)

    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(line.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(line, ",")
    )


def _find_first_error(cells: Column, schema: StructType) -> Column:
    required = lit([not field.nullable for field in schema])
    type_names = lit([field.dataType.typeName() for field in schema])
    missing = zip_with(
        cells, required, lambda text, is_required: is_required & (text == "")
    )

    def build_error(reason: str, column_name: Column) -> Column:
        return struct(lit(reason).alias("reason"), column_name.alias("column_name"))

    def find_leftmost_error(reason: str, error_flags: Column) -> Column:
        pos = array_position(error_flags, True).cast("int")
        return when(pos > 0, build_error(reason, element_at(lit(schema.names), pos)))

    return coalesce(
        when(cells.isNull(), build_error("bad_shape", lit(None).cast("string"))),
        find_leftmost_error("missing_required", missing),
        find_leftmost_error(
            "bad_number", zip_with(cells, type_names, _is_invalid_number)
        ),
    )


def _is_invalid_number(text: Column, type_name: Column) -> Column:
    is_long = text.rlike(_INTEGER) & text.try_cast("long").isNotNull()
    is_double = text.rlike(_DECIMAL) & (F.abs(text.try_cast("double")) < float("inf"))
    return (text != "") & (
        (type_name == "long") & ~is_long | (type_name == "double") & ~is_double
    )
