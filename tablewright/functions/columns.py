"""Helpers for data-derived column names and literals, such as ``City_St. Mary`` or a vocabulary."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quote_identifier(name))


def array_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a large list, avoiding the per-element JVM calls of ``lit``."""
    return from_json(lit(json.dumps(value)), data_type)
