"""Small helpers for building expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def sql_number(value: float | None) -> str:
    """Return an exact BIGINT or DOUBLE SQL literal. A bare ``2.4`` would be parsed as DECIMAL."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if isinstance(value, int):
        return f"({value}L)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"DOUBLE('{value}')"


def sql_array_literal(values: Iterable[float | None]) -> str:
    """Return a SQL array of exact numeric literals."""
    return f"array({', '.join(map(sql_number, values))})"


def sql_string_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it may contain any character."""
    return "`" + name.replace("`", "``") + "`"
