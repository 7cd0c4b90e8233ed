"""Helpers for referencing columns by name and exploding expressions into rows."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Backtick-quote a column name for SQL, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column; return a Column unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def to_columns(values: Iterable[ColumnOrName]) -> list[Column]:
    """Apply `to_column` to each value."""
    return [to_column(value) for value in values]


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Emit one row for each mapping of output column name to expression or literal."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))
