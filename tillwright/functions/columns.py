"""Helpers for referencing columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks from file headers."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return named(value) if isinstance(value, str) else value
