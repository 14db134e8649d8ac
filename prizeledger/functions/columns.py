"""Helpers for accepting either a column or a column name, as Spark's built-in functions do."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value
