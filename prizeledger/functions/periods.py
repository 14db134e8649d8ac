"""Date ranges. Bounds are literals, so date filters are pushed down to the Parquet scan."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import trunc

from prizeledger.functions.columns import ColumnOrName, column


@dataclass(frozen=True)
class Period:
    """A date range with inclusive bounds."""

    first: date
    last: date

    @classmethod
    def through(cls, end_date: date, days: int) -> Period:
        """Return the period of ``days`` days ending on ``end_date``, inclusive."""
        return cls(end_date - timedelta(days - 1), end_date)

    @classmethod
    def before(cls, cutoff_date: date, days: int) -> Period:
        """Return the period of ``days`` days ending the day before ``cutoff_date``."""
        return cls.through(cutoff_date - timedelta(1), days)

    def earlier_by(self, days: int) -> Period:
        """Return this period shifted back by ``days`` days."""
        return Period(self.first - timedelta(days), self.last - timedelta(days))

    def previous(self) -> Period:
        """Return the immediately preceding period of the same length."""
        return self.earlier_by((self.last - self.first).days + 1)

    def holds(self, date_col: ColumnOrName = "end_date") -> Column:
        """Return whether the date falls within this period."""
        return column(date_col).between(self.first, self.last)


def is_recent(date_col: ColumnOrName, as_of: date, days: int) -> Column:
    """Return whether the date is at most ``days`` days before ``as_of``. Later dates also match."""
    return column(date_col) >= as_of - timedelta(days)


def month_start(date_col: ColumnOrName = "end_date") -> Column:
    """Truncate the date to the first day of its month, aliased as ``month_start``."""
    return trunc(date_col, "month").alias("month_start")
