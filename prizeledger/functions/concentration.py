"""Metrics of prize concentration by country. All expect one row per group and country."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, try_divide, when

from prizeledger.functions.codes import is_known_country
from prizeledger.functions.money import to_cents, money_ratio, total


def known_country_prize() -> Column:
    """Return ``prize_usd``, or null if the country is unknown."""
    return when(is_known_country(), col("prize_usd"))


def country_place(partition_cols: Sequence[str], keep_ties: bool) -> Column:
    """Window: rank countries by descending prize within each partition, as ``country_place``.

    With ``keep_ties``, equal prizes share a rank, so a top five may contain more than five rows.
    """
    rank = F.rank() if keep_ties else row_number()
    window = Window.partitionBy(*partition_cols).orderBy(
        known_country_prize().desc_nulls_last()
    )
    return rank.over(window).alias("country_place")


def top_countries_prize(top_n: int) -> Column:
    """Aggregate: sum the prizes of known countries whose ``country_place`` is at most ``top_n``."""
    return total(known_country_prize(), where=col("country_place") <= top_n)


def top_countries_share(top_n: int) -> Column:
    """Aggregate: return ``top_countries_prize`` as a share of the total for known countries."""
    return money_ratio(top_countries_prize(top_n), total(known_country_prize()))


def herfindahl_index() -> Column:
    """Aggregate: sum the squared prize shares of known countries. Null if the total is zero."""
    sum_of_squares = F.sum(F.pow(to_cents(known_country_prize()), 2))
    return try_divide(sum_of_squares, F.pow(to_cents(total(known_country_prize())), 2))
