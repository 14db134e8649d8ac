"""Money arithmetic. Amounts stay decimal; only ratios become doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    signum,
    try_divide,
    when,
)

from prizeledger.defaults import TOLERANCE
from prizeledger.functions.columns import ColumnOrName, column
from prizeledger.schemas import MONEY, MONEY_SUM


def total(amount: ColumnOrName = "prize_usd", where: Column | None = None) -> Column:
    """Aggregate: sum the amounts that satisfy ``where``. Null if there are no values to sum."""
    filtered_amount = column(amount) if where is None else when(where, column(amount))
    return F.sum(filtered_amount).cast(MONEY_SUM)


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def null_if_zero(amount: ColumnOrName = "prize_usd") -> Column:
    """Replace a zero amount with null, since a zero prize means that none was published."""
    return when(column(amount) != 0, column(amount))


def money_difference(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return ``current - previous``, cast to ``MONEY_SUM``."""
    return (column(current) - column(previous)).cast(MONEY_SUM)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert the amount to whole cents, which a double represents exactly."""
    return (column(amount) * 100).cast("double")


def money_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two amounts, or return null for a zero divisor. Uses cents so equal ratios match."""
    return try_divide(to_cents(numerator), to_cents(denominator))


def record_prize_amount() -> Column:
    """Return a result record's payout: ``prize_usd`` unless null or 0, else ``prize``, else 0."""
    return coalesce(null_if_zero("prize_usd"), "prize", lit(0)).cast(MONEY)


def equal_share(amount: ColumnOrName, headcount: ColumnOrName) -> Column:
    """Split the amount evenly, rounding HALF_UP to cents. Null if ``headcount`` is 0 or null."""
    return try_divide(amount, headcount).cast(MONEY)


def weighted_share(
    amount: str, member_count: str, headcount: str, weight: str, total_weight: str
) -> Column:
    """Return ``amount * member_count / headcount * weight / total_weight``, rounded once (HALF_UP)."""

    def to_integral(value: Column) -> Column:
        return value.cast("decimal(38, 0)")

    numerator = (
        to_integral(F.abs(amount) * 100)
        * col(member_count)
        * to_integral(col(weight) * 100)
    )
    denominator = col(headcount) * to_integral(col(total_weight) * 100)
    share_cents = call_function("div", 2 * numerator + denominator, 2 * denominator)
    return (signum(amount).cast("int") * share_cents * Decimal("0.01")).cast(MONEY)


def exceeds_pool_tolerance(
    paid: ColumnOrName, pool: ColumnOrName, tolerance: Decimal | float = TOLERANCE
) -> Column:
    """Return whether ``paid`` deviates from ``pool`` by strictly more than the relative tolerance.

    Uses decimal arithmetic. Returns false, never null, if either value is null or the pool is zero.
    """
    paid, pool = column(paid), column(pool)
    max_deviation = F.abs(pool) * lit(Decimal(str(tolerance)))
    return coalesce((pool != 0) & (F.abs(paid - pool) > max_deviation), lit(False))


def recon_status(
    paid: ColumnOrName, pool: ColumnOrName, tolerance: Decimal | float = TOLERANCE
) -> Column:
    """Return the reconciliation status: 'unchecked' (no payouts or no pool), 'flagged' or 'ok'."""
    return (
        when(isnull(paid) | null_if_zero(pool).isNull(), "unchecked")
        .when(exceeds_pool_tolerance(paid, pool, tolerance), "flagged")
        .otherwise("ok")
    )
