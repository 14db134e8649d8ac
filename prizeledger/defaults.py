"""Default business settings. Jobs accept these as parameters, so they can be overridden."""

from datetime import date
from decimal import Decimal

# Reports use a fixed as-of date instead of the system clock, so reruns are reproducible.
AS_OF = date(2025, 9, 7)
TRAILING_DAYS = 365
PERIOD_DAYS = 180
TOP_COUNTRIES = 5

# Maximum deviation of a tournament's payouts from its published pool, as a fraction of the pool.
TOLERANCE = Decimal("0.05")
