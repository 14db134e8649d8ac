"""Prize money by continent and by publisher region."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, trim, upper

from prizeledger.defaults import AS_OF, PERIOD_DAYS
from prizeledger.functions.codes import is_known_country
from prizeledger.functions.money import money_difference, zero_if_null, total
from prizeledger.functions.periods import Period
from prizeledger.functions.text import null_if_empty
from prizeledger.operators.measures import expand_grouping_sets
from prizeledger.operators.skew import get_first_row_per_key
from prizeledger.operators.views import filter_trailing_window

REGION_KINDS = ("continent", "publisher_region")

_GROUP_COLS = ["region_kind", "region_name", "scope", "game_id"]


def dim_region(country_regions: DataFrame) -> DataFrame:
    """Build the region dimension from the first row loaded for each country, excluding 'ZZ'.

    Blank region names become null.
    """
    normalized = country_regions.withColumn("country_code", upper(trim("country_code")))
    deduplicated = get_first_row_per_key(
        normalized.filter(is_known_country()), ["country_code"], ["row_seq"]
    )
    region_cols = [null_if_empty(trim(kind)).alias(kind) for kind in REGION_KINDS]
    return deduplicated.select("country_code", *region_cols)


def macro_region_totals(
    fact: DataFrame, regions: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute trailing-window prize totals, tournament and country counts, and velocity by region.

    Results cover each region kind, both overall and per game. Countries without a region are
    grouped under a null region, so the prize totals of each kind add up to the grand total.
    """
    current_period = Period.before(as_of, PERIOD_DAYS)
    period_filters = {
        "p1": current_period.holds(),
        "p0": current_period.previous().holds(),
    }
    agg_exprs = {"prize_usd": total()}
    for name, in_period in period_filters.items():
        agg_exprs |= {
            f"prize_{name}": total(where=in_period),
            f"rows_{name}": count_if(in_period),
        }
    grain_cols = ["tournament_id", "country_code", "game_id"]
    base_totals = (
        filter_trailing_window(fact, as_of)
        .groupBy(grain_cols)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .join(regions, "country_code", "left")
        .unpivot(
            [*grain_cols, *agg_exprs], list(REGION_KINDS), "region_kind", "region_name"
        )
    )
    # Pre-aggregate each group to one row per tournament and one per country, so plain counts can
    # replace distinct counts.
    grouping_set_totals = (
        expand_grouping_sets(base_totals, "scope", {"game": "game_id"})
        .groupingSets(
            [[*_GROUP_COLS, name] for name in grain_cols[:2]],
            *_GROUP_COLS,
            *grain_cols[:2],
        )
        .agg(*[F.sum(name).alias(name) for name in agg_exprs])
    )
    is_tournament = isnotnull("tournament_id")

    def count_delta(condition: Column) -> Column:
        current_count, previous_count = (
            count_if(condition & (col(f"rows_{name}") > 0)) for name in period_filters
        )
        return current_count - previous_count

    current_prize, previous_prize = (
        zero_if_null(total(f"prize_{name}", is_tournament)) for name in period_filters
    )
    return grouping_set_totals.groupBy(_GROUP_COLS).agg(
        total(where=is_tournament).alias("prize_usd"),
        count_if(is_tournament).alias("tourneys"),
        count_if(is_known_country()).alias("countries"),
        current_prize.alias("prize_p1"),
        previous_prize.alias("prize_p0"),
        money_difference(current_prize, previous_prize).alias("d_prize"),
        count_delta(is_tournament).alias("d_tourneys"),
        count_delta(is_known_country()).alias("d_countries"),
    )
