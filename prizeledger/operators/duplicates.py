"""Detect events that are listed under several tournament ids and double-counted in market totals."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
)

from prizeledger.functions.hashing import set_hash_128
from prizeledger.operators.components import connected_components
from prizeledger.operators.skew import join_on, transform_per_group
from prizeledger.sizing import shuffled_by
from prizeledger.sources.tables import checkpoint_to_storage

MIN_SIMILARITY = Decimal("0.8")

# A block covers one game over two consecutive days. Tournaments are only compared within a block.
_APPEARANCE_KEY = ["game_id", "block", "player_id"]


def duplicate_listings(
    payouts: DataFrame, threshold: Decimal = MIN_SIMILARITY
) -> DataFrame:
    """Find all tournament pairs of the same game, at most a day apart, with similar player sets.

    ``similarity`` is the Jaccard index of their player sets. The search is exact.
    """
    return _find_similar_pairs(*_build_tournament_profiles(payouts), threshold)


def find_duplicate_groups(
    payouts: DataFrame, threshold: Decimal = MIN_SIMILARITY
) -> DataFrame:
    """Cluster ``duplicate_listings`` pairs into connected components, each with a canonical id.

    Tournaments with the same game, day and players are first linked to one representative, so an
    event listed n times produces O(n) edges rather than O(n^2) pairs.
    """
    members, profiles = _build_tournament_profiles(payouts)
    exact_match_key = ["game_id", "day", "size", "players_digest"]
    representatives = profiles.groupBy(exact_match_key).agg(
        F.min("tournament_id").alias("tournament_id")
    )
    exact_pairs = (
        join_on(
            profiles,
            representatives.withColumnRenamed("tournament_id", "first_id"),
            exact_match_key,
        )
        .filter(col("tournament_id") != col("first_id"))
        .select("first_id", "tournament_id")
    )
    similar_pairs = _find_similar_pairs(members, representatives, threshold).select(
        "tournament_a", "tournament_b"
    )
    return connected_components(exact_pairs.union(similar_pairs).toDF("a", "b")).select(
        col("node").alias("tournament_id"),
        col("component").alias("canonical_id"),
        col("size").alias("group_size"),
        (col("node") != col("component")).alias("redundant"),
    )


def _build_tournament_profiles(payouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each tournament's distinct players, and its game, day, size and 128-bit player hash."""

    def aggregate_by_player(df: DataFrame) -> DataFrame:
        aggregations = F.min("game_id").alias("game_id"), F.min("end_date").alias("day")
        return df.groupBy("tournament_id", "player_id").agg(*aggregations)

    tournament_players = checkpoint_to_storage(
        transform_per_group(
            payouts.filter(isnotnull("tournament_id")),
            "tournament_id",
            spread=aggregate_by_player,
            colocated=lambda df: aggregate_by_player(shuffled_by(df, "tournament_id")),
        )
    )
    profiles = tournament_players.groupBy("tournament_id").agg(
        F.min("game_id").alias("game_id"),
        F.min("day").alias("day"),
        count("player_id").alias("size"),
        set_hash_128("player_id").alias("players_digest"),
    )
    members = tournament_players.filter(isnotnull("player_id")).select(
        "tournament_id", "player_id"
    )
    return members, profiles.dropna().filter(col("size") > 0)


def _find_similar_pairs(
    members: DataFrame, profiles: DataFrame, threshold: Decimal
) -> DataFrame:
    min_similarity = lit(Decimal(str(threshold)))
    shared_appearances = checkpoint_to_storage(
        _find_shared_appearances(members, profiles)
    )
    players = shared_appearances.select("tournament_id", "block", "player_id")
    players_a = players.withColumnRenamed("tournament_id", "tournament_a")
    players_b = players.withColumnRenamed("tournament_id", "tournament_b")
    union_size = col("sizes") - col("shared_players")
    return (
        _generate_candidate_pairs(
            _apply_prefix_filter(shared_appearances, min_similarity), min_similarity
        )
        .transform(join_on, players_a, ["tournament_a", "block"])
        .transform(join_on, players_b, ["tournament_b", "block", "player_id"])
        .groupBy("tournament_a", "tournament_b", "game_id", "sizes")
        .agg(count("*").alias("shared_players"))
        .filter(col("shared_players") >= min_similarity * union_size)
        .withColumn("similarity", col("shared_players") / union_size)
        .drop("sizes")
    )


def _find_shared_appearances(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the appearances of players who are in more than one tournament of a block.

    These are a small subset of all appearances. ``frequency`` is the number of such tournaments.
    """
    blocks = explode(array("day", date_sub("day", 1)))
    tournaments = checkpoint_to_storage(profiles.drop("players_digest"))
    appearances = transform_per_group(
        members,
        "tournament_id",
        spread=lambda df: join_on(df, tournaments, ["tournament_id"]),
        colocated=lambda df: shuffled_by(df, "tournament_id").join(
            tournaments, "tournament_id"
        ),
    ).withColumn("block", blocks)
    # Nearly all keys are unique, so partial aggregation before the shuffle would only waste memory.
    frequencies = (
        shuffled_by(appearances, *_APPEARANCE_KEY, at_most=2 * members.count())
        .groupBy(_APPEARANCE_KEY)
        .agg(count("*").alias("frequency"))
    )
    return join_on(
        appearances, frequencies.filter(col("frequency") > 1), _APPEARANCE_KEY
    )


def _apply_prefix_filter(shared_appearances: DataFrame, least: Column) -> DataFrame:
    """Drop each tournament's most frequent players, as long as they alone cannot produce a match.

    This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), with ``least`` as the similarity
    threshold. The rarest player in a matching pair's intersection is retained on both sides, while
    very frequent players generate no candidate pairs.
    """
    group_key = ["tournament_id", "block"]
    frequency_window = Window.partitionBy(*group_key).orderBy(desc("frequency"))
    prefix_frequencies = (
        shared_appearances.groupBy(*group_key, "size", "frequency")
        .agg(count("*").alias("players"))
        .withColumn("as_common", F.sum("players").over(frequency_window))
        .filter(col("as_common") >= least * col("size"))
    )
    return join_on(
        shared_appearances, prefix_frequencies, [*group_key, "frequency"], "left_semi"
    )


def _generate_candidate_pairs(prefixes: DataFrame, least: Column) -> DataFrame:
    """Pair tournaments of comparable size that share a prefix player.

    Each pair is emitted only in the block of its earlier day.
    """

    def select_side(alias: str) -> DataFrame:
        return prefixes.select(
            *_APPEARANCE_KEY, struct("tournament_id", "day", "size").alias(alias)
        )

    return (
        select_side("a")
        .join(select_side("b"), _APPEARANCE_KEY)
        .filter(col("a.tournament_id") < col("b.tournament_id"))
        .filter(col("block") == F.least("a.day", "b.day"))
        .filter(F.least("a.size", "b.size") >= least * greatest("a.size", "b.size"))
        .select(
            col("a.tournament_id").alias("tournament_a"),
            col("b.tournament_id").alias("tournament_b"),
            "game_id",
            "block",
            (col("a.size") + col("b.size")).alias("sizes"),
        )
        .distinct()
    )
