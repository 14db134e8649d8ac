"""Graph analysis of players who have shared a roster. Results are exact for any team size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
)

from prizeledger.functions.codes import count_known_countries, normalize_country_code
from prizeledger.functions.hashing import set_hash_128
from prizeledger.operators.components import connected_components
from prizeledger.operators.skew import join_on
from prizeledger.schemas import TEAM_KEY
from prizeledger.sources.tables import checkpoint_to_storage

# Teammate pairs are enumerated only for teams up to this size; larger teams use aggregate counts.
MAX_SMALL_TEAM_SIZE = 16

# Iterations between two checkpoints reuse the shuffles of the membership table.
_ITERATIONS_PER_CHECKPOINT = 5


def find_teammate_components(rosters: DataFrame) -> DataFrame:
    """Return each player's connected component (scene) with its size and known-country count."""
    members = rosters.dropna(subset=["team_id", "player_id"])
    representatives = members.groupBy(*TEAM_KEY).agg(
        F.min("player_id").alias("captain")
    )
    # Linking members to one representative per team gives the same components as linking all pairs.
    edges = (
        join_on(members, representatives, TEAM_KEY)
        .select("captain", "player_id")
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnsRenamed(
        {"node": "player_id", "component": "scene_id", "size": "scene_size"}
    )
    country_counts = (
        members.select("player_id", normalize_country_code().alias("country_code"))
        .distinct()
        .join(components, "player_id")
        .groupBy("scene_id")
        .agg(count_known_countries().alias("scene_countries"))
    )
    return join_on(components, country_counts, ["scene_id"])


def compute_player_influence(
    rosters: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    max_small_team_size: int = MAX_SMALL_TEAM_SIZE,
) -> DataFrame:
    """Compute each player's distinct ``teammates`` count and weighted PageRank (``influence``).

    The edge weight between two players is the number of teams they shared. Players without
    teammates are excluded.
    """
    members = rosters.select(*TEAM_KEY, "player_id").dropna().distinct()
    team_sizes = members.groupBy(*TEAM_KEY).agg(count("*").alias("team_size"))
    members = checkpoint_to_storage(
        join_on(members, team_sizes.filter(col("team_size") > 1), TEAM_KEY)
    )
    scores = _page_rank(members, iterations, damping)
    return _count_teammates(members, max_small_team_size).join(scores, "player_id")


def _page_rank(members: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank by propagating scores through teams, so the cost is linear in memberships.

    Each player contributes their score divided by their weighted degree to each of their teams,
    then receives each team's total. Those totals include the player's own contributions, which
    a negatively weighted self-loop cancels out.
    """
    player_degrees = members.groupBy("player_id").agg(
        count("*").alias("teams"), F.sum(col("team_size") - 1).alias("links")
    )
    team_edges = join_on(members, player_degrees, ["player_id"]).select(
        *TEAM_KEY, "player_id", "links", lit(1).alias("weight")
    )
    self_loops = player_degrees.select(
        lit(None), "player_id", "player_id", "links", -col("teams")
    )
    edges = checkpoint_to_storage(team_edges.union(self_loops))
    players = edges.filter(col("weight") < 0).select("player_id")
    uniform_score = 1 / max(players.count(), 1)

    scores = players.withColumn("influence", lit(uniform_score))
    contribution_sum = F.sum(col("influence") / col("links"))
    updated_score = (1 - damping) * uniform_score + damping * F.sum(
        col("pot") * col("weight")
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint_to_storage(scores)
        team_totals = (
            join_on(edges, scores, ["player_id"])
            .groupBy(*TEAM_KEY)
            .agg(contribution_sum.alias("pot"))
        )
        scores = (
            join_on(edges, team_totals, TEAM_KEY)
            .groupBy("player_id")
            .agg(updated_score.alias("influence"))
        )
    return scores


def _count_teammates(members: DataFrame, max_small_team_size: int) -> DataFrame:
    """Return the exact number of distinct teammates for each player."""
    is_small_team = col("team_size") <= max_small_team_size
    small_team_pairs = (
        members.filter(is_small_team)
        .groupBy(*TEAM_KEY)
        .agg(collect_list("player_id").alias("squad"))
        .select(explode("squad").alias("player_id"), "squad")
        .select(
            "player_id", explode(array_remove("squad", col("player_id"))).alias("mate")
        )
        .distinct()
    )
    large_team_members = members.filter(~is_small_team)
    if large_team_members.isEmpty():
        return small_team_pairs.groupBy("player_id").agg(count("*").alias("teammates"))
    return _count_teammates_with_large_teams(large_team_members, small_team_pairs)


def _count_teammates_with_large_teams(
    large_team_members: DataFrame, small_team_pairs: DataFrame
) -> DataFrame:
    """Count large-team teammates without enumerating pairs, then add those only in small teams.

    Players with the same set of large teams form a cohort and share one count. The count for a
    cohort's largest team comes from the team size; only its other teams are expanded.
    """
    cohorts = checkpoint_to_storage(
        large_team_members.groupBy("player_id").agg(
            set_hash_128(*TEAM_KEY).alias("cohort")
        )
    )
    cohort_teams = checkpoint_to_storage(
        large_team_members.join(cohorts, "player_id")
        .groupBy("cohort", struct("team_size", *TEAM_KEY).alias("team"))
        .agg(count("*").alias("mates"))
    )
    largest_teams = cohort_teams.groupBy("cohort").agg(F.max("team").alias("team"))
    neighbor_teams = cohort_teams.withColumnRenamed("cohort", "met")

    def exclude_largest_team_pairs(pairs: DataFrame) -> DataFrame:
        with_largest_team = join_on(pairs, largest_teams, ["cohort"], "left")
        return join_on(
            with_largest_team, neighbor_teams, ["team", "met"], "left_anti"
        ).drop("team")

    other_teams = join_on(
        cohort_teams.drop("mates"), largest_teams, ["cohort", "team"], "left_anti"
    )
    cohort_pairs = checkpoint_to_storage(
        exclude_largest_team_pairs(
            other_teams.join(neighbor_teams, "team").drop("team").distinct()
        )
    )
    large_team_counts = (
        largest_teams.select("cohort", (col("team.team_size") - 1).alias("mates"))
        .unionByName(cohort_pairs.drop("met"))
        .groupBy("cohort")
        .agg(F.sum("mates").alias("mates"))
    )
    small_team_only_counts = (
        small_team_pairs.join(cohorts, "player_id", "left")
        .join(cohorts.toDF("mate", "met"), "mate", "left")
        .transform(exclude_largest_team_pairs)
        .transform(join_on, cohort_pairs, ["cohort", "met"], "left_anti")
        .select("player_id", lit(1).alias("mates"))
    )
    combined_counts = (
        join_on(cohorts, large_team_counts, ["cohort"])
        .drop("cohort")
        .unionByName(small_team_only_counts)
    )
    return combined_counts.groupBy("player_id").agg(F.sum("mates").alias("teammates"))
