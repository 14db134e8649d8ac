"""Test connected components, PageRank and duplicate listings against brute-force results."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, permutations
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, expr, lit

from prizeledger.operators import components, duplicates, network
from prizeledger.plans import scouting
from prizeledger.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.tables import days_ago, table


def group_players_by_team(rosters: list[dict]) -> list[set]:
    teams = defaultdict(set)
    for row in rosters:
        if row["team_id"] is not None and row["player_id"] is not None:
            teams[row["tournament_id"], row["team_id"]].add(row["player_id"])
    return list(teams.values())


def brute_force_scenes(rosters: list[dict]) -> list[tuple]:
    player_components = []
    for team in group_players_by_team(rosters):
        overlapping = [members for members in player_components if members & team]
        player_components = [
            members for members in player_components if not members & team
        ] + [team.union(*overlapping)]
    countries_by_player = defaultdict(set)
    for row in rosters:
        code = (row["country_code"] or "").strip(" ").upper()
        if row["team_id"] is not None and code not in ("", "NA", "UNK", "XX", "ZZ"):
            countries_by_player[row["player_id"]].add(code)
    component_stats = [
        (
            members,
            min(members),
            len(members),
            len(set().union(*(countries_by_player[p] for p in members))),
        )
        for members in player_components
    ]
    return [
        (player, *stats) for members, *stats in component_stats for player in members
    ]


def brute_force_influence(rosters: list[dict]) -> list[tuple]:
    weights = Counter(
        pair
        for team in group_players_by_team(rosters)
        for pair in permutations(team, 2)
    )
    degree = Counter(a for a, _ in weights)
    weighted_degree = Counter(a for a, _ in weights.elements())
    scores = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(10):
        contributions = Counter()
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / weighted_degree[src]
        scores = {
            player: 0.15 / len(scores) + 0.85 * contributions[player]
            for player in scores
        }
    return [(player, degree[player], score) for player, score in scores.items()]


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_components_and_influence_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rosters = read_table(spark, data_dir, "team_rosters").collect()
    components_df = scouting.teammate_components(spark, data_dir)
    assert_same_rows(components_df.collect(), brute_force_scenes(rosters))
    influence_df = scouting.player_influence_rank(spark, data_dir)
    assert_same_rows(influence_df.collect(), brute_force_influence(rosters))


def test_influence_is_exact_for_large_overlapping_teams(spark):
    rng = random.Random(5)
    rosters = [
        {"tournament_id": team % 3, "team_id": team, "player_id": player}
        for team, size in enumerate([60, 45, 30, 17, 16, *[4] * 40, 1])
        for player in rng.sample(range(130), size)
    ]
    influence_df = network.compute_player_influence(
        table(spark, "team_rosters", rosters)
    )
    assert_same_rows(influence_df.collect(), brute_force_influence(rosters))


def test_influence_avoids_pair_explosion_for_very_large_team(spark):
    global_and_small_team_expr = "explode(array(-1L, id div 20)) team_id"
    rosters_df = spark.range(100_000).selectExpr(
        "1L tournament_id", global_and_small_team_expr, "id player_id"
    )
    influence_df = network.compute_player_influence(rosters_df, iterations=1)
    summary = influence_df.agg(
        F.min("teammates"), F.max("teammates"), F.sum("influence")
    ).first()
    assert summary == (99_999, 99_999, pytest.approx(1))


def test_long_chain_forms_single_component(spark):
    edges = [(n, n + 1) for n in range(400)] + [(900, 900), (-5, 800), (800, -5)]
    components_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    expected = [(n, 0, 401) for n in range(401)] + [
        (900, 900, 1),
        (-5, -5, 2),
        (800, -5, 2),
    ]
    assert_same_rows(components_df.collect(), expected)


def test_star_graphs_converge_in_one_iteration(spark, monkeypatch):
    elect_leaders_spy = Mock(wraps=components._elect_leaders)
    monkeypatch.setattr(components, "_elect_leaders", elect_leaders_spy)
    components_df = components.connected_components(
        spark.range(9_000).selectExpr("id % 9 a", "id b")
    )
    assert components_df.groupBy("size").agg(count_distinct("component")).collect() == [
        (1_000, 9)
    ]
    assert elect_leaders_spy.call_count == 1


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_duplicate_listings_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(11)
    base_rosters = [rng.sample(range(1, 40), size) for size in (1, 3, 4, 5, 9, 10, 20)]
    events = {
        tournament_id: (
            rng.choice([1, 1, 2]),
            rng.randrange(4),
            {
                0,
                *(
                    p if rng.random() < 0.9 else rng.randrange(99)
                    for p in rng.choice(base_rosters)
                ),
            },
        )
        for tournament_id in range(250)
    }
    payouts = [
        {
            "tournament_id": tournament_id,
            "game_id": game,
            "end_date": days_ago(age),
            "player_id": player,
        }
        for tournament_id, (game, age, players) in events.items()
        for player in [None, *players, *players]
    ]
    expected = [
        (
            id_a,
            id_b,
            game_a,
            len(players_a & players_b),
            len(players_a & players_b) / len(players_a | players_b),
        )
        for (id_a, (game_a, age_a, players_a)), (
            id_b,
            (game_b, age_b, players_b),
        ) in combinations(events.items(), 2)
        if game_a == game_b
        and abs(age_a - age_b) <= 1
        and Fraction(len(players_a & players_b), len(players_a | players_b))
        >= Fraction(threshold)
    ]
    staged_df = table(spark, "player_results", payouts)
    assert len(expected) > 100
    assert_same_rows(
        duplicates.duplicate_listings(staged_df, Decimal(threshold)).collect(), expected
    )


def create_single_day_rosters(spark, num_tournaments: int, player_ids_sql: str):
    return spark.range(num_tournaments).select(
        col("id").alias("tournament_id"),
        lit(1).alias("game_id"),
        lit(days_ago(1)).alias("end_date"),
        explode(expr(f"array({player_ids_sql})")).alias("player_id"),
    )


def test_player_in_every_tournament_produces_no_duplicate_pairs(spark):
    assert (
        duplicates.duplicate_listings(
            create_single_day_rosters(spark, 100_000, "-1L, id")
        ).count()
        == 0
    )


def test_heavily_duplicated_event_is_grouped_without_pair_explosion(spark):
    groups_df = duplicates.find_duplicate_groups(
        create_single_day_rosters(spark, 100_000, "1L, 2L, 3L")
    )
    assert groups_df.groupBy("canonical_id", "group_size").count().collect() == [
        (0, 100_000, 100_000)
    ]
