"""Connected components of a graph given as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from prizeledger.operators.skew import join_on
from prizeledger.sources.tables import checkpoint_to_storage


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its ``component`` and component ``size``.

    A component's id is its smallest node; a node with only a self-loop is a singleton component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into a nearby node with a low hash. The graph shrinks by a constant factor even if it is one
    long chain, so the number of iterations is logarithmic and each is cheaper than the last.
    """
    links = checkpoint_to_storage(_to_undirected_edges(links))
    leader_maps = []
    while not leader_maps or not links.isEmpty():
        leaders = checkpoint_to_storage(_elect_leaders(links, seed=len(leader_maps)))
        leader_maps.append(leaders)
        contracted = _relabel_nodes(_relabel_nodes(links, "a", leaders), "b", leaders)
        links = checkpoint_to_storage(
            _to_undirected_edges(contracted.filter(col("a") != col("b")))
        )

    roots = leader_maps.pop()
    while leader_maps:
        roots = _relabel_nodes(leader_maps.pop(), "leader", roots)
    roots = checkpoint_to_storage(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_on(roots, components, ["leader"]).drop("leader")


def _to_undirected_edges(links: DataFrame) -> DataFrame:
    return links.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _elect_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Pick each node's ``leader``: its lowest-hash neighbour, or that neighbour's own if lower.

    Looking two hops ahead collapses a star in one iteration, regardless of its hub's hash.
    """

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    bidirectional_edges = links.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "next")
    )
    min_hash_neighbour = min_by(
        "next", when(col("next") != col("node"), hash_node("next"))
    )
    one_hop = bidirectional_edges.groupBy("node").agg(
        coalesce(min_hash_neighbour, "node").alias("next")
    )
    leader = when(hash_node("next") < hash_node("beyond"), col("next")).otherwise(
        col("beyond")
    )
    two_hops = join_on(one_hop, one_hop.toDF("next", "beyond"), ["next"], "left")
    return two_hops.select("node", leader.alias("leader"))


def _relabel_nodes(rows: DataFrame, name: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in column ``name`` with its leader, if it has one."""
    leader_lookup = leaders.select(
        col("node").alias(name), col("leader").alias("moved")
    )
    joined = join_on(rows, leader_lookup, [name], "left")
    return joined.withColumn(name, coalesce("moved", name)).drop("moved")
