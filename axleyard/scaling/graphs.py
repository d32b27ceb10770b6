"""Resolve chains and connected components of any size in a logarithmic number of iterations.

Each iteration is checkpointed to the job's scratch space to truncate lineage and survive
executor loss.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axleyard.scaling.joins import lookup_join
from axleyard.scaling.scratch import ScratchSpace


def resolve_chains(pointers_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add the terminal node (``end``) of each node's chain and the distance to it (``hops``).

    Each ``node`` must have a single ``target``. Both new columns are null if the chain leads to a
    cycle. Uses pointer jumping: each iteration extends every unresolved path with the path of its
    last node, doubling its length. Once an iteration resolves no paths, the rest lead to cycles.
    """
    initial_paths_df = pointers_df.selectExpr(
        "*", "target AS reached", "1L AS hops", "false AS ended"
    )
    paths_df, unresolved_count = scratch.store_counting(initial_paths_df)
    previous_count = None
    while unresolved_count not in (0, previous_count):
        jumps_df = paths_df.selectExpr(
            "node AS reached", "struct(reached, hops, ended) AS onward"
        )
        extended_df = lookup_join(
            paths_df.where("NOT ended"), jumps_df, ["reached"], "left"
        ).selectExpr(
            *pointers_df.columns,
            "coalesce(onward.reached, reached) AS reached",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        previous_count = unresolved_count
        paths_df, unresolved_count = scratch.store_counting(
            extended_df.unionByName(paths_df.where("ended")), ~F.col("ended")
        )
    return paths_df.selectExpr(
        *pointers_df.columns,
        "if(ended, reached, NULL) AS end",
        "if(ended, hops, NULL) AS hops",
    )


def _relabel(df: DataFrame, column: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    lookup_df = leaders_df.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    joined_df = lookup_join(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _normalise_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return ordered_df.distinct()


def _elect_leaders(edges_df: DataFrame, seed: int, scratch: ScratchSpace) -> DataFrame:
    """Choose a leader within two hops of each node, ranking nodes by a seeded hash.

    The candidates are the node's minimum-hash neighbour and that neighbour's own minimum-hash
    neighbour. The one with the smaller hash becomes the leader.
    """
    adjacency_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, via)")
    ranked_neighbour = F.struct(F.xxhash64(F.lit(seed), "via").alias("rank"), "via")
    min_neighbours_df = scratch.store(
        adjacency_df.groupBy("node").agg(F.min(ranked_neighbour).alias("favourite"))
    )
    next_hop_df = min_neighbours_df.selectExpr("node AS via", "favourite AS onward")
    two_hop_df = lookup_join(
        min_neighbours_df.select("*", "favourite.via"), next_hop_df, ["via"]
    )
    return scratch.store(
        two_hop_df.selectExpr("node", "least(favourite, onward).via AS leader")
    )


def connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the component ``leader`` of each ``node`` with an edge (``a``, ``b``) to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020) with two-hop leader selection.
    Each iteration merges nodes into their leaders, so the graph shrinks regardless of topology and
    the edge count never increases. The leader mappings are then composed in reverse order.
    """
    leader_mappings = []
    edges_df = scratch.store(_normalise_edges(edges_df))
    for seed in count():
        leader_mappings.append(_elect_leaders(edges_df, seed, scratch))
        contracted_df = _relabel(
            _relabel(edges_df, "a", leader_mappings[-1]), "b", leader_mappings[-1]
        )
        edges_df, edge_count = scratch.store_counting(_normalise_edges(contracted_df))
        if not edge_count:
            break
    leaders_df = leader_mappings.pop()
    for mapping_df in reversed(leader_mappings):
        leaders_df = scratch.store(_relabel(mapping_df, "leader", leaders_df))
    return leaders_df
