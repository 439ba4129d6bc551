"""Graph algorithms implemented as iterative joins.

Each iteration is materialized, so losing an executor only requires recomputing one iteration.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup_join, union_all
from starforge.sources.scratch import materialize, drop_materialized

# Above this limit, BFS levels are compacted into one table to keep query plans small.
MAX_SEPARATE_LEVELS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of a graph given as undirected edges ``(a, b)``.

    Represent an isolated node as a self-loop. Returns ``node``, ``component`` (the smallest node
    in its component) and ``component_size``.

    In each iteration, every node points to whichever of itself and its neighbours ranks first in
    a new pseudo-random order, and is merged into the node reached by following three pointers.
    This shrinks any graph by a constant factor, so even a long chain takes a logarithmic number
    of iterations (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    merges = []
    remaining_edges = materialize(_symmetrize_edges(edges))
    for seed in count():
        parent = F.min(
            F.least(_random_priority("a", seed), _random_priority("b", seed))
        )["node"]
        parents = remaining_edges.groupBy(F.col("a").alias("node")).agg(
            parent.alias("into")
        )
        merge = materialize(
            _relabel(_relabel(parents, parents, "into"), parents, "into")
        )
        merges.append(merge)
        contracted = _relabel(_relabel(remaining_edges, merge, "a"), merge, "b")
        previous_edges = remaining_edges
        remaining_edges = materialize(
            contracted.filter(F.col("a") != F.col("b")).distinct()
        )
        drop_materialized(previous_edges)
        if remaining_edges.isEmpty():
            break

    # Compose the merge mappings in reverse order so that each is joined only once.
    roots = merges[-1]
    for merge in reversed(merges[:-1]):
        roots = _relabel(merge, roots, "into")
    roots = materialize(roots)
    drop_materialized(*merges)
    components = roots.groupBy("into").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(roots, components, ["into"]).drop("into")


def _random_priority(column: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("node")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.select(F.inline(F.array(F.struct("a", "b"), reversed_edge)))


def _relabel(df: DataFrame, merge: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    targets = merge.select(F.col("node").alias(column), F.col("into").alias("_target"))
    joined = lookup_join(df, targets, [column], "left")
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")


def breadth_first_search(
    start: DataFrame,
    get_neighbours: Callable[[DataFrame], DataFrame],
    undirected: bool = False,
) -> DataFrame:
    """Return every node reachable from ``start``, with its minimum ``hops`` and a ``label``.

    ``start`` has one row per ``node``, with a ``label``. ``get_neighbours`` takes the current
    frontier and returns ``(node, label)`` rows for adjacent nodes. Each node keeps the smallest
    label from the hop that first reaches it. The search stops when a hop finds no unvisited
    nodes, so cycles are safe and there is no depth limit.

    In an ``undirected`` graph, a hop can go back at most one level, so only the last two levels
    are checked for visited nodes.
    """
    levels, materialized = [], []
    frontier = start.select("node", "label")
    for hops in count():
        frontier = materialize(frontier)
        if levels and frontier.isEmpty():
            return union_all(levels)
        levels.append(frontier.withColumn("hops", F.lit(hops)))
        if len(levels) > MAX_SEPARATE_LEVELS:
            levels = [materialize(union_all(levels))]
            drop_materialized(*materialized)
            materialized = [*levels]
        materialized.append(frontier)
        neighbours = (
            get_neighbours(frontier).groupBy("node").agg(F.min("label").alias("label"))
        )
        visited = union_all(levels[-2:] if undirected else levels)
        frontier = neighbours.join(visited, "node", "left_anti")
