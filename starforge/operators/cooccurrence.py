"""Co-occurrence metrics for members of groups, such as actors in casts.

Each group comes from an array in a single source row, so it fits in one task. Members can be
heavily skewed, since a member may belong to any fraction of the groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import lookup_join, tiled_join
from starforge.sources.scratch import materialize, drop_materialized

ITERATIONS_PER_CHECKPOINT = 4


def build_memberships(groups: DataFrame, members_col: str) -> DataFrame:
    """Explode an array column and materialize one row per ``group`` and ``member``.

    The arrays must not contain duplicates. Each row also includes ``group_size`` and the group's
    other columns.
    """
    groups_with_id = groups.withColumns(
        {"group": F.monotonically_increasing_id(), "group_size": F.size(members_col)}
    )
    return materialize(
        groups_with_id.withColumn("member", F.explode(members_col)).drop(members_col)
    )


def find_cooccurring_pairs(
    memberships: DataFrame, value: str = "group_size"
) -> DataFrame:
    """Return member pairs that share at least two groups, with ``member_a`` < ``member_b``.

    The output also includes ``shared`` (number of common groups), ``groups_a`` and ``groups_b``
    (each member's group count) and ``greatest`` (maximum ``value`` across the common groups).

    This avoids generating every pair in each group. Two members with two common groups still
    share one after each member's largest group is excluded, so only the remaining memberships
    are self-joined, and a lookup adds the excluded group back. A very large group therefore
    generates no pairs unless its members also belong to larger ones.
    """
    member_stats = memberships.groupBy("member").agg(
        F.count("*").alias("groups"),
        F.max(F.struct("group_size", "group")).alias("largest"),
    )
    left = (
        lookup_join(memberships, member_stats.filter(F.col("groups") > 1), ["member"])
        .filter(F.col("group") != F.col("largest.group"))
        .withColumn("a", F.struct("member", "groups", "largest"))
        .drop("member", "groups", "largest")
    )
    right = left.select("group", "group_size", F.col("a").alias("b"))
    candidates = (
        tiled_join(left, right, "group", size="group_size")
        .filter(F.col("a.member") < F.col("b.member"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"), F.max(value).alias("greatest"))
    )

    # If the members' largest groups differ, only the smaller one can contain both members.
    a_is_smaller = F.col("a.largest") <= F.col("b.largest")
    lookup_keys = {
        "group": F.least("a.largest", "b.largest")["group"],
        "member": F.when(a_is_smaller, F.col("b.member")).otherwise(F.col("a.member")),
    }
    lookup = memberships.select("group", "member", value, F.lit(1).alias("found"))
    return (
        lookup_join(
            candidates.withColumns(lookup_keys), lookup, ["group", "member"], "left"
        )
        .select(
            F.col("a.member").alias("member_a"),
            F.col("b.member").alias("member_b"),
            (F.col("shared") + F.zeroifnull("found")).alias("shared"),
            F.col("a.groups").alias("groups_a"),
            F.col("b.groups").alias("groups_b"),
            F.greatest("greatest", value).alias("greatest"),
        )
        .filter(F.col("shared") > 1)
    )


def compute_pagerank(
    memberships: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the unweighted graph that links members with at least one common group.

    Returns ``member``, ``partners`` (its degree) and ``score`` for members with at least one
    neighbour. Scores are initialized to 1.

    The full edge list is never built. A member receives each group's total contribution minus
    its own, which is linear in the number of memberships. Pairs that share several groups would
    be overcounted, so each is added as a two-member group with a negative weight that cancels
    the excess.
    """
    weighted = materialize(_weighted_groups(memberships))
    degree = F.sum(F.col("weight") * (F.col("group_size") - 1)).alias("partners")
    # Shuffle numeric IDs instead of member values during the iterations.
    members = materialize(
        weighted.groupBy("member")
        .agg(degree)
        .withColumn("id", F.monotonically_increasing_id())
    )
    links = materialize(
        lookup_join(weighted, members, ["member"]).drop("member", "group_size")
    )

    contribution = F.col("score") / F.col("partners")
    received = F.col("weight") * (
        F.sum(contribution).over(Window.partitionBy("group")) - contribution
    )
    new_score = (1 - damping + damping * F.sum("received")).alias("score")
    scores = members.select("id", F.lit(1.0).alias("score"))
    last_checkpoint = weighted
    for iteration in range(1, iterations + 1):
        contributions = lookup_join(links, scores, ["id"]).withColumn(
            "received", received
        )
        scores = contributions.groupBy("id").agg(new_score)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
            drop_materialized(last_checkpoint)
            last_checkpoint = scores
    return members.join(scores, "id").drop("id")


def _weighted_groups(memberships: DataFrame) -> DataFrame:
    """Add weights and correction groups so that each co-occurring pair has a total weight of 1."""
    corrections = (
        find_cooccurring_pairs(memberships)
        .withColumn("group", -1 - F.monotonically_increasing_id())
        .select(
            "group",
            F.explode(F.array("member_a", "member_b")).alias("member"),
            F.lit(2).alias("group_size"),
            (1 - F.col("shared")).alias("weight"),
        )
    )
    base_groups = memberships.filter(F.col("group_size") > 1).withColumn(
        "weight", F.lit(1)
    )
    return base_groups.select(corrections.columns).union(corrections)
