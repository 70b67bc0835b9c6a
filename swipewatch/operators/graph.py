"""Graph algorithms over the cards, customers and merchants linked by payments.

Cards are never self-joined on a shared customer or merchant. Values propagate along the edges, so
the work stays linear in the edge count. Joins on high-degree nodes are salted, and each iteration of an
unbounded loop is materialized to shared storage, which truncates lineage and survives executor loss.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from swipewatch.operators.hot_keys import KeySplit, salted_join, get_segment_rows
from swipewatch.operators.union_find import nominate_leaders
from swipewatch.sources.folders import materialize, scratch_path
from swipewatch.sources.outputs import BatchTable


def find_card_groups(edges: DataFrame) -> DataFrame:
    """Return the `group_key`, `group_cards` and `group_customers` of each card's connected component.

    Args:
        edges: Materialized, distinct pairs of `card_key` and `customer_id`.
    """
    anchors = materialize(
        edges.groupBy("customer_id").agg(F.min("card_key").alias("anchor")), "anchors"
    )
    anchor_edges = salted_join(edges, anchors, ["customer_id"], ["card_key"])
    components = connected_components(anchor_edges.select("card_key", "anchor"))

    # Count each customer once, on its anchor card (the one with the smallest key).
    counts = edges.select("card_key", lit(0).alias("customers")).union(
        anchors.select("anchor", lit(1))
    )
    cards = counts.groupBy("card_key").agg(F.sum("customers").alias("customers"))
    card_components = cards.join(
        components.withColumnRenamed("node", "card_key"), "card_key", "left"
    )
    members = materialize(
        card_components.withColumn("leader", coalesce("leader", "card_key")), "members"
    )
    groups = members.groupBy("leader").agg(
        F.min("card_key").alias("group_key"),
        F.count("*").alias("group_cards"),
        F.sum("customers").alias("group_customers"),
    )
    return salted_join(members, groups, ["leader"], ["card_key"]).drop(
        "leader", "customers"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with a `leader` that uniquely identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the node with
    the lowest hash among itself, its neighbours and the nodes connected to it within one batch of edges.
    This shrinks the graph by a constant factor, so even a path graph needs only O(log n) iterations. The
    final iteration runs once the remaining edges fit in one segment, and the merges are then resolved back
    to the original nodes. `edges` must have two columns, both strings or both longs.
    """
    remaining = _materialize_edges(edges)
    merges = []
    max_edges = get_segment_rows(edges)
    find_candidates = partial(nominate_leaders, max_nodes=2 * max_edges)
    schema = "node {0}, rank long, candidate {0}".format(remaining.dtypes[0][1])
    for step in count():
        ranked = remaining.select(
            xxhash64("one", lit(step)), "one", xxhash64("other", lit(step)), "other"
        )
        if remaining.count() <= max_edges:
            final_leaders = ranked.coalesce(1).mapInArrow(find_candidates, schema)
            merges.append(
                materialize(
                    final_leaders.select("node", col("candidate").alias("leader")),
                    "merges",
                )
            )
            break
        candidates = ranked.mapInArrow(find_candidates, schema).groupBy("node")
        merges.append(
            materialize(
                candidates.agg(min_by("candidate", "rank").alias("leader")), "merges"
            )
        )
        contracted = remaining
        for src, dst in (("one", "other"), ("other", "one")):
            contracted = KeySplit.plan(remaining, [src], [dst]).join(
                contracted, merges[-1].toDF(src, f"{src}_leader")
            )
        remaining = _materialize_edges(contracted.select("one_leader", "other_leader"))

    components = merges.pop()
    for previous_merge in reversed(merges):
        resolved = salted_join(
            previous_merge,
            components.toDF("leader", "final"),
            ["leader"],
            ["node"],
            "left",
        )
        components = resolved.select(
            "node", coalesce("final", "leader").alias("leader")
        )
    return components


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least(*edges.columns).alias("one"), greatest(*edges.columns).alias("other")
    )
    return materialize(
        canonical_edges.where(col("one") != col("other")).distinct(), "edges"
    )


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find each reachable card's `nearest` seed and its distance in `hops` by breadth-first search.

    Ties go to the seed with the smallest key.

    Args:
        edges: Materialized, distinct pairs of `card_key` and `customer_id`.
        seeds: Distinct values of `card_key`.
    """
    spark = edges.sparkSession
    card_split = KeySplit.plan(edges, ["card_key"], ["customer_id"])
    customer_split = KeySplit.plan(edges, ["customer_id"], ["card_key"])
    nearest = F.min("nearest").alias("nearest")
    frontiers = BatchTable(spark, scratch_path(spark, "rings"))
    frontiers.write(seeds.withColumn("nearest", col("card_key")), 0)
    visited_customers = edges.groupBy("customer_id").count().where(col("count") == 1)
    for hops in count():
        frontier = frontiers.read([hops]).drop("batch")
        if frontier.isEmpty():
            break
        # Prune single-card and already visited customers, since neither can reach a new card.
        edges = materialize(
            customer_split.join(edges, visited_customers, "left_anti"), "links"
        )
        visited_customers = materialize(
            card_split.join(edges, frontier).groupBy("customer_id").agg(nearest),
            "crossed",
        )
        cards = (
            customer_split.join(edges, visited_customers)
            .groupBy("card_key")
            .agg(nearest)
        )
        frontiers.write(cards.join(frontier, "card_key", "left_anti"), hops + 1)
    return frontiers.read().select(
        "card_key", col("batch").cast("int").alias("hops"), "nearest"
    )


def propagate_risk(
    visits: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each merchant's number of `cards` and its `risk` after `steps` iterations of personalised PageRank.

    Risk starts on cards and alternates between the two sides of the bipartite graph. Only one side per
    iteration affects the result, so only that side is computed.

    Args:
        visits: Materialized, distinct pairs of `card_key` and `merchant_id`, with `is_fraud`.
        steps: The number of iterations; at least 1.
        damping: The fraction of its score that a node propagates.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    cards = visits.groupBy("card_key").agg(
        F.count("*").alias("degree"), bool_or("is_fraud").alias("is_seed")
    )
    cards = materialize(cards, "cards")
    initial_risk = when(
        col("is_seed"), 1 / max(cards.where("is_seed").count(), 1)
    ).otherwise(0.0)
    edges = visits.select("card_key", "merchant_id")
    card_split = KeySplit.plan(edges, ["card_key"], ["merchant_id"])
    merchant_split = KeySplit.plan(edges, ["merchant_id"], ["card_key"])
    incoming_risk = damping * F.sum("share")

    def score_merchants(card_scores: DataFrame) -> DataFrame:
        contributions = card_scores.select(
            "card_key", (col("risk") / col("degree")).alias("share")
        )
        incoming = card_split.join(edges, contributions).groupBy("merchant_id")
        return incoming.agg(F.count("*").alias("cards"), incoming_risk.alias("risk"))

    merchants = score_merchants(
        cards.withColumn(
            "risk", initial_risk if steps % 2 else (1 - damping) * initial_risk
        )
    )
    for _ in range((steps - 1) // 2):
        contributions = merchants.select(
            "merchant_id", (col("risk") / col("cards")).alias("share")
        )
        incoming = (
            merchant_split.join(edges, contributions)
            .groupBy("card_key")
            .agg(incoming_risk.alias("received"))
        )
        risk = (1 - damping) * initial_risk + col("received")
        merchants = score_merchants(
            incoming.join(cards, "card_key").withColumn("risk", risk)
        )
    return merchants
