"""Graph algorithms as iterated DataFrame joins.

Connected components replace edges until each component is a star around its smallest node. A
round links every larger neighbour of a node to the node's smallest neighbour, then every node's
smaller neighbours to the smallest of them. Paths shorten by a factor each round, so even a chain
of n nodes takes about log(n) rounds. The edges are checkpointed every round so the plan stays one
round deep however many rounds run. Joins on a node that holds many edges are salted.

Groups of linked rows are turned into *star* edges (every member to the group's smallest
member) instead of all pairs, so a group of n rows yields n - 1 edges, never n^2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.operators.skew import split_hot_join

HUB_EDGES = 1_000_000


def star_edges(members: DataFrame, group_cols: list[str], node_col: str = "node") -> DataFrame:
    """Edges (src, dst) linking each member of a group to the group's smallest member."""
    hub = members.groupBy(*group_cols).agg(F.min(node_col).alias("_hub"))
    return members.join(hub, group_cols).where(F.col(node_col) != F.col("_hub")) \
        .select(F.col(node_col).alias("src"), F.col("_hub").alias("dst"))


def _ends_by_size(one: str, two: str) -> list[Column]:
    return [F.greatest(one, two).alias("big"), F.least(one, two).alias("small")]


def _hubs(edges: DataFrame, total: int) -> dict[str, list]:
    """Nodes that hold at least a thousandth of the edges at either end, once a task could notice."""
    if total < HUB_EDGES:
        return {"big": [], "small": []}
    ends = edges.select(F.explode(F.array(*[F.struct(F.lit(e).alias("end"), F.col(e).alias("node")) for e in ("big", "small")])).alias("at"))
    held = ends.groupBy("at.end", "at.node").count().where(F.col("count") >= max(HUB_EDGES, total) / 1000).collect()
    return {e: [r["node"] for r in held if r["end"] == e] for e in ("big", "small")}


def _contract(edges: DataFrame, hubs: dict[str, list]) -> DataFrame:
    """One round: larger neighbours move to the smallest neighbour, then smaller ones do."""
    both = edges.unionByName(edges.select(F.col("small").alias("big"), F.col("big").alias("small")))
    nearest = both.groupBy(F.col("big").alias("small")).agg(F.min("small").alias("least"))
    moved = split_hot_join(edges, nearest, "small", hot=hubs["small"], salt_cols=["big"]) \
        .select("big", F.least("small", "least").alias("small")).distinct()
    least = moved.groupBy("big").agg(F.min("small").alias("least"))
    others = split_hot_join(moved, least, "big", hot=hubs["big"], salt_cols=["small"]).where("small != least") \
        .select(F.col("small").alias("big"), F.col("least").alias("small"))
    return others.unionByName(least.withColumnRenamed("least", "small")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, seed_label: str | None = None) -> DataFrame:
    """Label every node with the smallest seed label reachable from it.

    nodes: column `node` and optionally `seed_label` (NULL for nodes that never seed a label;
    defaults to the node id). edges: columns src, dst (treated as undirected), both among the nodes.
    Returns node, label.
    """
    state = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("big", "small")))
    links = edges.where("src != dst").select(*_ends_by_size("src", "dst")).distinct().checkpoint(eager=True)
    before, now = None, links.select(state).first()[0]
    while now != before:
        links = _contract(links, _hubs(links, now[0])).checkpoint(eager=True)
        before, now = now, links.select(state).first()[0]
    stars = links.select(F.col("big").alias("node"), F.col("small").alias("centre"))
    placed = nodes.join(stars, "node", "left").withColumn("centre", F.coalesce("centre", "node"))
    if not seed_label:
        return placed.select("node", F.col("centre").alias("label"))
    labels = placed.groupBy("centre").agg(F.min(seed_label).alias("label"))
    return split_hot_join(placed.select("node", "centre"), labels, "centre", salt_cols=["node"]).select("node", "label")


def bipartite_pagerank(edges: DataFrame, iterations: int = 50, damping: float = 0.85, checkpoint_every: int = 5) -> DataFrame:
    """Weighted PageRank of the `right` nodes of an undirected graph whose edges (left, right, w) link two kinds of nodes.

    Every node passes `damping` of its score to its neighbours in proportion to edge weight,
    then every node gains (1 - damping) / N. Starts at 1 / N and runs exactly `iterations`
    rounds. Scores of one side depend on those of the other side a round before, so each round
    computes only the side that the result needs. Returns right, score.
    """
    sums = {side: edges.groupBy(side).agg(F.sum("w").alias(f"{side}_sum")).checkpoint(eager=True) for side in ("left", "right")}
    n = sum(total.count() for total in sums.values())
    shares = edges.join(sums["left"], "left").join(sums["right"], "right") \
        .select("left", "right", *[(F.col("w") / F.col(f"{side}_sum")).alias(f"{side}_share") for side in sums]).checkpoint(eager=True)
    giver, taker = ("right", "left") if iterations % 2 == 0 else ("left", "right")
    scores = sums[giver].select(giver, F.lit(1.0 / n).alias("score"))
    for i in range(iterations):
        passed = shares.join(scores, giver).groupBy(taker).agg(F.sum(F.col("score") * F.col(f"{giver}_share")).alias("_in"))
        scores = passed.select(taker, (F.lit((1.0 - damping) / n) + F.lit(damping) * F.col("_in")).alias("score"))
        giver, taker = taker, giver
        if (i + 1) % checkpoint_every == 0:
            scores = scores.checkpoint(eager=True)
    return scores
