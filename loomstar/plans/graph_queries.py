"""Graph queries: customer identity resolution, customer-craftsman components and craftsman rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.functions import fold_text
from loomstar.operators import graph
from loomstar.operators.keys import assign_surrogate_keys
from loomstar.operators.star import order_lines
from loomstar.sources.tables import read_table, read_warehouse

# Placeholder birthday some sources use for "unknown"; it links nobody.
PLACEHOLDER_BIRTHDAY = "1900-01-01"


def identity_members(customers: DataFrame) -> DataFrame:
    """Group customer members that are one person, transitively: equal folded emails, or equal
    folded names with the same real birthday.

    Returns customer_id, the folded name and email, and identity_id, the smallest id of the group.
    """
    d = customers.select(
        F.col("customer_id").alias("node"),
        fold_text(F.col("customer_name")).alias("fname"),
        fold_text(F.col("customer_email")).alias("femail"),
        "customer_birthday",
    ).checkpoint(eager=True)
    by_email = graph.star_edges(d.where(F.col("femail").isNotNull()), ["femail"])
    by_name = graph.star_edges(
        d.where(F.col("fname").isNotNull() & F.col("customer_birthday").isNotNull()
                & (F.col("customer_birthday") != F.lit(PLACEHOLDER_BIRTHDAY).cast("date"))),
        ["fname", "customer_birthday"])
    labels = graph.connected_components(d.select("node"), by_email.unionByName(by_name))
    return d.join(labels, "node").select(F.col("node").alias("customer_id"), F.col("fname").alias("folded_name"),
                                         F.col("femail").alias("folded_email"), F.col("label").alias("identity_id"))


def resolve_customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """The identity of every customer member under `root`, and how many members share it."""
    members = identity_members(read_table(spark, root, "d_customer")).select("customer_id", "identity_id")
    sizes = members.groupBy("identity_id").agg(F.count(F.lit(1)).alias("identity_size"))
    return members.join(sizes, "identity_id").select("customer_id", "identity_id", "identity_size")


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    """(customer_id, craftsman_id, w): joined orders per pair, aggregated before the customer check."""
    wh = read_warehouse(spark, root)
    lines = order_lines(wh["f_order"], wh["d_product"], wh["d_craftsman"])
    pairs = lines.groupBy("customer_id", "craftsman_id").agg(F.count(F.lit(1)).alias("w"))
    return pairs.join(wh["d_customer"].select("customer_id"), "customer_id", "left_semi")


def _customer_node(c: str) -> F.Column:
    return F.col(c) * 2


def _craftsman_node(c: str) -> F.Column:
    return F.col(c) * 2 + 1


def customer_craftsman_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the customer-craftsman order graph; component_id is the
    smallest customer id of the component."""
    pairs = _pairs(spark, root).checkpoint(eager=True)
    edges = pairs.select(_customer_node("customer_id").alias("src"), _craftsman_node("craftsman_id").alias("dst"))
    nodes = (
        pairs.select(_customer_node("customer_id").alias("node"), F.col("customer_id").alias("seed")).distinct()
        .unionByName(pairs.select(_craftsman_node("craftsman_id").alias("node"), F.lit(None).cast("long").alias("seed"))
                     .distinct())
    )
    labels = graph.connected_components(nodes, edges, seed_label="seed")
    typed = labels.select(
        F.when(F.col("node") % 2 == 0, F.lit("customer")).otherwise(F.lit("craftsman")).alias("node_type"),
        F.shiftright("node", 1).alias("node_id"),
        F.col("label").alias("component_id"),
    )
    sizes = typed.groupBy("component_id").agg(
        F.count_if(F.col("node_type") == "customer").alias("component_customers"),
        F.count_if(F.col("node_type") == "craftsman").alias("component_craftsmen"))
    return typed.join(sizes, "component_id").select("node_type", "node_id", "component_id", "component_customers",
                                                    "component_craftsmen")


def craftsman_rank(spark: SparkSession, root: str, iterations: int = 50, damping: float = 0.85) -> DataFrame:
    """PageRank of craftsmen in the customer-craftsman graph weighted by joined order counts."""
    edges = _pairs(spark, root).select(F.col("customer_id").alias("left"), F.col("craftsman_id").alias("right"), "w").checkpoint(eager=True)
    scores = graph.bipartite_pagerank(edges, iterations=iterations, damping=damping)
    crafts = scores.select(F.col("right").alias("craftsman_id"), "score", (-F.col("score")).alias("_neg"))
    ranked = assign_surrogate_keys(crafts, ["_neg", "craftsman_id"], "rank", 0)
    return ranked.select("craftsman_id", "score", F.col("rank").cast("int"))
