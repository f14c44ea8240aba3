"""Approximate dashboard queries from mergeable summaries, and a stratified review sample.

The summaries (HyperLogLog++ for distinct counts, the Greenwald-Khanna quantile summary behind
`percentile_approx`) are built per partition and merged, so a month or a category holding a
third of all orders costs a fixed-size sketch, not a task that sees all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.operators import report as rep
from loomstar.operators import star
from loomstar.sources.tables import read_table, read_warehouse

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def _joined(spark: SparkSession, root: str) -> DataFrame:
    wh = read_warehouse(spark, root)
    return star.joined_orders(wh["f_order"], wh["d_product"], wh["d_craftsman"], wh["d_customer"])


def approx_distinct_customers_by_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++ with relative error `rsd`)."""
    return _joined(spark, root).groupBy("report_period").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))


def approx_median_completion_by_month(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per month: exact number of durations and an approximate median with rank error at most
    n / accuracy."""
    d = _joined(spark, root).where(F.col("completion_days").isNotNull())
    return d.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("completion_days", 0.5, accuracy).cast("double").alias("median_estimate"))


def approx_top_categories(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    """Heavy-hitter product types per month: types with at least `share` of the month's orders.

    Counts per (month, type) are combined map-side, so each month costs one row per distinct
    type; the counts are therefore exact, which the estimate bounds allow.
    """
    counts = _joined(spark, root).groupBy("report_period", "product_type").agg(F.count(F.lit(1)).alias("count_estimate"))
    totals = counts.groupBy("report_period").agg(F.sum("count_estimate").alias("_n"))
    return counts.join(totals, "report_period").where(F.col("count_estimate") >= F.lit(share) * F.col("_n")) \
        .select("report_period", "product_type", "count_estimate")


def approx_spend_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per month: approximate deciles of customer spend from the report rows."""
    wh = read_warehouse(spark, root)
    r = rep.customer_report(wh["f_order"], wh["d_product"], wh["d_craftsman"], wh["d_customer"])
    agg = r.groupBy("report_period").agg(
        F.percentile_approx("customer_money", DECILES, accuracy).alias("_q"), F.count(F.lit(1)).alias("n"))
    return agg.select("report_period", F.posexplode("_q").alias("_i", "value"), "n").select(
        "report_period", F.round((F.col("_i") + 1) * 0.1, 1).alias("q"), F.col("value").cast("decimal(15,2)"), "n")


def _uniform(seed: int, *cols: str):
    """A deterministic pseudo-random number in [0, 1) per row from a hash of `cols`, so the
    sample does not depend on partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_orders_by_status(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Stratified sample of fact rows per exact status (NULL its own stratum): each row kept
    with probability `fraction`, and every non-empty stratum keeps at least one row."""
    f = read_table(spark, root, "f_order")
    cols = f.columns
    scored = f.withColumn("_u", _uniform(seed, *cols))
    # One fallback row per stratum (the smallest draw), found with a partial aggregation.
    fallback = scored.groupBy("order_status").agg(F.min(F.struct("_u", *cols)).alias("_r")) \
        .select(*[F.col(f"_r.{c}").alias(c) for c in cols], F.col("_r._u").alias("_u"))
    kept = scored.where(F.col("_u") < fraction)
    return kept.unionByName(fallback.where(F.col("_u") >= fraction)).select(*cols)
