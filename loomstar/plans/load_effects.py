"""What a load did: to the figures already published, and to every order the sources delivered."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.functions import platform_fee, status_is
from loomstar.operators.key_filter import likely_matches
from loomstar.operators.keys import max_id
from loomstar.operators.star import order_lines
from loomstar.plans.load import DIMENSIONS, FACT_MATCH_KEY, now_stamp, run_load, with_member_ids
from loomstar.sources import wide as wd
from loomstar.sources.tables import read_sources, read_warehouse

TOTALS = ["orders", "done", "gross", "platform_money"]
OUTCOMES = ["orphaned", "rejected", "superseded", "stored"]  # the first that applies counts


def monthly_totals(before: dict[str, DataFrame], after: dict[str, DataFrame], stamp: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The report's orders, finished orders, spend and fees per month, of a warehouse before and after the load `stamp`.

    A load keeps ids and prices of stored members. So most orders count alike in both states and are joined
    to their members once; only orders that the load changed are read from both.
    """
    changed = after["f_order"].where(F.col("load_dttm") == F.lit(stamp)).select("order_id")
    replaced = likely_matches(before["f_order"], changed, "order_id").join(changed, "order_id", "left_semi")
    facts = after["f_order"].unionByName(replaced.withColumn("load_dttm", F.lit(None).cast("timestamp")))
    lines = order_lines(facts, after["d_product"], after["d_craftsman"], with_stamps=True)
    known = [F.col(id_col) <= max_id(before[name], id_col) for name, id_col, _, _ in DIMENSIONS]
    is_new = F.coalesce(F.col("order_load_dttm") == F.lit(stamp), F.lit(False))
    states = {"before": reduce(Column.__and__, known, ~is_new), "after": F.col("order_load_dttm").isNotNull()}
    per_customer = lines.groupBy("customer_id", "report_period").agg(*[total for name, holds in states.items() for total in (
        F.count_if(holds).alias(f"orders_{name}"), F.count_if(holds & status_is("done")).alias(f"done_{name}"),
        F.sum(F.when(holds, F.col("product_price"))).cast("decimal(25,2)").alias(f"gross_{name}"))])
    totals = per_customer.join(after["d_customer"].select("customer_id"), "customer_id", "left_semi").groupBy("report_period").agg(
        *[total for name in states for total in (
            F.sum(f"orders_{name}").alias(f"orders_{name}"), F.sum(f"done_{name}").alias(f"done_{name}"),
            F.sum(f"gross_{name}").cast("decimal(25,2)").alias(f"gross_{name}"),
            F.sum(platform_fee(F.col(f"gross_{name}"))).alias(f"platform_money_{name}"))]).checkpoint()
    one, two = (totals.select("report_period", *[F.col(f"{c}_{name}").alias(c) for c in TOTALS]) for name in states)
    return one, two


def changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose totals differ between two states; a missing month counts as zero."""
    named = [state.select("report_period", *[F.col(c).alias(f"{c}_{name}") for c in TOTALS])
             for state, name in ((before, "before"), (after, "after"))]
    columns = [f"{c}_{name}" for c in TOTALS for name in ("before", "after")]
    both = named[0].join(named[1], "report_period", "full") \
        .select("report_period", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in columns])
    return both.where(reduce(lambda a, b: a | b, [F.col(f"{c}_before") != F.col(f"{c}_after") for c in TOTALS]))


def restated_months(spark: SparkSession, root: str, stamp: dt.datetime | None = None) -> DataFrame:
    """Months whose published figures change when the batch under `root` is loaded, so that
    they can be corrected: the totals of the stored warehouse and those after the load."""
    stamp = stamp or now_stamp()
    loaded = run_load(spark, root, root, stamp)
    return changed_months(*monthly_totals(read_warehouse(spark, root), read_warehouse(spark, loaded), stamp))


def order_outcomes(sources: dict[str, DataFrame], wh: dict[str, DataFrame]) -> DataFrame:
    """source, order_id and outcome of every order delivered, given the warehouse after the load.

    An order is orphaned if its source's join drops it, rejected if a natural key has a NULL,
    and superseded if the fact under its key holds another completion date or status. All
    others are stored. Repeated rows of an order count once.
    """
    tags = ["source1", "source2", "source3", "external"]
    delivered = reduce(DataFrame.unionByName, [sources[table].select(F.lit(tag).alias("source"), "order_id")
                                               for tag, table in zip(tags, wd.SOURCE_ORDER_TABLES)]).distinct()
    state = ["order_completion_date", "order_status"]
    joined = reduce(DataFrame.unionByName, [
        rows.select(F.lit(tag).alias("source"), "order_id", *wd.ORDER_MATCH_KEY, *state)
        for tag, rows in wd.source_rows(sources).items()])
    # One delivered row; it can name several stored members, of which one may hold the fact.
    row = ["source", "order_id", "_rejected", "_members", "order_created_date", *state]
    named = with_member_ids(joined.withColumns({"_rejected": wd.has_null_key(), "_members": F.xxhash64(*wd.NATURAL_KEY_COLS)}), wh, row, "left")
    facts = wh["f_order"].select(*[F.col(c).alias(f"_{c}") for c in FACT_MATCH_KEY + state], F.lit(True).alias("_held"))
    same = [F.col(c) == F.col(f"_{c}") for c in FACT_MATCH_KEY] + [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in state]
    place = F.when(F.col("_rejected"), 1).when(F.col("order_created_date").isNotNull() & F.col("_held").isNull(), 2).otherwise(3)
    known = named.join(facts, reduce(lambda a, b: a & b, same), "left").groupBy(*row).agg(F.max(place).alias("_place")) \
        .groupBy("source", "order_id").agg(F.min("_place").alias("_place"))
    outcome = F.array(*map(F.lit, OUTCOMES))[F.coalesce("_place", F.lit(0))]
    return delivered.join(known, ["source", "order_id"], "left").select("source", "order_id", outcome.alias("outcome"))


def load_reconciliation(spark: SparkSession, root: str, stamp: dt.datetime | None = None) -> DataFrame:
    """Per source and outcome, the number of delivered orders after loading the batch under
    `root`. A source's four counts add up to the orders it delivered."""
    loaded = run_load(spark, root, root, stamp or now_stamp())
    counts = order_outcomes(read_sources(spark, root), read_warehouse(spark, loaded)) \
        .groupBy("source", "outcome").agg(F.count("order_id").alias("orders"))
    listed = lambda names: F.explode(F.array(*map(F.lit, names)))
    every = spark.range(1).select(listed(["source1", "source2", "source3", "external"]).alias("source")) \
        .select("source", listed(OUTCOMES).alias("outcome"))
    return every.join(counts, ["source", "outcome"], "left").select("source", "outcome", F.coalesce("orders", F.lit(0)).alias("orders"))
