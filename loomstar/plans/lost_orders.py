"""Rejected orders that never arrived, to ask the sources for them again.

A load rejects an order row whose customer, craftsman or product is not fully named. Often the
order comes again, complete, with a later batch. Whether it did is decided by everything that
the rejected row does name: its date and those of its natural-key columns that are not NULL.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.operators.key_filter import likely_matches
from loomstar.plans.load import DIMENSIONS
from loomstar.sources.tables import read_warehouse
from loomstar.sources.wide import NATURAL_KEY_COLS

ORDERS_LOST_TO_REJECTION_SQL = f"""
WITH stored AS (
  SELECT DISTINCT order_created_date, {", ".join(NATURAL_KEY_COLS)}
  FROM f_order JOIN d_customer USING (customer_id) JOIN d_craftsman USING (craftsman_id) JOIN d_product USING (product_id)),
arrived AS (
  SELECT DISTINCT q.source, q.order_id FROM load_quarantine q JOIN stored s ON s.order_created_date = q.order_created_date
  AND {" AND ".join(f"(q.{c} IS NULL OR q.{c} = s.{c})" for c in NATURAL_KEY_COLS)})
SELECT source, order_id, count(*), max(load_dttm), max(product_price)
FROM load_quarantine q ANTI JOIN arrived a ON a.source = q.source AND a.order_id = q.order_id
GROUP BY source, order_id
"""


def _named(columns: list[str]) -> Column:
    return F.concat_ws(",", *[F.when(F.col(c).isNotNull(), F.lit(c)) for c in columns])


def _subsets(columns: list[str], least: int = 0) -> list[tuple[str, ...]]:
    return [part for size in range(least, len(columns) + 1) for part in combinations(columns, size)]


def _members_named(rows: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """key, order_created_date and the ids of members that each of `rows` names.

    These are its completely named members or, if there are none, all that fit one incomplete name.
    Other ids are NULL. Rows that name a member the warehouse doesn't have drop.
    """
    whole = {name: reduce(Column.__and__, [F.col(c).isNotNull() for c in key]) for name, _, key, _ in DIMENSIONS}
    partly = F.coalesce(*[F.when(_named(key) != "", F.lit(name)) for name, _, key, _ in DIMENSIONS])
    only = F.when(~reduce(Column.__or__, whole.values()), partly)
    found = rows.select("key", "order_created_date", *[
        F.when(whole[name] | only.eqNullSafe(F.lit(name)), F.xxhash64(_named(key), *key)).alias(name) for name, _, key, _ in DIMENSIONS])
    for name, id_col, key, _ in DIMENSIONS:
        names = [F.when(reduce(Column.__and__, [F.col(c).isNotNull() for c in part]), F.xxhash64(F.lit(",".join(part)), *part))
                 for part in _subsets(key, 1)]
        members = wh[name].select(id_col, F.explode(F.array(*names)).alias(name))
        found = found.join(members, name, "left").where(F.col(name).isNull() | F.col(id_col).isNotNull()).drop(name)
    return found


def lost_orders(rejected: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """Orders of `rejected` that no stored order matches: source, order_id, rejections,
    last_rejected and price.

    Rejected rows are few next to the stored orders. So the names in them are looked up in the
    dimensions, and stored orders are found by date and the ids known. Only stored orders found
    that way are moved and compared with everything that the rejected row names.
    """
    content = ["order_created_date", *NATURAL_KEY_COLS]
    key = F.struct(*[F.xxhash64(F.lit(half), _named(content), *content).alias(half) for half in ("high", "low")])
    rows = rejected.withColumn("key", F.when(F.col("order_created_date").isNotNull(), key))
    asked = rows.where("key is not null").select("key", *content).distinct()

    ids = [id_col for _, id_col, _, _ in DIMENSIONS]
    places = _members_named(asked, wh).select("key", F.xxhash64(_named(ids), "order_created_date", *ids).alias("place"))
    stored = wh["f_order"].where("order_created_date is not null").select(
        F.col("order_created_date").alias("_order_created_date"), *ids,
        F.explode(F.array(*[F.xxhash64(F.lit(",".join(part)), "order_created_date", *part) for part in _subsets(ids)])).alias("place"))
    near = likely_matches(stored, places, "place").join(places, "place").drop("place").distinct()
    for name, id_col, columns, _ in DIMENSIONS:
        near = near.join(wh[name].select(id_col, *[F.col(c).alias(f"_{c}") for c in columns]), id_col)
    same = reduce(Column.__and__, [F.col(c).isNull() | (F.col(c) == F.col(f"_{c}")) for c in content])
    arrived = near.join(asked, "key").where(same).select("key").distinct().withColumn("arrived", F.lit(True))
    return rows.join(arrived, "key", "left").groupBy("source", "order_id").agg(
        F.count("*").alias("rejections"), F.max("load_dttm").alias("last_rejected"), F.max("product_price").alias("price"),
        F.max("arrived").alias("arrived")).where("arrived is null").drop("arrived")


def orders_lost_to_rejection(spark: SparkSession, root: str) -> DataFrame:
    """Rejected orders under `root` that never reached the warehouse, with their price."""
    return lost_orders(spark.read.parquet(f"{root}/load_quarantine.parquet"), read_warehouse(spark, root))
