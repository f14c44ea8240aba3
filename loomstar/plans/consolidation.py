"""Merging customer members that are one person.

A customer whose email was missing or spelt differently is stored several times, each time with
some of their orders. The repair keeps one member per person and moves all orders to it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.operators.keys import max_id
from loomstar.operators.skew import split_hot_join
from loomstar.operators.star import hot_ids, order_lines
from loomstar.plans.graph_queries import identity_members
from loomstar.plans.load import now_stamp, run_load
from loomstar.sources import snapshots
from loomstar.sources.fact_months import FactMonths
from loomstar.sources.tables import read_warehouse


def plan_members(customers: DataFrame, last_stored: int) -> tuple[DataFrame, DataFrame]:
    """Which member each person keeps: (people, moves).

    people: kept_id, person_name, person_email and members, one row per person. moves:
    customer_id and kept_id of every other member. Members with an id up to `last_stored` come
    before newer ones, then those with a name and an email, which later loads can match.
    """
    members = identity_members(customers).checkpoint()
    incomplete = F.col("folded_name").isNull() | F.col("folded_email").isNull()
    people = members.groupBy("identity_id").agg(
        F.min(F.struct(F.col("customer_id") > last_stored, incomplete, "customer_id"))["customer_id"].alias("kept_id"),
        F.min("folded_name").alias("person_name"), F.min("folded_email").alias("person_email"),
        F.count("*").alias("members")).checkpoint()
    moves = members.join(people, "identity_id").where("customer_id != kept_id").select("customer_id", "kept_id")
    return people.drop("identity_id"), moves.checkpoint()


def moved_orders(fact: DataFrame, moves: DataFrame, stamp: dt.datetime) -> DataFrame:
    """The orders of removed members, now under the member kept and stamped anew."""
    joined = split_hot_join(fact, moves, "customer_id", hot=hot_ids(fact, "customer_id"), salt_cols=["order_id"])
    return joined.withColumn("load_dttm", F.lit(stamp)).withColumn("customer_id", F.col("kept_id")).select(fact.columns)


def consolidate(spark: SparkSession, warehouse_root: str, run: str, last_stored: int, stamp: dt.datetime) -> str:
    """Publish the warehouse under `warehouse_root` under `run`, with one member per person.

    Orders are neither added nor lost, also where two now share product, craftsman, customer and
    date. The next refresh of a stored report drops the rows of removed members.
    """
    if snapshots.is_committed(spark, run):
        return run
    snapshots.work_root(spark)
    wh = read_warehouse(spark, warehouse_root)
    people, moves = plan_members(wh["d_customer"], last_stored)
    snapshots.write_table(people, f"{run}/_people", "people")
    snapshots.write_table(wh["d_customer"].join(moves, "customer_id", "left_anti"), run, "d_customer")
    moved = spark.read.parquet(snapshots.write_table(moved_orders(wh["f_order"], moves, stamp), f"{run}/_changes", "f_order"))
    months = FactMonths.of(spark, warehouse_root).replace(spark, moved, run)
    for name in ("d_craftsman", "d_product"):  # a run folder holds a whole warehouse
        snapshots.write_table(wh[name], run, name)
    snapshots.commit(spark, run, {"stamp": stamp.isoformat(), "warehouse": warehouse_root, "f_order": asdict(months)})
    return run


def consolidate_customers(spark: SparkSession, root: str, stamp: dt.datetime | None = None) -> DataFrame:
    """Load the batch under `root`, then merge its customer members that are one person.

    One row per person: person_name, person_email, members before the repair, and the number and
    value of the joined orders after it.
    """
    stamp = stamp or now_stamp()
    loaded = run_load(spark, root, root, stamp)
    run = consolidate(spark, loaded, f"{loaded}-consolidated", max_id(read_warehouse(spark, root)["d_customer"], "customer_id"), stamp)
    wh = read_warehouse(spark, run)
    orders = order_lines(wh["f_order"], wh["d_product"], wh["d_craftsman"], drop_undated=False) \
        .groupBy(F.col("customer_id").alias("kept_id")).agg(F.count("*").alias("orders"), F.sum("product_price").alias("revenue"))
    return spark.read.parquet(f"{run}/_people/people.parquet").join(orders, "kept_id", "left").select(
        "person_name", "person_email", "members", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(25,2)").alias("revenue"))
