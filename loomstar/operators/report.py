"""The customer x month report and its building blocks.

Plan shape (see `customer_report`):

    order_lines (fact |><| product |>< craftsman, order grain)
      |-- groupBy(customer_id, report_period)  -> measures      (partial + final aggregation)
      |-- groupBy(customer_id, product_type)   -> top-1 per customer
      '-- groupBy(customer_id, craftsman_id)   -> top-1 per customer
    measures |><| favourites |><| d_customer on customer_id (all aggregated, so no skew)

The three aggregations read the same joined input; Spark reuses its exchanges so the fact is
scanned and shuffled once. Every aggregate is decomposable (sum, count, count_if) or keeps a
buffer bounded by the number of distinct values (the exact median), so a customer holding a
third of all orders is combined map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstar.functions import half_away_mean, platform_fee, status_is
from loomstar.operators.star import order_lines
from loomstar.schemas import REPORT_COLUMNS

MONTH_KEY = ["customer_id", "report_period"]


def _sum_money(col: str = "product_price") -> Column:
    return F.sum(col).cast("decimal(25,2)")


def monthly_measures(lines: DataFrame, keys: list[str] = MONTH_KEY) -> DataFrame:
    """Spend, fee, counts, mean price, median completion days and status counts per group.

    Columns: *keys, customer_money, platform_money, count_order, avg_price_order,
    median_time_order_completed, count_order_created, count_order_in_progress,
    count_order_delivery, count_order_done, count_order_not_done.
    """
    agg = lines.groupBy(*keys).agg(
        _sum_money().alias("_money"),
        F.count("product_price").alias("_priced"),
        F.count(F.lit(1)).alias("count_order"),
        F.median("completion_days").alias("_median"),
        F.count_if(status_is("created")).alias("count_order_created"),
        F.count_if(status_is("in progress")).alias("count_order_in_progress"),
        F.count_if(status_is("delivery")).alias("count_order_delivery"),
        F.count_if(status_is("done")).alias("count_order_done"),
        F.count_if(F.col("order_status") != F.lit("done")).alias("count_order_not_done"),
    )
    return agg.select(
        *keys,
        F.col("_money").cast("decimal(15,2)").alias("customer_money"),
        platform_fee(F.col("_money")).alias("platform_money"),
        "count_order",
        half_away_mean("_money", "_priced").cast("decimal(10,2)").alias("avg_price_order"),
        F.round(F.col("_median").cast("decimal(20,2)"), 1).cast("decimal(10,1)").alias("median_time_order_completed"),
        "count_order_created",
        "count_order_in_progress",
        "count_order_delivery",
        "count_order_done",
        "count_order_not_done",
    )


def top_per_group(counts: DataFrame, group: list[str], value: str, count_col: str) -> DataFrame:
    """Top-1 `value` per `group` by descending count; ties to the smallest value, NULL last.

    `counts` is already aggregated (one row per group and value), so each window partition
    is bounded by the number of distinct values of one group, never by its order count.
    Spark plans the rank-1 filter as a per-partition group limit before the window.
    """
    w = Window.partitionBy(*group).orderBy(F.desc(count_col), F.asc_nulls_last(value))
    return counts.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def category_counts(lines: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Joined orders per customer (and `group`) and product type; NULL type is its own group."""
    keys = (group or ["customer_id"]) + ["product_type"]
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("count_product"))


def craftsman_counts(lines: DataFrame) -> DataFrame:
    """Joined orders per customer and craftsman."""
    return lines.groupBy("customer_id", "craftsman_id").agg(F.count(F.lit(1)).alias("count_orders"))


def top_category(lines: DataFrame, scope: str = "customer") -> DataFrame:
    """Favourite product type per customer (scope "customer") or per customer and month ("month").

    Columns: customer_id[, report_period], top_product_category, order_count.
    """
    group = ["customer_id"] if scope == "customer" else MONTH_KEY
    counts = category_counts(lines, group[:1] if scope == "customer" else group)
    top = top_per_group(counts, group, "product_type", "count_product")
    return top.select(*group, F.col("product_type").alias("top_product_category"),
                      F.col("count_product").alias("order_count"))


def top_craftsman(lines: DataFrame) -> DataFrame:
    """Favourite craftsman per customer. Columns: customer_id, top_craftsman_id, order_count."""
    top = top_per_group(craftsman_counts(lines), ["customer_id"], "craftsman_id", "count_orders")
    return top.select("customer_id", F.col("craftsman_id").alias("top_craftsman_id"),
                      F.col("count_orders").alias("order_count"))


CUSTOMER_ATTRS = ["customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email"]


def assemble_report(lines: DataFrame, customers: DataFrame, category_scope: str = "customer",
                    row_ids: DataFrame | None = None) -> DataFrame:
    """The 18 report columns per customer and month from order lines and d_customer.

    The inner join with d_customer keeps only customers that exist, which is the same as
    restricting orders to joined orders, because existence is a property of the customer.

    With `row_ids` (id, customer_id, report_period) each row also has its `id`, NULL for months that
    have none yet. They join the measures, which their aggregation has just placed by the same key.
    """
    measures = monthly_measures(lines)
    if row_ids is not None:
        measures = measures.join(row_ids.select("id", *MONTH_KEY), MONTH_KEY, "left")
    cat = top_category(lines, category_scope).drop("order_count")
    craft = top_craftsman(lines).drop("order_count")
    cat_keys = ["customer_id"] if category_scope == "customer" else MONTH_KEY
    cust = customers.select(*CUSTOMER_ATTRS)
    out = (
        measures.join(cat, cat_keys)
        .join(craft, "customer_id")
        .join(cust, "customer_id")
    )
    return out.select(*([] if row_ids is None else ["id"]), *REPORT_COLUMNS)


def customer_report(fact: DataFrame, products: DataFrame, craftsmen: DataFrame, customers: DataFrame,
                    category_scope: str = "customer") -> DataFrame:
    """The monthly customer report over all joined orders with a creation date."""
    lines = order_lines(fact, products, craftsmen)
    return assemble_report(lines, customers, category_scope)
