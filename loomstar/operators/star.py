"""Joining the order fact to its dimensions.

A "joined order" is an f_order row whose customer, craftsman and product ids all find a
dimension row. Customer existence and attributes are per customer, so jobs that group by
customer join d_customer *after* aggregating: the hot wholesale customer then costs one row
per month instead of a tenth of the fact flowing through one join partition. The product and
craftsman joins happen at order grain because they feed the measures; products and craftsmen
holding a large share of the fact are salted, and Spark still broadcasts either dimension
when it is small. Where the customer join has to happen at order grain, the
customers holding a large share of the fact are salted (`skew.split_hot_join`) so their
orders are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.functions import completion_days, latest_stamp, report_period
from loomstar.operators.skew import hot_keys, split_hot_join

STAMPS = ["order_load_dttm", "customer_load_dttm", "craftsman_load_dttm", "product_load_dttm"]


DIMENSION_IDS = ["customer_id", "craftsman_id", "product_id"]


def hot_ids(fact: DataFrame, id_col: str) -> list:
    """Values of one of `DIMENSION_IDS` with a large share of the fact; one pass counts all three."""
    return hot_keys(fact, id_col, among=DIMENSION_IDS)


def order_lines(
    fact: DataFrame,
    products: DataFrame,
    craftsmen: DataFrame,
    drop_undated: bool = True,
    with_stamps: bool = False,
) -> DataFrame:
    """Fact rows joined to their product and craftsman (inner joins), one row per fact row.

    Columns: order_id, customer_id, craftsman_id, product_id, product_price, product_type,
    order_created_date, completion_days, order_status, report_period and, with `with_stamps`,
    order_load_dttm, craftsman_load_dttm, product_load_dttm and lines_stamp (their greatest).
    The customer join is left to the caller (see module doc).
    """
    f = fact
    if drop_undated:
        f = f.where(F.col("order_created_date").isNotNull())
    f_cols = [
        "order_id", "customer_id", "craftsman_id", "product_id",
        "order_created_date", "order_completion_date", "order_status",
    ]
    if with_stamps:
        f = f.select(*f_cols, F.col("load_dttm").alias("order_load_dttm"))
        p = products.select("product_id", "product_price", "product_type",
                            F.col("load_dttm").alias("product_load_dttm"))
        c = craftsmen.select("craftsman_id", F.col("load_dttm").alias("craftsman_load_dttm"))
        craftsman_how = "inner"
    else:
        f = f.select(*f_cols)
        p = products.select("product_id", "product_price", "product_type")
        c = craftsmen.select("craftsman_id")
        craftsman_how = "left_semi"
    with_product = split_hot_join(f, p, "product_id", hot=hot_ids(fact, "product_id"),
                                  salt_cols=["order_id"])
    joined = split_hot_join(with_product, c, "craftsman_id", craftsman_how,
                            hot=hot_ids(fact, "craftsman_id"), salt_cols=["order_id"])
    out = [
        "order_id", "customer_id", "craftsman_id", "product_id", "product_price", "product_type",
        "order_created_date", completion_days().alias("completion_days"), "order_status",
        report_period().alias("report_period"),
    ]
    if with_stamps:
        out += [*STAMPS[:1], *STAMPS[2:],
                latest_stamp("order_load_dttm", "craftsman_load_dttm", "product_load_dttm").alias("lines_stamp")]
    return joined.select(*out)


def existing_customers(customers: DataFrame) -> DataFrame:
    """Distinct customer ids of the dimension (it promises unique ids, so no shuffle is added)."""
    return customers.select("customer_id")


def joined_orders(fact: DataFrame, products: DataFrame, craftsmen: DataFrame, customers: DataFrame,
                  drop_undated: bool = True) -> DataFrame:
    """Order lines restricted to customers present in d_customer, at order grain."""
    lines = order_lines(fact, products, craftsmen, drop_undated=drop_undated)
    return split_hot_join(lines, existing_customers(customers), "customer_id", "left_semi",
                          hot=hot_ids(fact, "customer_id"), salt_cols=["order_id"])


def order_detail(fact: DataFrame, products: DataFrame, craftsmen: DataFrame, customers: DataFrame) -> DataFrame:
    """Each joined order with customer attributes, price, category, craftsman, completion days,
    period and the load stamps of the fact and its three dimension rows."""
    lines = order_lines(fact, products, craftsmen, drop_undated=False, with_stamps=True)
    cust = customers.select(
        "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email",
        F.col("load_dttm").alias("customer_load_dttm"),
    )
    joined = split_hot_join(lines, cust, "customer_id", hot=hot_ids(fact, "customer_id"), salt_cols=["order_id"])
    return joined.select(
        "order_id", "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email",
        "product_id", "product_price", "product_type", "craftsman_id", "completion_days", "order_status",
        "report_period", *STAMPS,
    )


def changed_orders(fact: DataFrame, products: DataFrame, craftsmen: DataFrame, customers: DataFrame,
                   mark) -> DataFrame:
    """Joined orders where any of the four load stamps is strictly after `mark`.

    Columns: order_id, customer_id, newest_stamp (greatest of the four stamps).
    """
    lines = order_lines(fact, products, craftsmen, drop_undated=False, with_stamps=True)
    cust = customers.select("customer_id", F.col("load_dttm").alias("customer_load_dttm"))
    newest = latest_stamp("lines_stamp", "customer_load_dttm")
    return (
        split_hot_join(lines, cust, "customer_id", hot=hot_ids(fact, "customer_id"), salt_cols=["order_id"])
        .select("order_id", "customer_id", newest.alias("newest_stamp"))
        .where(F.col("newest_stamp") > F.lit(mark))
    )


def customer_change_stamps(fact: DataFrame, products: DataFrame, craftsmen: DataFrame,
                           customers: DataFrame, drop_undated: bool = False) -> DataFrame:
    """Per customer with a joined order: the newest stamp over their joined orders (including
    the customer row's own stamp) and the oldest such per-order newest stamp.

    Pre-aggregates order lines by customer before touching d_customer, so the hot customer
    reaches the join as one row. Columns: customer_id, newest_stamp, oldest_order_stamp.
    `oldest_order_stamp` tells whether some joined order was complete at an earlier mark.
    """
    lines = order_lines(fact, products, craftsmen, drop_undated=drop_undated, with_stamps=True)
    per_customer = lines.groupBy("customer_id").agg(
        F.max("lines_stamp").alias("lines_newest"),
        F.min("lines_stamp").alias("lines_oldest"),
    )
    cust = customers.select("customer_id", F.col("load_dttm").alias("customer_load_dttm"))
    return per_customer.join(cust, "customer_id").select(
        "customer_id",
        F.greatest("lines_newest", "customer_load_dttm").alias("newest_stamp"),
        F.greatest("lines_oldest", "customer_load_dttm").alias("oldest_order_stamp"),
    )
