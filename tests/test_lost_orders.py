import pytest
from conftest import data_root
from oracle import assert_same, duck
from pyspark.sql import functions as F

from loomstar.plans import lost_orders
from loomstar.sources.tables import read_warehouse


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_lost_orders_match_sql(spark, sf):
    root = data_root(sf)
    assert_same(lost_orders.orders_lost_to_rejection(spark, root), duck(root), lost_orders.ORDERS_LOST_TO_REJECTION_SQL)


def test_nothing_rejected_means_nothing_lost(spark):
    root = data_root("sf0.001")
    rejected = spark.read.parquet(f"{root}/load_quarantine.parquet")
    assert lost_orders.lost_orders(rejected.where("false"), read_warehouse(spark, root)).count() == 0


def test_row_naming_nothing_matches_any_order_of_its_day(spark):
    root = data_root("sf0.001")
    wh = read_warehouse(spark, root)
    day = wh["f_order"].join(wh["d_customer"], "customer_id").first()["order_created_date"]
    rejected = spark.read.parquet(f"{root}/load_quarantine.parquet")
    blank = spark.createDataFrame([("source1", 1, day), ("source1", 2, None)], "source string, order_id long, order_created_date date")
    rows = rejected.where("false").unionByName(blank, allowMissingColumns=True)
    assert [r["order_id"] for r in lost_orders.lost_orders(rows, wh).collect()] == [2]


def test_incomplete_names_are_looked_up_in_the_dimensions(spark):
    """Made-up people and products."""
    wh = {
        "d_customer": spark.createDataFrame([(1, "Ann", "a@x.test"), (2, "Ann", "b@x.test")], "customer_id long, customer_name string, customer_email string"),
        "d_craftsman": spark.createDataFrame([(5, "Bo", "bo@x.test")], "craftsman_id long, craftsman_name string, craftsman_email string"),
        "d_product": spark.createDataFrame([(8, "Mug", "blue", 3)], "product_id long, product_name string, product_description string, product_price long")}
    asked = spark.createDataFrame(
        [(1, "Ann", None, "Bo", "bo@x.test", "Mug", None, None),   # its craftsman is known
         (2, "Ann", None, None, None, None, None, None),           # two members have the name
         (3, "Ann", "a@x.test", "Cy", "cy@x.test", None, None, None),  # nobody has the craftsman's name
         (4, None, None, None, None, None, None, None)],
        "key long, customer_name string, customer_email string, craftsman_name string, craftsman_email string, "
        "product_name string, product_description string, product_price long").withColumn("order_created_date", F.lit("2026-01-05").cast("date"))
    found = lost_orders._members_named(asked, wh).select("key", "customer_id", "craftsman_id", "product_id").collect()
    assert sorted(map(tuple, found), key=str) == [(1, None, 5, None), (2, 1, None, None), (2, 2, None, None), (4, None, None, None)]
