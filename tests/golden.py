"""A hand-made two-batch warehouse with a known report (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from loomstar import schemas

B1 = dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
B2 = dt.datetime(2024, 1, 2, 0, 0, tzinfo=dt.timezone.utc)
D = dt.date

PRODUCTS = [
    (100, "Mittens", "wool mittens", "clothes", Decimal("25.00"), B1),
    (200, "Vase", "clay vase", "decor", Decimal("100.00"), B1),
    (300, "Bear", "knitted bear", "toys", Decimal("40.00"), B2),
]
CRAFTSMEN = [
    (10, "Ana Weaver", "1 Loom St", D(1980, 1, 1), "ana@example.test", B1),
    (20, "Bo Potter", "2 Kiln Rd", D(1975, 5, 5), "bo@example.test", B1),
]
CUSTOMERS = [
    (1, "Cy Buyer", "3 Shop Ln", D(1990, 2, 2), "cy@example.test", B1),
    (2, "Di Buyer", "4 Shop Ln", D(1991, 3, 3), "di@example.test", B1),
    (3, "Ed Buyer", "5 Shop Ln", D(1992, 4, 4), "ed@example.test", B2),
]
# order, product, craftsman, customer, created, completed, status, stamp
ORDERS = [
    (1, 100, 10, 1, D(2022, 1, 5), D(2022, 1, 6), "done", B1),
    (2, 100, 10, 1, D(2022, 1, 10), D(2022, 1, 14), "done", B1),
    (3, 100, 10, 1, D(2022, 1, 31), None, "delivery", B1),
    (4, 200, 20, 1, D(2022, 2, 1), None, "created", B1),
    (5, 200, 20, 2, D(2022, 1, 15), None, "in progress", B1),
    (6, 100, 10, 2, D(2022, 1, 20), None, None, B1),
    (7, 300, 20, 1, D(2022, 3, 2), D(2022, 3, 5), "done", B2),
    (8, 300, 20, 3, D(2022, 3, 3), None, "created", B2),
]

CUSTOMER_ATTRS = {c[0]: c[1:5] for c in CUSTOMERS}

# customer, period, money, platform, orders, avg, median, category, craftsman, created, in progress,
# delivery, done, not done
EXPECTED = [
    (1, "2022-01", "75.00", 8, 3, "25.00", "2.5", "clothes", 10, 0, 0, 1, 2, 1),
    (1, "2022-02", "100.00", 10, 1, "100.00", None, "clothes", 10, 1, 0, 0, 0, 1),
    (2, "2022-01", "125.00", 13, 2, "62.50", None, "clothes", 10, 0, 1, 0, 0, 1),
    (1, "2022-03", "40.00", 4, 1, "40.00", "3.0", "clothes", 10, 0, 0, 0, 1, 0),
    (3, "2022-03", "40.00", 4, 1, "40.00", None, "toys", 20, 1, 0, 0, 0, 1),
]
MONTHLY_CATEGORY = {(1, "2022-02"): "decor", (1, "2022-03"): "toys"}


def expected_rows(rows=EXPECTED, monthly=False):
    out = set()
    for (cid, period, money, fee, n, avg, med, cat, craft, c1, c2, c3, c4, c5) in rows:
        if monthly:
            cat = MONTHLY_CATEGORY.get((cid, period), cat)
        name, address, birthday, email = CUSTOMER_ATTRS[cid]
        out.add((cid, name, address, birthday, email, Decimal(money), fee, n, Decimal(avg),
                 None if med is None else Decimal(med), cat, craft, c1, c2, c3, c4, c5, period))
    return out


def write_warehouse(spark, folder: str) -> str:
    spark.createDataFrame(PRODUCTS, schemas.D_PRODUCT).write.mode("overwrite").parquet(f"{folder}/d_product.parquet")
    spark.createDataFrame(CRAFTSMEN, schemas.D_CRAFTSMAN).write.mode("overwrite").parquet(
        f"{folder}/d_craftsman.parquet")
    spark.createDataFrame(CUSTOMERS, schemas.D_CUSTOMER).write.mode("overwrite").parquet(
        f"{folder}/d_customer.parquet")
    spark.createDataFrame(ORDERS, schemas.F_ORDER).write.mode("overwrite").parquet(f"{folder}/f_order.parquet")
    return folder


def as_set(df):
    return {tuple(r) for r in df.collect()}
