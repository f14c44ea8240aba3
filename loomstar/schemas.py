"""Declared schemas of the sources, the warehouse, the report and its load log."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

ORDER_FIELDS = [
    T.StructField("order_id", T.LongType()),
    T.StructField("order_created_date", T.DateType()),
    T.StructField("order_completion_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
]
CRAFTSMAN_FIELDS = [
    T.StructField("craftsman_id", T.LongType()),
    T.StructField("craftsman_name", T.StringType()),
    T.StructField("craftsman_address", T.StringType()),
    T.StructField("craftsman_birthday", T.DateType()),
    T.StructField("craftsman_email", T.StringType()),
]
PRODUCT_FIELDS = [
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("product_price", MONEY),
]
CUSTOMER_FIELDS = [
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_address", T.StringType()),
    T.StructField("customer_birthday", T.DateType()),
    T.StructField("customer_email", T.StringType()),
]

# The common 19-column order row every source is conformed to.
WIDE = T.StructType(ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + CUSTOMER_FIELDS)
WIDE_COLUMNS = WIDE.fieldNames()

LOAD_STAMP = T.StructField("load_dttm", T.TimestampType())

D_CRAFTSMAN = T.StructType(CRAFTSMAN_FIELDS + [LOAD_STAMP])
D_PRODUCT = T.StructType(PRODUCT_FIELDS + [LOAD_STAMP])
D_CUSTOMER = T.StructType(CUSTOMER_FIELDS + [LOAD_STAMP])
F_ORDER = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("craftsman_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_created_date", T.DateType()),
        T.StructField("order_completion_date", T.DateType()),
        T.StructField("order_status", T.StringType()),
        LOAD_STAMP,
    ]
)

WAREHOUSE = {
    "d_craftsman": D_CRAFTSMAN,
    "d_product": D_PRODUCT,
    "d_customer": D_CUSTOMER,
    "f_order": F_ORDER,
}


def _f(name: str, dtype: T.DataType, comment: str, nullable: bool = False) -> T.StructField:
    return T.StructField(name, dtype, nullable, metadata={"comment": comment})


# Customer x month report. Every column is required except the median.
REPORT_COLUMNS_SCHEMA = T.StructType(
    [
        _f("customer_id", T.LongType(), "customer id"),
        _f("customer_name", T.StringType(), "customer full name"),
        _f("customer_address", T.StringType(), "customer address"),
        _f("customer_birthday", T.DateType(), "customer birthday"),
        _f("customer_email", T.StringType(), "customer email"),
        _f("customer_money", MONEY, "amount the customer spent in the month"),
        _f("platform_money", T.LongType(), "fee kept by the marketplace: a tenth of customer_money, rounded half up"),
        _f("count_order", T.LongType(), "number of the customer's orders in the month"),
        _f("avg_price_order", T.DecimalType(10, 2), "mean price of one order in the month"),
        _f("median_time_order_completed", T.DecimalType(10, 1),
           "typical wait for a finished order: middle value of its days until completion", nullable=True),
        _f("top_product_category", T.StringType(), "the customer's most ordered product category"),
        _f("top_craftsman_id", T.LongType(), "the customer's most ordered craftsman; ties to the smallest id"),
        _f("count_order_created", T.LongType(), "orders in status created"),
        _f("count_order_in_progress", T.LongType(), "orders in status in progress"),
        _f("count_order_delivery", T.LongType(), "orders in delivery"),
        _f("count_order_done", T.LongType(), "orders done"),
        _f("count_order_not_done", T.LongType(), "orders with a status other than done"),
        _f("report_period", T.StringType(), "calendar month in which the orders were placed, as YYYY-MM"),
    ]
)
REPORT_COLUMNS = REPORT_COLUMNS_SCHEMA.fieldNames()

STORED_REPORT = T.StructType([_f("id", T.LongType(), "report row id")] + REPORT_COLUMNS_SCHEMA.fields)
STORED_REPORT_COLUMNS = STORED_REPORT.fieldNames()
REPORT_REQUIRED = [f.name for f in STORED_REPORT.fields if not f.nullable]
# Columns a refresh refuses to publish with NULLs: ids, keys and counts, which the report
# itself produces. Customer attributes, money and favourites pass through values the
# warehouse accepts as NULL (a NULL birthday or price in a source); their declared NOT NULL
# rules are counted and recorded beside each run instead of blocking it.
REPORT_BLOCKING = ["id", "customer_id", "report_period", "count_order", "count_order_created",
                   "count_order_in_progress", "count_order_delivery", "count_order_done",
                   "count_order_not_done"]

LOAD_LOG = T.StructType(
    [
        _f("id", T.LongType(), "log row id"),
        _f("load_dttm", T.TimestampType(), "newest warehouse load stamp covered by the refresh"),
    ]
)
