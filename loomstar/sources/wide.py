"""Conforming the four order sources to the common 19-column row and staging the batch.

Source ids only join tables within one source; across sources, people are identified by
(name, email) and products by (name, description, price). Values pass through unchanged:
case, spaces and Unicode form are part of a value. The orders of a customer, craftsman or item
that holds a large share of a source are spread over many tasks when its tables are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar import schemas
from loomstar.operators.skew import hot_keys, split_hot_join
from loomstar.sources.tables import SOURCE_SCHEMAS, conform

W = schemas.WIDE_COLUMNS
ORDER_COLS = [f.name for f in schemas.ORDER_FIELDS]
CRAFTSMAN_COLS = [f.name for f in schemas.CRAFTSMAN_FIELDS]
PRODUCT_COLS = [f.name for f in schemas.PRODUCT_FIELDS]
CUSTOMER_COLS = [f.name for f in schemas.CUSTOMER_FIELDS]

# Natural keys of the dimensions and the fact, in the order they are reported.
CUSTOMER_KEY = ["customer_name", "customer_email"]
CRAFTSMAN_KEY = ["craftsman_name", "craftsman_email"]
PRODUCT_KEY = ["product_name", "product_description", "product_price"]
NATURAL_KEY_COLS = CUSTOMER_KEY + CRAFTSMAN_KEY + PRODUCT_KEY
ORDER_MATCH_KEY = CUSTOMER_KEY + CRAFTSMAN_KEY + PRODUCT_KEY + ["order_created_date"]

MOST_REPEATED = 5_000_000  # repeated order ids that are sent to all tasks, as a table of at most about 100 MB

SOURCE_ORDER_TABLES = ["source1_craft_market_wide", "source2_orders_customers", "source3_orders",
                       "external_products_orders"]


def read_source_wide(wide: DataFrame) -> DataFrame:
    """Source one as the 19-column row, schema-checked; repeats kept."""
    return conform(wide, schemas.WIDE, "source1_craft_market_wide")


def join_source_two(masters_products: DataFrame, orders_customers: DataFrame) -> DataFrame:
    """Orders-with-customers joined to the craftsman catalogue on (product_id, craftsman_id)."""
    mp = conform(masters_products, SOURCE_SCHEMAS["source2_masters_products"], "source2_masters_products")
    oc = conform(orders_customers, SOURCE_SCHEMAS["source2_orders_customers"], "source2_orders_customers")
    return split_hot_join(oc, mp, ["product_id", "craftsman_id"], salt_cols=["order_id"]).select(*W)


def join_source_three(orders: DataFrame, craftsmen: DataFrame, customers: DataFrame) -> DataFrame:
    """Source three orders joined to its craftsmen and customers on their ids."""
    o = conform(orders, SOURCE_SCHEMAS["source3_orders"], "source3_orders")
    c = conform(craftsmen, SOURCE_SCHEMAS["source3_craftsmans"], "source3_craftsmans")
    u = conform(customers, SOURCE_SCHEMAS["source3_customers"], "source3_customers")
    made = split_hot_join(o, c, "craftsman_id", hot=hot_keys(o, "craftsman_id", among=["customer_id"]), salt_cols=["order_id"])
    return split_hot_join(made, u, "customer_id", hot=hot_keys(o, "customer_id"), salt_cols=["order_id"]).select(*W)


def join_source_external(products_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """External product orders joined to external customers on customer_id."""
    po = conform(products_orders, SOURCE_SCHEMAS["external_products_orders"], "external_products_orders")
    u = conform(customers, SOURCE_SCHEMAS["external_customers"], "external_customers")
    return split_hot_join(po, u, "customer_id", salt_cols=["order_id"]).select(*W)


def source_rows(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The 19-column rows of each source before the union, keyed by source tag."""
    return {
        "source1": read_source_wide(sources["source1_craft_market_wide"]),
        "source2": join_source_two(sources["source2_masters_products"], sources["source2_orders_customers"]),
        "source3": join_source_three(sources["source3_orders"], sources["source3_craftsmans"],
                                     sources["source3_customers"]),
        "external": join_source_external(sources["external_products_orders"], sources["external_customers"]),
    }


def unify_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Union of the four sources with each distinct 19-column row once (NULL equal to NULL).

    Equal rows share their order id, so only the rows of orders that are delivered more than once
    are compared. All others stay where the joins leave them, unless too many orders are repeated.
    """
    ids = reduce(DataFrame.unionByName, [sources[t].select(F.col("order_id").alias("_repeated")) for t in SOURCE_ORDER_TABLES])
    repeated = ids.groupBy("_repeated").count().where("count > 1").select("_repeated").checkpoint()
    if repeated.count() > MOST_REPEATED:
        return reduce(DataFrame.unionByName, source_rows(sources).values()).distinct()
    # A repeated craftsman, customer or item would repeat its orders, too.
    once = {t: df if t in SOURCE_ORDER_TABLES else df.distinct() for t, df in sources.items()}
    rows = reduce(DataFrame.unionByName, source_rows(once).values())
    is_repeated = F.col("order_id").eqNullSafe(F.col("_repeated"))
    return rows.join(F.broadcast(repeated), is_repeated, "left_anti") \
        .unionByName(rows.join(F.broadcast(repeated), is_repeated, "left_semi").distinct())


def _null_list(cols: list[str], names: list[str] | None = None) -> Column:
    names = names or cols
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(n)) for c, n in zip(cols, names)])


def has_null_key() -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NATURAL_KEY_COLS])


def reject_null_key_rows(staged: DataFrame) -> DataFrame:
    """Staged rows with a NULL in any natural-key column, with the NULL columns listed in `reason`."""
    return staged.where(has_null_key()).select(_null_list(NATURAL_KEY_COLS).alias("reason"), *W)


def rejected_rows_by_source(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and reason: the source's conformed order rows (repeats kept) that the load
    quarantines because a natural-key column is NULL, so the feed can be fixed upstream."""
    parts = [rows.where(has_null_key()).select(F.lit(tag).alias("source"), _null_list(NATURAL_KEY_COLS).alias("reason"))
             for tag, rows in source_rows(sources).items()]
    return reduce(DataFrame.unionByName, parts).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))


def accepted_rows(staged: DataFrame) -> DataFrame:
    """Staged rows whose natural keys are all present (the rows that can become facts)."""
    return staged.where(~has_null_key())


def with_key(staged: DataFrame, key: list[str]) -> DataFrame:
    """Staged rows whose `key` columns are all present (the rows that can supply members)."""
    return staged.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))


# Entity definitions: (entity, key columns, attribute columns).
ENTITIES = [
    ("craftsman", CRAFTSMAN_KEY, ["craftsman_address", "craftsman_birthday"]),
    ("customer", CUSTOMER_KEY, ["customer_address", "customer_birthday"]),
    ("product", PRODUCT_KEY, ["product_type"]),
]


def distinct_dimension_members(staged: DataFrame) -> DataFrame:
    """Distinct craftsman, customer and product member tuples of the batch, in one shape."""
    parts = [
        staged.select(F.lit("craftsman").alias("entity"), F.col("craftsman_name").alias("name"),
                      F.col("craftsman_address").alias("address_or_description"),
                      F.col("craftsman_birthday").alias("birthday"),
                      F.col("craftsman_email").alias("email_or_type"),
                      F.lit(None).cast(schemas.MONEY).alias("price")),
        staged.select(F.lit("customer").alias("entity"), F.col("customer_name").alias("name"),
                      F.col("customer_address").alias("address_or_description"),
                      F.col("customer_birthday").alias("birthday"),
                      F.col("customer_email").alias("email_or_type"),
                      F.lit(None).cast(schemas.MONEY).alias("price")),
        staged.select(F.lit("product").alias("entity"), F.col("product_name").alias("name"),
                      F.col("product_description").alias("address_or_description"),
                      F.lit(None).cast("date").alias("birthday"),
                      F.col("product_type").alias("email_or_type"),
                      F.col("product_price").alias("price")),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def key_text(cols: list[str]) -> Column:
    """Key values joined with ' | ': dates ISO, prices with two decimals."""
    return F.concat_ws(" | ", *[F.col(c).cast("string") for c in cols])


def source_key_conflicts(staged: DataFrame) -> DataFrame:
    """Natural keys delivered with two or more distinct attribute sets (NULL equal to NULL).

    Distinct (key, attributes) first, then a count per key: two shuffles, each bounded by the
    number of distinct members rather than by the order count of a hot key.
    """
    entities = ENTITIES + [("order", ORDER_MATCH_KEY, ["order_completion_date", "order_status"])]
    parts = []
    for entity, key, attrs in entities:
        parts.append(
            with_key(staged, key).select(*key, *attrs).distinct()
            .groupBy(*key).agg(F.count(F.lit(1)).alias("variants"))
            .where("variants >= 2")
            .select(F.lit(entity).alias("entity"), key_text(key).alias("key_text"), "variants")
        )
    return reduce(DataFrame.unionByName, parts)


def source_orphan_orders(sources: dict[str, DataFrame]) -> DataFrame:
    """Source order rows that the source joins drop, with the side that is missing."""
    out_cols = ["source", "order_id", "customer_id", "craftsman_id", "product_id", "missing"]
    oc = sources["source2_orders_customers"]
    mp = sources["source2_masters_products"].select("product_id", "craftsman_id").distinct()
    two = (oc.join(mp, ["product_id", "craftsman_id"], "left_anti")
           .select(F.lit("source2").alias("source"), "order_id", "customer_id", "craftsman_id", "product_id",
                   F.lit("item").alias("missing")))
    o3 = sources["source3_orders"]
    c3 = sources["source3_craftsmans"].select("craftsman_id", F.lit(True).alias("_has_c"))
    u3 = sources["source3_customers"].select("customer_id", F.lit(True).alias("_has_u"))
    three = (o3.join(c3, "craftsman_id", "left").join(u3, "customer_id", "left")
             .where(F.col("_has_c").isNull() | F.col("_has_u").isNull())
             .select(F.lit("source3").alias("source"), "order_id", "customer_id", "craftsman_id", "product_id",
                     F.concat_ws(",", F.when(F.col("_has_c").isNull(), F.lit("craftsman")),
                                 F.when(F.col("_has_u").isNull(), F.lit("customer"))).alias("missing")))
    ext = (sources["external_products_orders"]
           .join(sources["external_customers"].select("customer_id"), "customer_id", "left_anti")
           .select(F.lit("external").alias("source"), "order_id", "customer_id", "craftsman_id", "product_id",
                   F.lit("customer").alias("missing")))
    return two.unionByName(three).unionByName(ext).select(*out_cols)


def cross_source_orders(sources: dict[str, DataFrame]) -> DataFrame:
    """Order match keys found in two or more sources, with row and version counts."""
    tagged = reduce(
        DataFrame.unionByName,
        [rows.select(F.lit(tag).alias("source"), *ORDER_MATCH_KEY, "order_completion_date", "order_status")
         for tag, rows in source_rows(sources).items()],
    )
    keyed = tagged.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ORDER_MATCH_KEY]))
    grouped = keyed.groupBy(*ORDER_MATCH_KEY).agg(
        F.array_sort(F.collect_set("source")).alias("_sources"),
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set(F.struct("order_completion_date", "order_status"))).cast("long").alias("n_versions"),
    )
    return grouped.where(F.size("_sources") >= 2).select(
        key_text(ORDER_MATCH_KEY).alias("key_text"),
        F.array_join("_sources", ",").alias("sources"),
        "n_rows",
        "n_versions",
    )
