"""Reading the marketplace tables and validating their schemas.

A warehouse or batch lives in one folder (a local path or any Hadoop file system URI) that
holds one Parquet dataset per table, named `<table>.parquet`. Readers project to the
declared columns and cast them to the declared types, so scans prune to what each job needs
and a wrongly typed column fails before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstar import schemas
from loomstar.sources.fact_months import FactMonths

# Declared schemas of the source tables of one batch.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "source1_craft_market_wide": schemas.WIDE,
    "source2_masters_products": T.StructType(schemas.CRAFTSMAN_FIELDS + schemas.PRODUCT_FIELDS),
    "source2_orders_customers": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("craftsman_id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
        ]
        + schemas.ORDER_FIELDS[1:]
        + schemas.CUSTOMER_FIELDS[1:]
    ),
    "source3_orders": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("craftsman_id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
        ]
        + schemas.ORDER_FIELDS[1:]
        + schemas.PRODUCT_FIELDS[1:]
    ),
    "source3_craftsmans": T.StructType(schemas.CRAFTSMAN_FIELDS),
    "source3_customers": T.StructType(schemas.CUSTOMER_FIELDS),
    "external_products_orders": T.StructType(
        schemas.ORDER_FIELDS + schemas.CRAFTSMAN_FIELDS + schemas.PRODUCT_FIELDS + [schemas.CUSTOMER_FIELDS[0]]
    ),
    "external_customers": T.StructType(schemas.CUSTOMER_FIELDS),
}

ALL_SCHEMAS: dict[str, T.StructType] = {**SOURCE_SCHEMAS, **schemas.WAREHOUSE}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it in a type that cannot be read as declared."""


def _castable(actual: T.DataType, wanted: T.DataType) -> bool:
    if actual == wanted:
        return True
    if isinstance(wanted, T.LongType):
        return isinstance(actual, (T.IntegerType, T.ShortType, T.ByteType, T.LongType))
    if isinstance(wanted, T.DecimalType):
        if isinstance(actual, T.DecimalType):
            return actual.precision - actual.scale <= wanted.precision - wanted.scale and actual.scale <= wanted.scale
        return isinstance(actual, (T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(wanted, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return False


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Select the declared columns in declared order and types, or raise SchemaMismatch.

    Only lossless widenings are accepted (int to bigint, a narrower decimal to a wider one),
    so values pass through unchanged.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"{field.name}: missing")
        elif not _castable(present[field.name], field.dataType):
            problems.append(f"{field.name}: {present[field.name].simpleString()} is not {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(
        [
            F.col(f.name) if present[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` under `root`, conformed to its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = ALL_SCHEMAS.get(name)
    return conform(df, schema, name) if schema is not None else df


def read_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight source tables of one batch."""
    return {name: read_table(spark, root, name) for name in SOURCE_SCHEMAS}


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four warehouse tables: d_craftsman, d_product, d_customer and f_order.

    `root` is a folder of plain tables or a published snapshot, whose fact may be spread by month.
    """
    tables = {name: read_table(spark, root, name) for name in schemas.WAREHOUSE if name != "f_order"}
    return {**tables, "f_order": conform(FactMonths.of(spark, root).read(spark), schemas.F_ORDER, "f_order")}
