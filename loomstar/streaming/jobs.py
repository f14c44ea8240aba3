"""Structured Streaming jobs over the source and fact tables.

Every job keeps its progress in a checkpoint folder and its result in a table folder under
the session's shared checkpoint folder. A stop at any point is followed by a restart from
the checkpoint: processed files are not read again, and each micro-batch writes its output
idempotently (a batch folder is overwritten when the batch is replayed, and aggregate
results are rewritten whole), so nothing is lost or counted twice.

Deduplication by order id needs to remember every id seen. That state grows with the data,
so the jobs use the RocksDB state store, which keeps it on local disk with checkpointed
increments instead of in executor memory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstar import schemas
from loomstar.functions import report_period
from loomstar.plans import load as ld
from loomstar.sources import snapshots
from loomstar.sources import wide as wd
from loomstar.sources.tables import ALL_SCHEMAS, conform, read_sources, read_warehouse, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_folder(spark: SparkSession, name: str, *inputs: str) -> str:
    tag = snapshots.input_tag(*inputs, ld.code_tag())
    return f"{snapshots.work_root(spark)}/loomstar/streams/{name}-{tag}"


def _stream_path(spark: SparkSession, root: str, table: str) -> str:
    """A path the file stream source accepts: the table folder, or a one-file glob when the
    table is a single Parquet file."""
    path = table_path(root, table)
    fs, p = snapshots._fs_path(spark, path)
    return path if fs.getFileStatus(p).isDirectory() else path[:-1] + f"[{path[-1]}]"


def read_stream(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """The table as a stream with its declared schema (files are picked up as they arrive)."""
    reader = spark.readStream.schema(_physical_schema(spark, root, table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return conform(reader.parquet(_stream_path(spark, root, table)), ALL_SCHEMAS[table], table)


def _physical_schema(spark: SparkSession, root: str, table: str) -> T.StructType:
    """Schema of the files as written; `conform` then checks it against the declared one."""
    return spark.read.parquet(table_path(root, table)).schema


def _run(stream: DataFrame, folder: str, batch_fn: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Run a stream over everything available now, then stop; progress lives in `folder`."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    query = (stream.writeStream.outputMode(mode).foreachBatch(batch_fn)
             .option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def _overwrite(path: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(path)
    return write


def _result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if snapshots.exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def stream_wide_to_staging(spark: SparkSession, root: str) -> DataFrame:
    """Keep a staging table with each distinct 19-column row of source one once.

    Each micro-batch is schema-checked, reduced to distinct rows, stripped of rows already
    staged by earlier batches (EXCEPT DISTINCT, NULL equal to NULL) and written to its own
    batch folder, so a replayed batch overwrites exactly what it wrote before.
    """
    folder = stream_folder(spark, "wide_to_staging", root)
    staging = f"{folder}/staging"

    def staged() -> DataFrame:
        # With its schema given, a folder that a stop left without data files reads as empty.
        return spark.read.schema(T.StructType([*schemas.WIDE.fields, T.StructField("epoch", T.LongType())])).parquet(staging)

    def batch(df: DataFrame, epoch: int) -> None:
        rows = wd.read_source_wide(df).distinct()
        if snapshots.exists(spark, staging):
            earlier = staged().where(F.col("epoch") != epoch).drop("epoch")
            rows = rows.subtract(earlier)
        rows.write.mode("overwrite").parquet(f"{staging}/epoch={epoch}")

    _run(read_stream(spark, root, "source1_craft_market_wide"), folder, batch)
    if not snapshots.exists(spark, staging):
        return spark.createDataFrame([], schemas.WIDE)
    return staged().select(*schemas.WIDE_COLUMNS)


def stream_customer_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Running spend and distinct orders per customer natural key and creation month."""
    folder = stream_folder(spark, "customer_monthly_spend", root)
    src = read_stream(spark, root, "source1_craft_market_wide").dropDuplicates(["order_id"])
    agg = (src.where(F.col("customer_name").isNotNull() & F.col("customer_email").isNotNull()
                     & F.col("order_created_date").isNotNull())
           .groupBy("customer_name", "customer_email", report_period().alias("report_period"))
           .agg(F.sum("product_price").cast("decimal(25,2)").alias("money"), F.count(F.lit(1)).alias("orders")))
    out = f"{folder}/result"
    _run(agg, folder, _overwrite(out), mode="complete")
    schema = T.StructType([T.StructField("customer_name", T.StringType()), T.StructField("customer_email", T.StringType()),
                           T.StructField("report_period", T.StringType()),
                           T.StructField("money", T.DecimalType(25, 2)), T.StructField("orders", T.LongType())])
    return _result(spark, out, schema)


def stream_source_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per source order table and delivered status, as the tables stream in."""
    folder = stream_folder(spark, "source_status_counts", root)
    parts = [read_stream(spark, root, t).select(F.lit(t).alias("table_name"), "order_id", "order_status")
             for t in wd.SOURCE_ORDER_TABLES]
    agg = (reduce(DataFrame.unionByName, parts).dropDuplicates(["table_name", "order_id"])
           .groupBy("table_name", "order_status").agg(F.count(F.lit(1)).alias("orders")))
    out = f"{folder}/result"
    _run(agg, folder, _overwrite(out), mode="complete")
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("order_status", T.StringType()),
                           T.StructField("orders", T.LongType())])
    return _result(spark, out, schema)


def stream_changed_customers(spark: SparkSession, root: str, mark: dt.datetime) -> DataFrame:
    """Customers with fact rows stamped after `mark`, their newest stamp and row count."""
    folder = stream_folder(spark, "changed_customers", root, mark.isoformat())
    agg = (read_stream(spark, root, "f_order").where(F.col("load_dttm") > F.lit(mark).cast("timestamp"))
           .groupBy("customer_id").agg(F.max("load_dttm").alias("last_stamp"), F.count(F.lit(1)).alias("facts")))
    out = f"{folder}/result"
    _run(agg, folder, _overwrite(out), mode="complete")
    schema = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("last_stamp", T.TimestampType()),
                           T.StructField("facts", T.LongType())])
    return _result(spark, out, schema)


def stream_daily_orders_watermark(spark: SparkSession, root: str, lateness: str = "30 days",
                                  max_files: int | None = None) -> DataFrame:
    """Orders per creation day in one-day event-time windows, each order counted once.

    The watermark trails the newest creation date by `lateness`; rows older than that when they
    arrive are dropped. Days that can still change are in the result too: each micro-batch
    writes the days that it changed, and a day's newest count holds.
    """
    folder = stream_folder(spark, "daily_orders_watermark", root, lateness)
    src = read_stream(spark, root, "source1_craft_market_wide", max_files).where(F.col("order_created_date").isNotNull())
    events = src.select(F.col("order_created_date").cast("timestamp").alias("event_time"), "order_id")
    counts = (events.withWatermark("event_time", lateness).dropDuplicates(["order_id", "event_time"])
              .groupBy(F.window("event_time", "1 day")).agg(F.count(F.lit(1)).alias("orders"))
              .select(F.to_date(F.col("window.start")).alias("order_day"), "orders"))
    out = f"{folder}/result"

    def batch(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    _run(counts, folder, batch, mode="update")
    if not snapshots.exists(spark, out):
        return spark.createDataFrame([], "order_day date, orders bigint")
    return spark.read.schema("order_day date, orders bigint, epoch bigint").parquet(out) \
        .groupBy("order_day").agg(F.max_by("orders", "epoch").alias("orders"))


def stream_fact_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the orders of all four sources as micro-batch loads into the warehouse under `root`.

    The order tables are streamed one after the other; each micro-batch is completed from its
    source's other tables, staged and merged exactly like a batch load, against the newest
    published snapshot, and published as the next one. Its load stamp is the batch's own
    timestamp, which Spark records with the batch, so a replayed batch rewrites the same
    snapshot. Returns the newest fact with natural keys.
    """
    folder = stream_folder(spark, "fact_upsert", root)
    snaps = f"{folder}/snapshots"
    tables = read_sources(spark, root)
    complete = {
        "source1_craft_market_wide": wd.read_source_wide,
        "source2_orders_customers": lambda df: wd.join_source_two(tables["source2_masters_products"], df),
        "source3_orders": lambda df: wd.join_source_three(df, tables["source3_craftsmans"], tables["source3_customers"]),
        "external_products_orders": lambda df: wd.join_source_external(df, tables["external_customers"]),
    }
    for source, rows_of in complete.items():
        def batch(df: DataFrame, epoch: int, source=source, rows_of=rows_of) -> None:
            first = df.select(F.unix_micros(F.current_timestamp()).alias("us")).limit(1).collect()
            if not first:
                return
            stamp = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=first[0]["us"])
            run = f"{snaps}/{ld.stamp_name(stamp)}-{source}"
            if not snapshots.is_committed(spark, run):
                stored = snapshots.latest_committed(spark, snaps) or root
                staged = spark.read.parquet(snapshots.write_table(rows_of(df).distinct(), f"{run}/_staging", "staged"))
                ld.load_staged(spark, staged, stored, run, stamp, meta={"source": source, "epoch": epoch})

        _run(read_stream(spark, root, source), f"{folder}/{source}", batch)
    latest = snapshots.latest_committed(spark, snaps)
    return ld.fact_with_natural_keys(read_warehouse(spark, latest or root))
