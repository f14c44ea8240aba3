"""Surrogate keys for new rows without a single-task numbering.

New rows are range-partitioned on their natural key and sorted within each partition, then
materialised with a reliable checkpoint so positions cannot shift between the two passes
below. Each row's position inside its partition comes from `monotonically_increasing_id`
(partition index in the upper bits, position in the lower bits); per-partition counts give
the offsets. The id is therefore `base + rank of the key in sort order`, the same as a global
`row_number() OVER (ORDER BY key)`, but computed by every partition in parallel. The only
driver-side value is the single largest existing id, and the offsets table has one row per
partition, which is the one size bound used for its broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def max_id(existing: DataFrame, id_col: str) -> int:
    """Largest stored id, or 0 for an empty table."""
    value = existing.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def assign_surrogate_keys(new: DataFrame, keys: list[str], id_col: str, start_after: int,
                          num_partitions: int | None = None, stored: bool = False) -> DataFrame:
    """Add `id_col` = start_after + 1-based rank of each row by `keys` (NULLs last).

    `new` must hold each key once. The numbering is stable: the same rows give the same ids
    however they are partitioned. `stored` says that `new` is read from a checkpoint or table.
    """
    spark = new.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(k).asc_nulls_last() for k in keys]
    pid: Column = F.spark_partition_id().cast("long")
    # Materialise the input once: range partitioning samples its input in a separate job,
    # which would otherwise recompute the whole lineage of `new`.
    rows = new if stored else new.checkpoint(eager=True)
    indexed = (
        rows.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", pid)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid, _POS_BITS))
        .checkpoint(eager=True)
    )
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        indexed.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, F.lit(start_after) + F.col("_offset") + F.col("_pos") + F.lit(1))
        .drop("_pid", "_pos", "_offset")
    )
