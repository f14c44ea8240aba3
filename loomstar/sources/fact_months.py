"""An order fact whose creation months live in different folders, shared between snapshots.

A load touches few months of a long history. Its snapshot therefore lists where each month is,
instead of copying them all: `base` is a whole table from before the first load, `months` the
folders that replace some of its months. The list is part of the snapshot's commit marker, so a
reader sees either the old months or the new ones. It has one entry for each calendar month.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar import schemas
from loomstar.sources import snapshots

UNDATED = "none"
MOST_SENT = 5_000_000  # ids of changed orders that are sent to all tasks, so that stored orders needn't move to them


def creation_month() -> Column:
    return F.coalesce(F.date_format("order_created_date", "yyyy-MM"), F.lit(UNDATED)).alias("month")


@dataclass
class FactMonths:
    base: str | None
    months: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> FactMonths:
        """Where the fact of the warehouse under `root` lives."""
        if snapshots.is_committed(spark, root):
            listed = snapshots.read_commit(spark, root).get("f_order")
            if listed:
                return cls(**listed)
        return cls(f"{root.rstrip('/')}/f_order.parquet")

    def read(self, spark: SparkSession, only: list[str] | None = None) -> DataFrame:
        """All rows, or those of the months in `only`. Months are told by date ranges that the
        scan of the base table receives; replaced months are read from their folders alone."""
        def listed(month: str) -> bool:
            return only is None or month in only

        columns = schemas.F_ORDER.fieldNames()
        parts = []
        if self.base:
            rows = spark.read.parquet(self.base)
            if self.months or only is not None:
                rows = rows.select(*columns)
            if only is not None:
                wanted = [m for m in only if m not in self.months]
                rows = rows.where(_within(wanted) if wanted else F.lit(False))
            elif self.months:
                rows = rows.where(_outside(list(self.months)))
            parts.append(rows)
        folders = [path for month, path in sorted(self.months.items()) if listed(month)]
        if folders:
            parts.append(spark.read.schema(schemas.F_ORDER).parquet(*folders))
        return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schemas.F_ORDER)

    def replace(self, spark: SparkSession, changes: DataFrame, run: str, last_id: int | None = None) -> FactMonths:
        """The fact after `changes`: new rows, or new versions of stored rows by order_id.

        Only the months that hold a changed row are written, under `run`. A row keeps its month. With
        `last_id`, the largest stored order_id, new rows aren't looked for among the stored ones.
        """
        touched = sorted(r[0] for r in changes.select(creation_month()).distinct().collect())
        if not touched:
            return self
        versions = (changes if last_id is None else changes.where(F.col("order_id") <= last_id)).select("order_id")
        few = versions.count() <= MOST_SENT
        kept = self.read(spark, touched).join(F.broadcast(versions) if few else versions, "order_id", "left_anti")
        rows = kept.unionByName(changes.select(kept.columns)).withColumn("month", creation_month())
        path = snapshots.write_table(rows.hint("rebalance", "month"), run, "f_order_months", partition_by=["month"])
        return FactMonths(self.base, {**self.months, **{m: f"{path}/month={m}" for m in touched}})


def _ranges(months: list[str]) -> list[tuple[dt.date, dt.date]]:
    """First day and day after the last of each run of consecutive months."""
    found: list[tuple[dt.date, dt.date]] = []
    for month in sorted(m for m in months if m != UNDATED):
        first = dt.date.fromisoformat(f"{month}-01")
        after = (first + dt.timedelta(days=31)).replace(day=1)
        if found and found[-1][1] == first:
            found[-1] = (found[-1][0], after)
        else:
            found.append((first, after))
    return found


def _within(months: list[str]) -> Column:
    day = F.col("order_created_date")
    parts = [(day >= F.lit(a)) & (day < F.lit(b)) for a, b in _ranges(months)]
    return reduce(Column.__or__, parts + ([day.isNull()] if UNDATED in months else []))


def _outside(months: list[str]) -> Column:
    day = F.col("order_created_date")
    spans = _ranges(months)
    parts = [(day >= F.lit(b)) & (day < F.lit(a)) for (_, b), (a, _) in zip(spans, spans[1:])]
    if spans:
        parts += [day < F.lit(spans[0][0]), day >= F.lit(spans[-1][1])]
    else:
        parts.append(day.isNotNull())
    return reduce(Column.__or__, parts + ([] if UNDATED in months else [day.isNull()]))
