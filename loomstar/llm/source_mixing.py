"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words. Among all rates at which documents could be taken,
the mix uses those that meet the targets, stay between 0 and `MOST_COPIES`, and are otherwise as
close as possible, in relative entropy over documents, to taking each document once. These are
min(MOST_COPIES, exp(multiplier of the source * words of the document)): a source that must grow
repeats its long documents first, one that must shrink drops them first, so most documents keep
a rate near 1. The multipliers solve the convex dual, whose gradient is the words taken less the
target; Newton's method finds them with sums over all documents in each step.

Rates are then rounded to whole copies. Rounding is done in small groups of a source's
documents, largest first, each time choosing the whole number that keeps the words taken closest
to the words due. What a group misses is less than its smallest documents hold.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstar.llm.text import row_id, unused_names
from loomstar.sources.snapshots import work_root

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP_ROWS = 2_000
NEWTON_STEPS = 60
CLOSE = 1e-7


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per source of `sizes` (source, size): source_size, rows and target.

    Sources in code-point order, null last, take the weights in turn and share all words by
    them. A target stops at `most` times the source's size and the rest is shared again: in
    order of size / weight, a source stops if an equal level for those from it on is too high.
    The windows run over one row per source.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    later = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    stop = most * F.col("source_size")
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(stop).over(before), F.lit(0))) / F.sum("weight").over(later)
    return each.withColumn("place", place).withColumn("weight", weight) \
        .withColumn("level", level).withColumn("free", stop > F.col("weight") * F.col("level")) \
        .withColumn("level", F.min(F.when(F.col("free"), F.struct(F.col("source_size") / F.col("weight"), "place", "level")))
                    .over(everything)["level"]) \
        .select("source", "source_size", "rows",
                F.when(F.col("free"), F.col("weight") * F.col("level")).otherwise(stop).cast("double").alias("target"))


def balance(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """`targets` with each source's `multiplier`, found by Newton steps on the dual.

    A step solves for the logarithm of the words taken, which is nearly straight in the
    multiplier. The solution lies between `low` and `high` because every document that counts
    has a word or more; a step that leaves this range halves it instead. Sums are taken over
    decimals, so their order doesn't matter and reruns agree. A source without words keeps 0.
    """
    top = math.log(most)
    equal = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    share = F.log(F.try_divide("target", "source_size"))
    found = targets.withColumn("multiplier", F.when(share >= top - 1e-12, F.lit(top)).otherwise(0.0)) \
        .withColumn("low", F.coalesce(F.least(share, F.lit(0.0)), F.lit(0.0))) \
        .withColumn("high", F.when(share > 0, F.lit(top)).otherwise(0.0)) \
        .withColumn("open", F.coalesce(F.abs(share) > CLOSE, F.lit(False)) & (F.col("multiplier") == 0)).checkpoint()
    power = F.least(F.col("multiplier") * F.col("size"), F.lit(top))
    taken = F.col("n") * F.col("size") * F.exp(power)
    for _ in range(NEWTON_STEPS):
        if found.where("open").isEmpty():
            break
        sums = equal.join(found.where("open").select(F.col("source").alias("of"), "multiplier"), F.col("source").eqNullSafe(F.col("of"))) \
            .groupBy("of").agg(F.sum(taken.cast("decimal(28,6)")).cast("double").alias("words"),
                               F.sum(F.when(power < top, taken * F.col("size")).cast("decimal(28,6)")).cast("double").alias("slope"))
        gap = F.log(F.try_divide("words", "target"))
        low = F.when(gap < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("multiplier")).otherwise(F.col("high"))
        step = F.col("multiplier") - gap * F.try_divide("words", "slope")
        inside = F.coalesce((step > low) & (step < high), F.lit(False))
        still = F.coalesce(F.abs(gap) > CLOSE, F.lit(False))
        found = found.join(sums, F.col("source").eqNullSafe(F.col("of")), "left").select(
            *targets.columns,
            F.when(still, F.when(inside, step).otherwise((low + high) / 2)).otherwise(F.col("multiplier")).alias("multiplier"),
            F.coalesce(low, "low").alias("low"), F.coalesce(high, "high").alias("high"), still.alias("open")).checkpoint()
    return found.select(*targets.columns, "multiplier")


def _round(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies of one group's documents, largest first."""
    group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    rates = np.exp(np.minimum(group["multiplier"] * group["size"], math.log(MOST_COPIES)))
    copies, due = [], 0.0
    for size, rate in zip(group["size"].tolist(), rates.tolist()):
        due += rate * size
        take = min(MOST_COPIES, max(0, math.floor(due / size + 0.5))) if size else 1
        due -= size * take
        copies.append(take)
    return group.assign(copies=copies)[["doc_id", "size", "source_size", "target", "copies"]]


def plan_copies(docs: DataFrame) -> DataFrame:
    """How often the mix takes each row of `docs` (doc_id, text, source).

    Returns doc_id, size (words of the text), source_size, target and copies. Null and empty
    texts have no words and are taken once; null is a source of its own; repeated rows are
    planned one by one.
    """
    work_root(docs.sparkSession)
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sizes = docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size")).checkpoint()
    rates = balance(sizes, source_targets(sizes)).withColumnRenamed("source", "of")
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("rows") / GROUP_ROWS))
    return sizes.join(rates, F.col("source").eqNullSafe(F.col("of"))).withColumn("part", part) \
        .groupBy("of", "part").applyInPandas(_round, "doc_id long, size long, source_size long, target double, copies int")


def mix_documents(docs: DataFrame) -> DataFrame:
    """`docs` with each document repeated as often as the mix takes it, which may be never."""
    row, times = unused_names(docs, "row", "times")
    keyed = docs.withColumn(row, row_id("text", "source"))
    copies = plan_copies(keyed.select(F.col(row).alias("doc_id"), "text", "source")).where("copies > 0") \
        .groupBy(F.col("doc_id").alias(row)).agg(F.max("copies").alias(times))
    return keyed.join(copies, row).withColumn(times, F.explode(F.sequence(F.lit(1), times))).select(docs.columns)


def documents_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    return plan_copies(spark.read.parquet(f"{root}/documents.parquet")) \
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
