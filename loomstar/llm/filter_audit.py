"""How quality filters interact: what each removes, given those that ran before it.

A filter that looks strict may remove little that others would leave, and its place in the order
decides what it is credited with. The audit runs all filters on every document once, counts the
documents by the set of filters they fail, and derives all orders of the filters from those few
counts.

Texts are read by a finite-state transducer over UTF-8 bytes. Its tables say, for each state and
class of byte, what is counted and whether a word begins or ends. The bytes of each word go into a
hash table that compares them in full, so the number of different words is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstar.llm.text import ids_and_bytes

FILTERS = "ABCDE"
BLOCK = 1 << 20

# Classes of bytes: white space, A to Z, symbols, other first bytes of a character, later bytes.
_SPACE, _CAPITAL, _SYMBOL, _OTHER, _LATER = range(5)
_CLASS = bytes(_SPACE if b == 0x20 or 0x09 <= b <= 0x0D else _CAPITAL if 0x41 <= b <= 0x5A else _SYMBOL if b in b"#$%&*|"
               else _LATER if 0x80 <= b < 0xC0 else _OTHER for b in range(256))
# States: between words (0) and within a word (1). Next state by class of byte.
_NEXT = np.array([0, 1, 1, 1, 1], np.uint8)
# What a byte adds to (words, capitals, code points, symbols), by state before it and class.
_COUNTED = np.array([[0, 0, 1, 0], [1, 1, 1, 0], [1, 0, 1, 1], [1, 0, 1, 0], [1, 0, 0, 0],
                     [0, 0, 1, 0], [0, 1, 1, 0], [0, 0, 1, 1], [0, 0, 1, 0], [0, 0, 0, 0]])


def measure(raw: bytes, block: int = BLOCK) -> tuple[int, int, int, int, int]:
    """Words, capitals, code points, symbols and different words of a UTF-8 text.

    The text passes in blocks, so the memory for a long one is that of its different words.
    """
    totals, seen, state, begun = np.zeros(4, np.int64), set(), 0, 0
    for at in range(0, len(raw), block):
        kinds = np.frombuffer(raw[at:at + block].translate(_CLASS), np.uint8)
        after = _NEXT[kinds]
        before = np.concatenate([np.array([state], np.uint8), after[:-1]])
        totals += np.bincount(before * np.uint8(5) + kinds, minlength=10) @ _COUNTED
        turns = (np.flatnonzero(before != after) + at).tolist()
        if state:  # a word that began in an earlier block
            turns.insert(0, begun)
        state = int(after[-1])
        if state:
            begun = turns.pop()
        seen.update(map(raw.__getitem__, map(slice, turns[::2], turns[1::2])))
    if state:
        seen.add(raw[begun:])
    return (*totals.tolist(), len(seen))


def failed_filters(raw: bytes) -> int:
    """The filters A to D that a text fails, one bit each from the lowest.

    A: under 200 words. B: under half of the words are different. C: over 2% of the characters are
    capitals. D: holds one of # $ % & * |.
    """
    words, capitals, points, symbols, different = measure(raw)
    return (words < 200) | (2 * different < words) << 1 | (100 * capitals > 2 * points) << 2 | (symbols > 0) << 3


def failure_profile(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed (a bit for each of `FILTERS`), n, good and toxic: documents by what they fail.

    A part is a value of `source`, null counted with the empty string. Filter E fails for a text that
    a smaller doc_id has as well, anywhere in the table; rows without a doc_id come after all
    others. Null texts are empty. `good` and `toxic` count documents with a label quality = 1 or
    toxic = 1; if a document is labelled more than once, one such label is enough.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(hashlib.sha256(raw).digest(), failed_filters(raw)) for _, raw in ids_and_bytes(batch)]
            digests, failed = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(digests, pa.binary()), pa.array(failed, pa.int32())],
                                             names=["doc_id", "part", "digest", "failed"])

    checked = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("source", F.lit("")).alias("part")) \
        .mapInArrow(scan, "doc_id long, part string, digest binary, failed int")
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")) \
        .agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
             F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")) \
        .withColumn("spread", F.lit(0))
    # Rows without a doc_id have no label. A second key spreads them over all tasks.
    spread = F.when(F.col("doc_id").isNull(), F.hash("digest")).otherwise(0)
    rows = checked.withColumn("spread", spread).join(marks, ["doc_id", "spread"], "left") \
        .groupBy("doc_id", "spread", "digest", "part", "failed", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    # Copies shrink to one row for each text, part and label before they meet.
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "n")).alias("first")
    whole = Window.partitionBy("digest")
    kinds = rows.groupBy("digest", "part", "failed", "good", "toxic").agg(F.sum("n").alias("n"), smallest) \
        .withColumn("of_all", F.min(F.struct("first.unnamed", "first.doc_id")).over(whole))
    holds_first = F.struct("first.unnamed", "first.doc_id").eqNullSafe(F.col("of_all"))
    originals = F.when(holds_first & F.col("first.unnamed"), F.col("n")).when(holds_first, F.col("first.n")).otherwise(F.lit(0))
    copy = 1 << FILTERS.index("E")
    split = F.explode(F.array(F.struct(F.col("failed"), originals.alias("n")),
                              F.struct((F.col("failed") + copy).alias("failed"), (F.col("n") - originals).alias("n"))))
    return kinds.select("part", "good", "toxic", split.alias("kind")) \
        .groupBy("part", "kind.failed") \
        .agg(F.sum("kind.n").alias("n"), F.sum(F.when(F.col("good"), F.col("kind.n")).otherwise(0)).alias("good"),
             F.sum(F.when(F.col("toxic"), F.col("kind.n")).otherwise(0)).alias("toxic"))


def audit_orders(profile: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of each order of the filters does, from a `failure_profile`.

    One row for each part, filter_order and step (from 1). kept: documents left after the step;
    removed: by this step; redundant: fail its filter but were gone before; unique_fails: fail no
    other filter; good_lost and toxic_lost: labelled documents among those removed; shapley: what
    the filter removes, summed over all orders. An empty profile gives no rows.
    """
    steps = [(order, k + 1, 1 << filters.index(f), sum(1 << filters.index(g) for g in order[:k]))
             for order in map("".join, permutations(filters)) for k, f in enumerate(order)]
    table = F.array(*[F.struct(F.lit(o).alias("filter_order"), F.lit(s).alias("step"), F.lit(own).alias("own"), F.lit(earlier).alias("earlier"))
                      for o, s, own, earlier in steps])
    failed, own, earlier = F.col("failed"), F.col("at.own"), F.col("at.earlier")
    fails, present = failed.bitwiseAND(own) != 0, failed.bitwiseAND(earlier) == 0

    def total(which, n="n"):
        return F.sum(F.when(which, F.col(n)).otherwise(0)).cast("long")

    # A document counts for the first filter it fails, which is each of them in an equal share of orders.
    share = F.lit(factorial(len(filters))) * F.col("n") / F.bit_count(failed)
    return profile.withColumn("at", F.explode(table)).groupBy("part", "at.filter_order", "at.step").agg(
        total(present & ~fails).alias("kept"), total(present & fails).alias("removed"), total(~present & fails).alias("redundant"),
        total(failed == own).alias("unique_fails"), total(present & fails, "good").alias("good_lost"),
        total(present & fails, "toxic").alias("toxic_lost"), F.sum(F.when(fails, F.round(share)).otherwise(0)).cast("long").alias("shapley"))


def documents_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all orders of the five filters over every document, by source."""
    return audit_orders(failure_profile(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")))
