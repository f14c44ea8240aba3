"""Bounded labelled samples and hashed terms for the text classifiers."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Which of `folds` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample_per_class(rows: DataFrame, label: str, most: int) -> DataFrame:
    """At most `most` rows of each label, chosen by a hash of doc_id.

    The hashes are spread evenly, so the label's count tells how low the `most` smallest ones are.
    Only the rows below that are ranked, which keeps the ranking small for any number of rows.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}  # one per class
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    low = reduce(or_, [(F.col(label) == c) & (place <= (1.5 * most + 100) / n) for c, n in counts.items()], F.lit(False))
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return rows.where(low).withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= most).drop("_nth")


class TermHasher:
    """Maps words to slots through `terms`, remembering the words seen in this task.

    With `useful`, one byte for each slot, all others are left out.
    """

    def __init__(self, slots: int, terms: Callable[[bytes], list[bytes]], useful: bytes | None = None):
        self.slots, self.terms, self.useful = slots, terms, useful
        self.known: dict[bytes, tuple[int, ...]] = {}

    def __call__(self, words: set[bytes]) -> np.ndarray:
        """Distinct slots of all terms of the words, sorted."""
        if len(self.known) > 100_000:
            self.known.clear()
        found: set[int] = set()
        for word in words:
            slots = self.known.get(word)
            if slots is None:
                every = (zlib.crc32(t) % self.slots for t in self.terms(word))
                slots = self.known[word] = tuple(every if self.useful is None else (s for s in every if self.useful[s]))
            if slots:
                found.update(slots)
        return np.sort(np.fromiter(found, np.int32, len(found)))
