"""Fill-in-the-middle training texts: a document is cut in three and its middle moved to the end.

Cuts fall between tokens, which are a word with the white space before it. To find the k-th
boundary of a document, a learned index takes the place of the list of all boundaries: straight
lines, fitted so that none is further than `ERROR` bytes from a boundary, predict the offset, and
one stored byte for each boundary corrects the prediction exactly. An index is fitted once for a
document and serves the cuts of all seeds, such as one for each pass over the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm.text import ids_and_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ERROR = 126  # rounding adds one at most, and the difference has to fit one signed byte

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def boundaries(raw: bytes) -> np.ndarray:
    """0 and the end of each token of a UTF-8 text, in bytes; white space at the end is a token."""
    space = _SPACE[np.frombuffer(raw, np.uint8)]
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    return np.concatenate([[0], ends, [len(raw)] if raw else []]).astype(np.int64)


class RankIndex:
    """Offsets by rank: lines through `bases` at the ranks `starts`, and what they miss."""

    def __init__(self, offsets: np.ndarray):
        self.starts, slopes = [], []
        at = 0
        while at < len(offsets):
            self.starts.append(at)
            at, slope = _longest_line(offsets, at)
            slopes.append(slope)
        self.starts, self.slopes = np.array(self.starts), np.array(slopes)
        self.bases = offsets[self.starts]
        self.missed = (offsets - self._predict(np.arange(len(offsets)))).astype(np.int8)

    def _predict(self, rank: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.starts, rank, side="right") - 1
        return self.bases[line] + np.rint(self.slopes[line] * (rank - self.starts[line])).astype(np.int64)

    def offset(self, rank: np.ndarray) -> np.ndarray:
        return self._predict(rank) + self.missed[rank]


def _longest_line(offsets: np.ndarray, start: int) -> tuple[int, float]:
    """Where the line that begins at `start` has to end, and its slope.

    Each further boundary narrows the slopes that pass it within `ERROR`, until none is left.
    """
    low, high = -np.inf, np.inf
    first, reach = start + 1, 64
    while first < len(offsets):
        rise, run = offsets[first:first + reach] - offsets[start], np.arange(first, min(first + reach, len(offsets))) - start
        lows = np.maximum(low, np.maximum.accumulate((rise - ERROR) / run))
        highs = np.minimum(high, np.minimum.accumulate((rise + ERROR) / run))
        fit = int(np.searchsorted(lows > highs, True))
        if fit:
            low, high = lows[fit - 1], highs[fit - 1]
        first += fit
        if fit < len(run):
            break
        reach *= 2
    return first, 0.0 if first == start + 1 else float(low + high) / 2


def _draws(seed: int, doc_id: int) -> list[int]:
    """Four numbers below 2^32 that depend on nothing but the seed and the document."""
    digest = hashlib.sha256(b"%d:%d" % (seed, doc_id)).digest()
    return [int.from_bytes(digest[k:k + 4], "big") for k in (0, 4, 8, 12)]


def _characters(raw: bytes) -> int:
    return len(raw) - int(np.count_nonzero(np.frombuffer(raw, np.uint8) & 0xC0 == 0x80))


def fill_in_middle(docs: DataFrame, percent: int = 50, percent_suffix_first: int = 80, seeds: Sequence[int] = (42,)) -> DataFrame:
    """`docs` (doc_id, text) rearranged, with one row for each document and seed.

    Columns: doc_id, seed, n (tokens), form, prefix_chars, middle_chars and output. About `percent`
    of the documents are cut; of those, `percent_suffix_first` have the form spm (suffix, prefix,
    middle), the others psm. All others are plain: the text as it was, without lengths. Empty and
    null texts, texts that hold one of the marks and rows without a doc_id are always plain.
    Repeated rows give repeated, equal results.
    """
    def rearrange(raw: bytes, doc_id: int | None) -> Iterator[tuple]:
        ends = boundaries(raw)
        n, index = len(ends) - 1, None
        fixed = doc_id is None or not raw or any(mark in raw for mark in (PREFIX, SUFFIX, MIDDLE))
        for seed in seeds:
            draws = None if fixed else _draws(seed, doc_id)
            if draws is None or draws[2] % 100 >= percent:
                yield doc_id, seed, n, "plain", None, None, raw
                continue
            index = index or RankIndex(ends)
            one, two = index.offset(np.sort([draws[0] % (n + 1), draws[1] % (n + 1)])).tolist()
            prefix, middle, suffix = raw[:one], raw[one:two], raw[two:]
            suffix_first = draws[3] % 100 < percent_suffix_first
            parts = (SUFFIX, suffix, PREFIX, prefix) if suffix_first else (PREFIX, prefix, SUFFIX, suffix)
            yield doc_id, seed, n, "spm" if suffix_first else "psm", _characters(prefix), _characters(middle), b"".join((*parts, MIDDLE, middle))

    schema = pa.schema([("doc_id", pa.int64()), ("seed", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                        ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.binary())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for doc_id, raw in ids_and_bytes(batch) for row in rearrange(raw, doc_id)]
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(scan, "doc_id long, seed long, n long, form string, prefix_chars long, middle_chars long, output binary") \
        .withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` was given. The marks are unique: no text that holds one is cut."""
    part = F.split(output, "<[PSM]>", -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])) \
        .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def documents_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's rearranged text and of the text rebuilt from it."""
    done = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
