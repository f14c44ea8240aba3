"""Removing long byte strings that occur earlier in the corpus.

A byte goes if some `MATCH`-byte string that covers it also starts earlier: in a document with a
smaller doc_id, or earlier in the same one. Suffixes of the corpus are sorted so that equal
strings meet, but only those that can matter:

1. Blocks. The smallest hash among the `GRAM`-byte strings inside a window of `MATCH` bytes is
   its anchor, and equal windows have equal anchors. Neighbouring windows with one anchor form a
   block, about one for 40 bytes of text. Blocks are dealt out by the anchor's hash. An anchor
   that occurs once settles its block. Blocks with equal contents (two 64-bit hashes and the
   layout agree) are copies of the earliest. What is left is one block for each different text
   around an anchor that occurs several times.
2. Suffixes. For these, every task sorts the suffixes that start at the anchors and sends them
   as front-coded runs, which are merged (see `suffix_merge`). The prefixes shared by neighbours,
   to the right of the anchors and likewise to the left, tell exactly which windows are equal.

Each task settles copies among its own blocks before anything is sent, so a passage that a third
of all documents repeat arrives once per task and not once per document. The copies settled there
are merged into stretches and dealt out by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm.suffix_merge import front_code, merge_runs, shared_prefixes
from loomstar.llm.text import ids_and_bytes
from loomstar.sources.snapshots import work_root

MATCH = 100
GRAM = 24
CHUNK = 1 << 20  # windows hashed at once
SORTED_BLOCKS = 1 << 20  # blocks or suffixes that a task sorts together
_REACH = MATCH - GRAM + 1  # anchors possible in a window

_u64 = np.uint64
_BASE = 0x5DEECE66D5B8A4F1
_PLACE = _u64(2 * CHUNK - 1)


def _powers(base: int) -> np.ndarray:
    out = np.full(CHUNK + MATCH + 1, base, _u64)
    out[0] = 1
    return np.cumprod(out)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _u64(32))) * _u64(0x9E3779B97F4A7C15)
    return x ^ (x >> _u64(29))


class BlockFinder:
    """Cuts texts into blocks of windows that share an anchor."""

    def __init__(self):
        self.power, self.inverse = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
        self.letters = np.random.default_rng(3).integers(0, 1 << 64, 256, _u64)

    def __call__(self, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """First window, number of windows, anchor, anchor's hash and content hash of each block.

        `text` holds at most CHUNK + MATCH - 1 bytes of documents that end at `ends`.
        """
        n = len(text)
        sums = np.zeros(n + 1, _u64)
        np.cumsum(self.letters[text] * self.power[:n], out=sums[1:])
        grams = _mix((sums[GRAM:] - sums[:-GRAM]) * self.inverse[:n - GRAM + 1])
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=_u64)
        size = 1
        while 2 * size <= _REACH:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:size - _REACH or None], least[_REACH - size:])
        anchor = (least & _PLACE).astype(np.int64)
        for start, end in zip([0, *ends[:-1]], ends):
            anchor[max(start, end - MATCH + 1):end] = -1
        cuts = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(anchor)]])
        real = anchor[first] >= 0
        first, last = first[real], last[real]
        at, windows = anchor[first], last - first
        content = (sums[last + MATCH - 1] - sums[first]) * self.inverse[first]
        return first, windows, at, grams[at], _mix(content + ((at - first) * 256 + windows).astype(_u64) * _u64(_BASE))


def _settle(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort blocks by anchor, content and age. Also tells which are copies of an earlier block
    and which are the earliest of their content."""
    blocks = blocks[np.lexsort((blocks["start"], blocks["doc"], blocks["content"], blocks["anchor"]))]
    new = np.ones(len(blocks), bool)
    new[1:] = (blocks["anchor"][1:] != blocks["anchor"][:-1]) | (blocks["content"][1:] != blocks["content"][:-1])
    oldest = blocks[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(blocks) else blocks
    # A repeated row of the table is the same document, not a copy.
    copy = (blocks["doc"] != oldest["doc"]) | (blocks["start"] != oldest["start"])
    return blocks, copy, new


_BLOCK = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("windows", "u1"), ("left", "u1")])
_STRETCH = np.dtype([("doc", "<i8"), ("start", "<i4"), ("end", "<i4")])
_MARK = "doc_id long, start int, end int, left int, bucket int"


def _marks(blocks: np.ndarray, bucket: np.ndarray | int) -> dict[str, np.ndarray]:
    """Stretches of text: bucket -1 if they go, else where their suffixes are compared."""
    start = blocks["start"].astype(np.int32)
    return {"doc_id": blocks["doc"], "start": start, "end": start + blocks["windows"] + np.int32(MATCH - 1),
            "left": blocks["left"].astype(np.int32), "bucket": np.broadcast_to(np.int32(bucket), len(blocks))}


def _stretches(blocks: np.ndarray) -> np.ndarray:
    """What `blocks` cover of each document, with overlapping and touching stretches merged."""
    blocks = blocks[np.lexsort((blocks["start"], blocks["doc"]))]
    # Documents are laid end to end, far enough apart that none reaches the next.
    document = np.cumsum(np.diff(blocks["doc"], prepend=blocks["doc"][:1]) != 0) << 32
    start = document + blocks["start"]
    reach = np.maximum.accumulate(start + blocks["windows"] + (MATCH - 1))
    first = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]])[:len(blocks)])
    last = np.concatenate([first[1:], [len(blocks)]])[:len(first)] - 1
    out = np.empty(len(first), _STRETCH)
    out["doc"], out["start"], out["end"] = blocks["doc"][first], blocks["start"][first], (reach - document)[last]
    return out


def _find_blocks(buckets: int):
    def send(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        blocks, copy, _ = _settle(np.concatenate(held))
        # Copies known here need no comparison. They travel by document: in a run of one character
        # every byte is a block with the same anchor, and such runs can be a good part of a corpus.
        gone, blocks = _stretches(blocks[copy]), blocks[~copy]
        route, gone_route = blocks["anchor"] % _u64(buckets), _mix(gone["doc"].astype(_u64)) % _u64(buckets)
        order, gone_order = np.lexsort((blocks["start"], blocks["doc"], route)), np.argsort(gone_route, kind="stable")
        blocks, gone = blocks[order], gone[gone_order]
        places = np.arange(buckets + 1, dtype=_u64)
        bounds, gone_bounds = np.searchsorted(route[order], places), np.searchsorted(gone_route[gone_order], places)
        rows = []
        for k in np.flatnonzero(np.diff(bounds) + np.diff(gone_bounds)):
            part = blocks[bounds[k]:bounds[k + 1]]
            rows.append({"bucket": int(k), "gone": gone[gone_bounds[k]:gone_bounds[k + 1]].tobytes(),
                         **{c: part[c].tobytes() for c in _BLOCK.names}, "doc": np.diff(part["doc"], prepend=0).tobytes()})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("bucket", pa.int32()), ("gone", pa.binary()), *((c, pa.binary()) for c in _BLOCK.names)]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, held, count = BlockFinder(), [], 0
        texts: list[tuple[int, int, bytes]] = []
        size = 0

        def blocks() -> np.ndarray:
            raw = np.frombuffer(b"".join(t for _, _, t in texts), np.uint8)
            ends = np.cumsum([len(t) for _, _, t in texts])
            first, windows, at, anchor, content = find(raw, ends)
            of = np.searchsorted(ends, first, side="right")
            docs, offsets = np.array([d for d, _, _ in texts]), np.array([o for _, o, _ in texts]) - np.concatenate([[0], ends[:-1]])
            out = np.empty(len(first), _BLOCK)
            for name, values in zip(_BLOCK.names, (anchor, content, docs[of], first + offsets[of], windows, at - first)):
                out[name] = values
            return out

        for batch in batches:
            for doc_id, raw in ids_and_bytes(batch):
                # Long texts are cut so that each window is in exactly one part.
                for at in range(0, len(raw) - MATCH + 1, CHUNK // 2):
                    part = raw[at:at + CHUNK // 2 + MATCH - 1]
                    if size + len(part) > CHUNK:
                        held.append(blocks())
                        count += len(held[-1])
                        texts, size = [], 0
                        if count > SORTED_BLOCKS:
                            yield from send(held)
                            held, count = [], 0
                    texts.append((doc_id, at, part))
                    size += len(part)
        if texts:
            held.append(blocks())
        if held:
            yield from send(held)

    return scan


def _compare_blocks(buckets: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        fresh, out = [], []
        for row in group.itertuples():
            blocks = np.empty(len(row.windows), _BLOCK)
            for name in _BLOCK.names:
                blocks[name] = np.frombuffer(getattr(row, name), _BLOCK[name])
            blocks["doc"] = np.cumsum(blocks["doc"])
            fresh.append(blocks)
            gone = np.frombuffer(row.gone, _STRETCH)
            out.append({"doc_id": gone["doc"], "start": gone["start"], "end": gone["end"],
                        "left": np.zeros(len(gone), np.int32), "bucket": np.full(len(gone), -1, np.int32)})
        blocks, copy, new = _settle(np.concatenate(fresh))
        group_of = np.cumsum(np.concatenate([[True], blocks["anchor"][1:] != blocks["anchor"][:-1]])[:len(blocks)]) - 1
        open_ = new & (np.bincount(group_of, weights=new)[group_of] > 1)
        out.append(_marks(blocks[copy], -1))
        out.append(_marks(blocks[open_], (blocks["anchor"][open_] // _u64(buckets) % _u64(buckets)).astype(np.int32)))
        return pd.DataFrame({c: np.concatenate([o[c] for o in out]) for c in out[0]})

    return compare


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of doc_id, text and open marks become sorted, front-coded runs of anchor suffixes."""
    def send(held: list[tuple]) -> pa.RecordBatch:
        held.sort()
        rows = []
        bucket = np.array([h[0] for h in held])
        for k in np.unique(bucket):
            part = held[np.searchsorted(bucket, k):np.searchsorted(bucket, k, side="right")]
            suffixes = np.frombuffer(b"".join(h[1] for h in part), np.uint8).reshape(-1, MATCH)
            shared, rest = front_code(suffixes)
            rows.append({"bucket": int(k), "shared": shared, "rest": rest, "before": b"".join(h[2] for h in part),
                         "places": np.array([h[3:] for h in part], "<i8").tobytes()})
        return pa.RecordBatch.from_pylist(rows, schema=_RUN)

    held: list[tuple] = []
    for batch in batches:
        for (doc_id, raw), marks in zip(ids_and_bytes(batch), batch.column(2)):
            for mark in marks.as_py():
                start, end, at = mark["start"], mark["end"], mark["start"] + mark["left"]
                held.append((mark["bucket"], raw[at:end].ljust(MATCH, b"\0"), raw[start:at][::-1].ljust(_REACH, b"\0"), doc_id, at, start, end))
        if len(held) > SORTED_BLOCKS // 4:
            yield send(held)
            held = []
    if held:
        yield send(held)


_RUN = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("shared", "rest", "before", "places"))])


def _merge_suffixes(group: pd.DataFrame) -> pd.DataFrame:
    """Merge one bucket's runs and find, for each block, its windows that occur earlier."""
    run, place, shared = merge_runs(list(zip(group["shared"], group["rest"])), MATCH)
    sizes = np.array([len(s) for s in group["shared"]])
    rows = (np.cumsum(sizes) - sizes)[run] + place
    doc, at, start, end = np.frombuffer(b"".join(group["places"]), "<i8").reshape(-1, 4)[rows].T
    before = np.frombuffer(b"".join(group["before"]), np.uint8).reshape(-1, _REACH)[rows]
    by_left = np.lexsort(before.T[::-1])
    shared_left = shared_prefixes(before[by_left])
    age = np.lexsort((at, doc))
    n, nearest, farthest = len(rows), np.full(len(rows), -1), np.full(len(rows), -1)
    left = np.empty(n, np.int64)
    for back in range(_REACH):  # windows that start `back` bytes before their anchor
        there = age[(at[age] - back >= start[age]) & (at[age] - back + MATCH <= end[age])]
        if len(there) < 2:
            continue
        left[by_left] = np.cumsum(shared_left < back)
        text = np.cumsum(shared < MATCH - back)[there] * (n + 1) + left[there]
        order = np.argsort(text, kind="stable")
        there, text = there[order], text[order]
        new = np.concatenate([[True], text[1:] != text[:-1]])
        oldest = there[np.flatnonzero(new)[np.cumsum(new) - 1]]
        again = there[(doc[there] != doc[oldest]) | (at[there] != at[oldest])]
        nearest[again] = np.where(nearest[again] < 0, back, nearest[again])
        farthest[again] = back
    gone = farthest >= 0
    # Windows of one block overlap, so what they cover is one stretch.
    return pd.DataFrame({"doc_id": doc[gone], "start": (at - farthest)[gone].astype(np.int32), "end": (at - nearest + MATCH)[gone].astype(np.int32)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the stretches of each document and drop them from its bytes."""
    for batch in batches:
        spans, kept = [], []
        for (_, raw), one, two in zip(ids_and_bytes(batch), batch.column(2), batch.column(3)):
            runs: list[list[int]] = []
            for start, end in sorted((m["start"], m["end"]) for m in (one.as_py() or []) + (two.as_py() or [])):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([start, end])
            spans.append([{"start": s, "end": e} for s, e in runs])
            kept.append(b"".join(raw[s:e] for s, e in zip([0, *(e for _, e in runs)], [*(s for s, _ in runs), len(raw)])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            names=["doc_id", "removed", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, removed (byte ranges, end exclusive) and kept (the other bytes) of each row of
    `docs` (doc_id, text), judged on the UTF-8 bytes of the input.

    Null and empty texts, and those shorter than `MATCH` bytes, stay whole. Repeated rows count
    as one document and stay repeated. Rows without a doc_id are left out.
    """
    spark = docs.sparkSession
    work_root(spark)
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    block = "bucket int, gone binary, " + ", ".join(f"{c} binary" for c in _BLOCK.names)
    mark = F.struct("start", "end", "left", "bucket")
    marks = texts.mapInArrow(_find_blocks(buckets), block).groupBy("bucket").applyInPandas(_compare_blocks(buckets), _MARK) \
        .groupBy("doc_id").agg(F.collect_list(F.when(F.col("bucket") < 0, F.struct("start", "end"))).alias("copies"),
                               F.collect_list(F.when(F.col("bucket") >= 0, mark)).alias("open")).checkpoint()
    again = texts.join(marks.where(F.size("open") > 0).select("doc_id", "open"), "doc_id") \
        .mapInArrow(_sort_suffixes, "bucket int, shared binary, rest binary, before binary, places binary") \
        .groupBy("bucket").applyInPandas(_merge_suffixes, "doc_id long, start int, end int") \
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("again"))
    return texts.join(marks.select("doc_id", "copies"), "doc_id", "left").join(again, "doc_id", "left") \
        .mapInArrow(_cut, "doc_id long, removed array<struct<start:long,end:long>>, kept binary")


def documents_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated byte strings takes from and leaves of every document."""
    return remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id",
        (F.octet_length("kept") + F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
