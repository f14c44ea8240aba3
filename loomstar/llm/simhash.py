"""Near-duplicate documents by SimHash fingerprints, with pigeonring candidate filtering.

Each document has a 64-bit fingerprint: the majority, bit by bit, over the hashes of its word
shingles. Fingerprints that differ in at most `max_bits` bits are linked, and linked documents
form groups.

Candidates: cut a fingerprint into a ring of `SEGMENTS` segments. If two fingerprints differ in
at most t bits, then from some segment on, every run of l consecutive segments differs in at
most l * t / SEGMENTS bits. The first runs of that chain have a budget of zero, so they must be
equal: each fingerprint is keyed by these segments, once for each start on the ring. Within a
key, the rest of the chain is checked before the full distance.

Equal fingerprints are one row from the start. A key shared by many fingerprints is resolved
without comparing pairs: two fingerprints are linked if and only if some value lies half way
between them, so meeting at such values finds every link. Either way a key yields at most one
link per fingerprint, which is all that groups need.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm.text import ids_and_bytes, spaced_words, unused_names
from loomstar.operators.graph import connected_components
from loomstar.sources.snapshots import work_root

SEGMENTS = 8
PAIRWISE = 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(raw: bytes, shingle: int = 3) -> int:
    """SimHash of a text's word shingles (XXH64, seed 42); 0 without words."""
    words = spaced_words(raw)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle + 1)
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(joined[s:e], 42) for s, e in zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())), np.uint64, n)
    # Count each bit through the frequencies of byte values: far fewer steps than 64 a hash.
    cells = hashes.view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits((2 * counts > n).ravel(), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, also: tuple[str, ...] = ()) -> DataFrame:
    """doc_id and fingerprint (as signed long) of each row of `docs` (doc_id, text), with the
    columns `also` of type long."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(raw, shingle) for _, raw in ids_and_bytes(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64)), *batch.columns[2:]],
                                             names=["doc_id", "fingerprint", *also])

    return docs.select(F.col("doc_id").cast("long"), "text", *also) \
        .mapInArrow(scan, ", ".join(f"{c} long" for c in ("doc_id", "fingerprint", *also)))


def _masks(width: int, bits: int) -> np.ndarray:
    """All values below 2^width with exactly `bits` ones."""
    return np.array([sum(1 << b for b in chosen) for chosen in combinations(range(width), bits)], np.uint64)


def _pairs(turned: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links among a few fingerprints: pigeonring chain first, full distance last."""
    width = 64 // SEGMENTS
    one, two = np.triu_indices(len(turned), 1)
    differ = turned[one] ^ turned[two]
    for run in range(1, SEGMENTS + 1):
        near = np.bitwise_count(differ >> np.uint64(64 - run * width)) <= run * max_bits // SEGMENTS
        one, two, differ = one[near], two[near], differ[near]
    return zip(one.tolist(), two.tolist())


def _meetings(turned: np.ndarray, max_bits: int, free: int) -> Iterator[tuple[int, int]]:
    """Links among many fingerprints that agree in all but their lowest `free` bits."""
    near = np.concatenate([_masks(free, b) for b in range(max_bits // 2 + 1)])
    values = (turned[:, None] ^ near).ravel()
    owners = np.repeat(np.arange(len(turned)), len(near))
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    first = np.concatenate([[True], values[1:] != values[:-1]])
    hubs = owners[first][np.cumsum(first) - 1]
    yield from zip(owners[~first].tolist(), hubs[~first].tolist())
    if max_bits % 2:
        places, hubs = values[first], owners[first]
        for mask in _masks(free, max_bits // 2 + 1):
            at = np.minimum(np.searchsorted(places, turned ^ mask), len(places) - 1)
            met = np.flatnonzero(places[at] == turned ^ mask)
            yield from zip(met.tolist(), hubs[at[met]].tolist())


def _linker(max_bits: int, equal_bits: int):
    def links(nodes: np.ndarray, turned: np.ndarray) -> list[tuple[int, int]]:
        """A spanning forest of the links within one key."""
        root = list(range(len(nodes)))

        def top(k: int) -> int:
            while root[k] != k:
                root[k] = k = root[root[k]]
            return k

        found = _pairs(turned, max_bits) if len(nodes) <= PAIRWISE else _meetings(turned, max_bits, 64 - equal_bits)
        out = []
        for a, b in found:
            if (x := top(a)) != (y := top(b)):
                root[x] = y
                out.append((int(nodes[a]), int(nodes[b])))
        return out

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by key; the last key of a batch may go on in the next."""
        held = np.empty((3, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            if not held.shape[1]:
                continue
            cuts = np.flatnonzero(held[0, 1:] != held[0, :-1]) + 1
            stop = held.shape[1] if batch is None else int(cuts[-1]) if len(cuts) else 0
            bounds = np.concatenate([[0], cuts[cuts < stop], [stop]])
            out = []
            for k in np.flatnonzero(np.diff(bounds) > 1):
                part = held[1:, bounds[k]:bounds[k + 1]]
                out += links(part[0], part[1].view(np.uint64))
            held = held[:, stop:]
            src, dst = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return scan


def link_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges (src, dst) that connect all rows of `distinct` (node, fingerprint; no value twice)
    whose fingerprints differ in at most `max_bits` bits, directly or through others."""
    width = 64 // SEGMENTS
    equal_bits = width * max(k for k in range(1, SEGMENTS + 1) if k * max_bits < SEGMENTS)
    turned = F.expr(f"shiftleft(fingerprint, start * {width}) | if(start = 0, 0L, shiftrightunsigned(fingerprint, 64 - start * {width}))")
    keyed = distinct.select("node", "fingerprint", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("start")) \
        .select("start", "node", turned.alias("turned")) \
        .select(F.expr(f"shiftrightunsigned(turned, {64 - equal_bits}) * {SEGMENTS} + start").alias("key"), "node", "turned")
    return keyed.repartition("key").sortWithinPartitions("key", "turned") \
        .mapInArrow(_linker(max_bits, equal_bits), "src long, dst long")


def _label_linked(distinct: DataFrame, max_bits: int) -> DataFrame:
    """node and label, the smallest node of its group, of the rows of `distinct` with a link."""
    edges = link_fingerprints(distinct, max_bits).distinct().checkpoint()
    linked = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    return connected_components(linked, edges)


def group_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id, the smallest doc_id of its group.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Rows without
    a doc_id are left out; repeated rows stay repeated.
    """
    work_root(docs.sparkSession)
    marked = fingerprints(docs.where("doc_id is not null"), shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = distinct.join(_label_linked(distinct, max_bits), "node", "left") \
        .select("fingerprint", F.coalesce("label", "node").alias("component_id")).checkpoint()
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """`docs` with only the document of smallest doc_id in each group of near duplicates.

    Rows without a doc_id are compared like any other; one of them stays if its group has no
    doc_id at all. Of repeated rows one stays.
    """
    work_root(docs.sparkSession)
    row, = unused_names(docs, "row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))).alias("first")
    distinct = fingerprints(rows, shingle, (row,)).groupBy("fingerprint").agg(first) \
        .withColumn("node", F.col("fingerprint")).checkpoint()
    kept = distinct.join(_label_linked(distinct.select("node", "fingerprint"), max_bits), "node", "left") \
        .groupBy(F.coalesce("label", "node")).agg(F.min("first").alias("first")).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").dropDuplicates([row]).select(docs.columns)


def documents_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return group_near_duplicates(spark.read.parquet(f"{root}/documents.parquet")) \
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
