"""Removing benchmark passages from training text.

The benchmark's items form a generalised suffix automaton over words. Training documents are
streamed through it word by word; the state tells how many of the last words occur together in
some item. A run of `WINDOW` words of an item, or a whole shorter item, is a match.

The automaton of one block of items is broadcast at a time. Blocks hold about `BLOCK_WORDS`
words whatever the benchmark's size, and every block meets all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm.text import alnum_places, alnum_words, ids_and_bytes, row_id, unused_names
from loomstar.sources.snapshots import work_root

WINDOW = 13
BLOCK_WORDS = 1_000_000
PIECE_WORDS = 10_000


class PassageAutomaton:
    """Suffix automaton of word sequences; `step` follows a document, `matches` names the items."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.owners: dict[int, dict[int, set]] = {}
        for item, words in items:
            need = min(window, len(words))
            state = size = 0
            for word in words:
                state, size = self.step(state, size, word)
                if size >= need:
                    at = state
                    while self.length[self.link[at]] >= need:
                        at = self.link[at]
                    self.owners.setdefault(at, {}).setdefault(need, set()).add(item)
        # The nearest state on the way of suffix links that ends a match, or -1.
        self.nearest = [-1] * len(self.next)
        for at in sorted(range(len(self.next)), key=self.length.__getitem__):
            self.nearest[at] = at if at in self.owners else self.nearest[self.link[at]] if at else -1

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            old = self.next[last][word]
            return old if self.length[old] == self.length[last] + 1 else self._split(last, old, word)
        new = self._state({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            old = self.next[last][word]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, old, word)
        return new

    def _state(self, out: dict[bytes, int], length: int) -> int:
        self.next.append(out)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, last: int, old: int, word: bytes) -> int:
        copy = self._state(dict(self.next[old]), self.length[last] + 1)
        self.link[copy] = self.link[old]
        self.link[old] = copy
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def step(self, state: int, size: int, word: bytes) -> tuple[int, int]:
        """State and length of the longest match that ends with `word`."""
        to = self.next[state].get(word)
        while to is None:
            state = self.link[state]
            if state < 0:
                return 0, 0
            size = self.length[state]
            to = self.next[state].get(word)
        return to, size + 1

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Maximal hit runs of word positions (end exclusive) and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        found: set = set()
        nexts, link, length, nearest = self.next, self.link, self.length, self.nearest
        state = size = 0
        for k, word in enumerate(words):
            to = nexts[state].get(word)
            if to is None:
                while state and to is None:
                    state = link[state]
                    size = length[state]
                    to = nexts[state].get(word)
                if to is None:
                    size = 0
                    continue
            state = to
            size += 1
            at = nearest[state]
            while at >= 0:
                for need, items in self.owners[at].items():
                    if need <= size:
                        found |= items
                        start = k + 1 - need
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append((start, k + 1))
                at = nearest[link[at]] if at else -1
        return spans, found


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items cut into overlapping pieces that keep every window whole."""
    for batch in batches:
        out = []
        for item, raw in ids_and_bytes(batch):
            words = alnum_words(raw)
            for at in range(0, max(1, len(words) - WINDOW + 1), PIECE_WORDS):
                piece = words[at:at + PIECE_WORDS + WINDOW - 1]
                if piece:
                    out.append({"item_id": item, "words": b" ".join(piece), "n": len(piece)})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("item_id", pa.string()), ("words", pa.binary()), ("n", pa.int64())]))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where `docs` (doc_id, text) repeat windows of `benchmark` (item_id, text).

    Returns doc_id, n_words, spans (hit runs as word positions, end exclusive) and items (ids as
    strings, sorted). Null and empty texts have no words. Rows that share a doc_id are reported
    together. Items with a null id still hit words, but are not named; an empty benchmark hits
    nothing.
    """
    spark = docs.sparkSession
    work_root(spark)
    pieces = benchmark.select(F.col("item_id").cast("string"), "text") \
        .mapInArrow(_pieces, "item_id string, words binary, n long").distinct().checkpoint()
    total = pieces.agg(F.sum("n")).first()[0] or 0
    blocks = total // BLOCK_WORDS + 1
    block_of = F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks))  # many items can share one text

    def scanner(block: int):
        rows = pieces.where(block_of == block).select("item_id", "words").collect()
        automaton = spark.sparkContext.broadcast(PassageAutomaton((r["item_id"], bytes(r["words"]).split()) for r in rows))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for doc_id, raw in ids_and_bytes(batch):
                    words = alnum_words(raw)
                    spans, items = automaton.value.matches(words)
                    out.append({"doc_id": doc_id, "n_words": len(words), "spans": [{"start": s, "end": e} for s, e in spans],
                                "items": [i for i in items if i is not None]})
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    ("doc_id", pa.int64()), ("n_words", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))]))

        return scan

    found = None
    for block in range(blocks):
        part = docs.select("doc_id", "text").mapInArrow(
            scanner(block), "doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def judge_contamination(docs: DataFrame, benchmark: DataFrame, min_share: int = 20) -> DataFrame:
    """Per doc_id: n_words, n_hit, n_items, items and whether the document counts as contaminated,
    which it does once one in `min_share` of its words is hit."""
    # Spans of several blocks may overlap: count each word once.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto")),
        lambda acc, s: F.struct(
            (acc["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["upto"]))).alias("hit"),
            F.greatest(acc["upto"], s["end"]).alias("upto")),
        lambda acc: acc["hit"])
    return find_passages(docs, benchmark).select("doc_id", "n_words", covered.alias("n_hit"), "items") \
        .withColumn("n_items", F.size("items").cast("long")) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (min_share * F.col("n_hit") >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the contaminated documents; all others are left as they are."""
    row, = unused_names(docs, "row")
    rows = docs.withColumn(row, row_id("text"))
    bad = judge_contamination(rows.select(F.col(row).alias("doc_id"), "text"), benchmark).where("contaminated") \
        .select(F.col("doc_id").alias(row))
    return rows.join(bad, row, "left_anti").select(docs.columns)


def _without(raw: bytes, spans: list[dict[str, int]]) -> bytes:
    """`raw` without the words of `spans`, which are sorted and may overlap."""
    places, kept, upto = alnum_places(raw), [], 0
    for span in spans:
        kept.append(raw[upto:places[span["start"]][0]])
        upto = max(upto, places[span["end"] - 1][1])
    return b"".join([*kept, raw[upto:]])


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` with benchmark passages cut out of their texts, from the first word of each hit run
    to its last. No row is dropped, and texts without a hit stay as they are."""
    columns = docs.columns
    row, hits = unused_names(docs, "row", "hits")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    spans = find_passages(rows.select(F.col(row).alias("doc_id"), "text"), benchmark).where(F.size("spans") > 0) \
        .select(F.col("doc_id").alias(row), F.col("spans").alias(hits))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_without(raw, found) if found else raw
                     for raw, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column(hits).to_pylist())]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in columns} | {"text": pa.array(texts, pa.binary()).cast(pa.string())})

    return rows.join(spans, row, "left").select(*columns, hits).mapInArrow(cut, docs.schema)


def documents_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document, with the verdict on each."""
    judged = judge_contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return judged.select("doc_id", "n_words", "n_hit", "n_items",
                         F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
