"""Groups of documents whose word shingles overlap, by an exact Jaccard join.

Two documents link when their sets of 5-word shingles have a Jaccard similarity of 0.8 or more. If
all sets are sorted in one order, similar sets share a shingle within their first fifth, and one
more for each further shingle that is looked at. So each set is placed at each shingle of its first
quarter, and only sets that meet others at enough places stay. The order puts frequent shingles
last: a licence text in a third of all documents is no place, except for documents that hold little
else.

In a large corpus many sets still meet by chance, through passages that few others hold. So the sets
left are placed once more, at runs of shingles that are neighbours in the order. Similar sets keep
some of these runs, while a passage shared by otherwise different texts is torn apart by their own
shingles.

Sets that share runs, directly or through others, form a family. A signature tree compares the
sets of a family exactly, each moved there once. A family too large for one tree is cut into parts:
first each part is compared in itself, then one set of each group found, and at last those parts that
share a run and still hold different groups. So a family of near copies never meets as a whole.

Equal sets are one from the start, and places that hold the same sets count once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstar.llm.signature_tree import SignatureTree
from loomstar.llm.text import ids_and_bytes, row_id, spaced_words
from loomstar.operators.graph import connected_components, star_edges
from loomstar.operators.key_filter import likely_matches as _likely
from loomstar.operators.skew import split_hot_join
from loomstar.sources.snapshots import work_root

FREQUENT = 0.001      # share of the sets from which on a shingle comes last in the order
COUNTED = 4_000_000   # shingles counted at once in a task
BLOCK = 50_000        # words hashed at once
MORE = 5              # percent of its shingles that a set is placed at beyond what finds a partner
CELL = 2_000_000      # shingles of the sets that one tree holds


HALF = np.uint64(1 << 63)
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64, endpoint=False)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class ShingleSets:
    """Turns texts into sorted arrays of the distinct 64-bit hashes of their shingles.

    One running sum over the bytes of a text gives the hash of any part of it (modulo 2^64).
    """

    def __init__(self, shingle: int):
        self.shingle = shingle
        self._reach(1 << 16)

    def _reach(self, count: int) -> None:
        self.powers, self.inverse = _powers(_BASE, count), _powers(pow(_BASE, -1, 1 << 64), count)

    def __call__(self, raw: bytes) -> np.ndarray:
        words = spaced_words(raw)
        if not words:
            return np.empty(0, np.uint64)
        last = max(1, len(words) - self.shingle + 1)
        hashes = np.sort(np.concatenate([self._hashes(words[at:at + BLOCK + self.shingle - 1]) for at in range(0, last, BLOCK)]))
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def _hashes(self, words: list[bytes]) -> np.ndarray:
        joined = np.frombuffer(b" ".join([*words, b""]), np.uint8)
        if len(joined) > len(self.powers):
            self._reach(2 * len(joined))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[joined] * self.powers[:len(joined)])])
        ends = np.flatnonzero(joined == 0x20) + 1
        starts = np.concatenate([[0], ends[:-1]])
        n = max(1, len(words) - self.shingle + 1)
        mixed = (sums[ends[-n:]] - sums[starts[:n]]) * self.inverse[starts[:n]]
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # so that chance orders them
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return mixed ^ (mixed >> np.uint64(31))


def _set_id(tokens: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(tokens.tobytes()) - (1 << 63)


def frequent_shingles(docs: DataFrame, shingle: int) -> np.ndarray:
    """Sorted hashes of the shingles in at least `FREQUENT` of all different sets.

    Such a shingle is as frequent in some part of the corpus. So each task reports only those
    frequent among the sets it holds at a time; at most 1 / FREQUENT times the mean size of a
    set come to the driver. The list orders the shingles and never decides what links. Hashes in
    the upper half are late in the order anyway and are not counted.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, held, seen, size = ShingleSets(shingle), [], set(), 0

        def report() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
            often = counts >= max(3, FREQUENT * len(held))
            return pa.RecordBatch.from_arrays([pa.array([None, *tokens[often].view(np.int64).tolist()], pa.int64()),
                                               pa.array([len(held), *counts[often].tolist()], pa.int64())], names=["token", "sets"])

        for batch in batches:
            for _, raw in ids_and_bytes(batch):
                tokens = shingles(raw)
                if len(tokens) and (known := _set_id(tokens)) not in seen:
                    seen.add(known)
                    held.append(tokens[:np.searchsorted(tokens, HALF)])
                    size += len(held[-1])
                    if size > COUNTED:
                        yield report()
                        held, seen, size = [], set(), 0
        yield report()

    counts = docs.select(F.lit(0).alias("id"), "text").mapInArrow(scan, "token long, sets long").groupBy("token").agg(F.sum("sets").alias("sets")) \
        .checkpoint()
    total = counts.where("token is null").first()
    rows = counts.where(F.col("token").isNotNull() & (F.col("sets") >= FREQUENT * (total["sets"] if total else 0))).select("token").toPandas()
    return np.sort(rows["token"].to_numpy(np.int64).view(np.uint64))


def _place_sets(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """row, doc_id, id and size of each document's set, and the places of sets new to the task."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, shingle))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, late, seen = ShingleSets(shingle), shared.value, set()
        for batch in batches:
            ids, sizes, places = [], [], []
            for _, raw in ids_and_bytes(batch):
                tokens = shingles(raw)
                ids.append(_set_id(tokens))
                sizes.append(len(tokens))
                places.append(None)
                if len(tokens) and ids[-1] not in seen:
                    if len(seen) > 1_000_000:
                        seen.clear()
                    seen.add(ids[-1])
                    if len(late):
                        found = late[np.minimum(np.searchsorted(late, tokens), len(late) - 1)] == tokens
                        tokens = np.concatenate([tokens[~found], tokens[found]])
                    places[-1] = tokens[:len(tokens) + 1 + -len(tokens) * percent // 100 + len(tokens) * MORE // 100].view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                                              pa.array(places, pa.list_(pa.int64()))], names=["row", "doc_id", "id", "size", "places"])

    return docs.select(row_id("text").alias("row"), "text", F.col("doc_id").cast("long")) \
        .mapInArrow(scan, "row long, doc_id long, id long, size long, places array<long>")


def _meeting(placed: DataFrame, percent: int) -> DataFrame:
    """Rows of `placed` (place, id, size) that have another set of fitting size at their place, of
    sets with enough such places.

    A partner of a set of n shingles has at least percent * n / 100 of them, and is itself placed at
    `MORE` percent of its own beyond the first common one.
    """
    by_size = Window.partitionBy("place").orderBy("size", "id")

    def fits(near):
        least, most = F.least("size", near("size").over(by_size)), F.greatest("size", near("size").over(by_size))
        return F.coalesce((near("id").over(by_size) != F.col("id")) & (100 * least >= percent * most), F.lit(False))

    shared = placed.withColumn("meets", fits(F.lag) | fits(F.lead)).where("meets").select("place", "id", "size").distinct().checkpoint()
    enough = shared.groupBy("id", "size").agg(F.count("place").alias("places")) \
        .where(F.col("places") > F.floor(F.ceil(F.col("size") * percent / 100) * MORE / 100)).select("id")
    return shared.join(enough, "id", "left_semi")


def _shared_places(placed: DataFrame, percent: int) -> DataFrame:
    """place, id and size wherever similar sets can meet, no two places alike."""
    shared = _meeting(placed.select(F.explode("places").alias("place"), "id", "size"), percent)
    return _different_places(_meeting(shared, percent).checkpoint())  # again without the sets that had too few


def _different_places(shared: DataFrame) -> DataFrame:
    """`shared` (place, id) with one place of those that hold the same sets."""
    same = shared.groupBy("place").agg(F.count("id").alias("sets"), F.bit_xor(F.xxhash64("id")).alias("which"))
    kept = same.groupBy("sets", "which").agg(F.min("place").alias("place"))
    return split_hot_join(shared, kept.select("place"), "place", "left_semi", salt_cols=["id"]).checkpoint()


def _written(rows: DataFrame) -> DataFrame:
    """`rows` from a table of their own. Unlike after a checkpoint, Spark knows its size, and joins it
    with texts or tokens without moving those if the rows are few enough to broadcast."""
    path = f"{work_root(rows.sparkSession)}/shingle-join-{uuid.uuid4().hex}.parquet"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _tokens_of(docs: DataFrame, placed: DataFrame, shared: DataFrame, shingle: int) -> DataFrame:
    """id and tokens of the sets at shared places, from one document each."""
    wanted = placed.where("places is not null").join(shared.select("id").distinct(), "id", "left_semi") \
        .groupBy("id").agg(F.min("row").alias("row"))
    wanted = _written(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, seen = ShingleSets(shingle), set()
        for batch in batches:
            rows = {}
            for known, raw in ids_and_bytes(batch):
                if known not in seen and _set_id(tokens := shingles(raw)) == known:  # not another text of the same doc_id
                    seen.add(known)
                    rows[known] = tokens.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(rows.keys(), pa.int64()), pa.array(rows.values(), pa.binary())], names=["id", "tokens"])

    texts = _likely(docs.select(row_id("text").alias("row"), "text"), wanted, "row").join(wanted, "row")
    return texts.select("id", "text").mapInArrow(scan, "id long, tokens binary")


def shingle_runs(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of runs of neighbouring shingles, at least one of them common to any two similar sets.

    A shingle that only one of two sets holds breaks as many runs of that set as a run has shingles,
    and one fewer of the other set. That leaves similar sets at least `rest` percent of their runs, so
    the last ones in the order of their hashes are not needed. Small sets could lose all; they have
    runs that reach beyond their ends, too, and keep every one.
    """
    length = max(1, (100 // max(1, 100 - percent) + 1) // 2)
    rest = 100 - length * (100 - percent)
    small = len(tokens) * rest * percent < 10_000 * length
    if small:
        ends = np.zeros(length - 1, np.uint64)
        tokens = np.concatenate([ends, tokens, ends])
    count = len(tokens) - length + 1
    runs = np.zeros(count, np.uint64)
    for k, factor in enumerate(_powers(_BASE, length + 1)[1:]):
        runs += tokens[k:k + count] * factor
    if small:
        return runs
    common = -(-len(tokens) * rest // 100) - length + 1
    return np.sort(runs)[:count - common + 1]


def _shared_runs(tokens: DataFrame, percent: int) -> DataFrame:
    """place and id wherever sets of `tokens` have a run of neighbouring shingles in common."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for known, raw in ids_and_bytes(batch):
                runs = shingle_runs(np.frombuffer(raw, np.uint64), percent).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(np.full(len(runs), known))], names=["place", "id"])

    by_place = Window.partitionBy("place")
    runs = tokens.select("id", "tokens").mapInArrow(scan, "place long, id long")
    return _different_places(runs.withColumn("sets", F.count("id").over(by_place)).where("sets > 1").drop("sets").checkpoint())


def _compare(cells: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) that join the similar sets within each cell of `cells` (family, one, two, id, label).

    Sets of one label are known to be linked; cells with a single label are left out.
    """
    def links(cell: pa.Table) -> pa.Table:
        ids = cell["id"].to_pylist()
        sets = [np.frombuffer(t.as_py(), np.uint64) for t in cell["tokens"]]
        found = SignatureTree(sets, cell["label"].to_pylist(), percent).links()
        return pa.table({"src": pa.array([ids[a] for a, _ in found], pa.int64()), "dst": pa.array([ids[b] for _, b in found], pa.int64())})

    whole = Window.partitionBy("family", "one", "two")
    several = cells.withColumn("several", F.min("label").over(whole) != F.max("label").over(whole)).where("several").drop("several")
    several = _written(several)
    return several.join(_likely(tokens, several, "id"), "id").groupBy("family", "one", "two").applyInArrow(links, "src long, dst long").checkpoint()


def _in_parts(sets: DataFrame, label: str) -> DataFrame:
    """Cells of at most about `CELL` shingles, from `sets` (family, id, size), with their number in `parts`."""
    parts = F.ceil(F.sum("size").over(Window.partitionBy("family")) / F.lit(float(CELL))).cast("int")
    return sets.withColumn("parts", parts).withColumn("one", F.pmod(F.xxhash64("id"), "parts").cast("int")) \
        .select("family", "one", F.col("one").alias("two"), "id", F.col(label).alias("label"), "size", "parts")


def _meeting_parts(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Cells of two parts each, for all parts of `sets` (family, id, size, label) that share a place in `shared`."""
    before = Window.partitionBy("family").orderBy("label", "id")
    parts = sets.withColumn("part", F.floor(F.sum("size").over(before) / F.lit(float(CELL))).cast("int")).checkpoint()
    at = shared.join(parts, "id").select("family", "place", "part").distinct().checkpoint()
    pairs = at.withColumnRenamed("part", "one").join(at.withColumnRenamed("part", "two"), ["family", "place"]).where("one <= two") \
        .select("family", "one", "two").distinct()
    return pairs.withColumn("part", F.explode(F.array_distinct(F.array("one", "two")))).join(parts, ["family", "part"]) \
        .select("family", "one", "two", "id", "label")


def _links(docs: DataFrame, placed: DataFrame, shared: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (src, dst) that join all similar sets into groups."""
    tokens = _tokens_of(docs, placed, shared, shingle).checkpoint()
    sizes, shared = shared.select("id", "size").distinct(), _shared_runs(tokens, percent)
    sets = sizes.join(shared.select("id").distinct(), "id", "left_semi").checkpoint()

    def grouped(members: DataFrame, links: DataFrame, name: str) -> DataFrame:
        labels = connected_components(members.select(F.col("id").alias("node")), links)
        return members.join(labels.select(F.col("node").alias("id"), F.col("label").alias(name)), "id")

    families = grouped(sets, star_edges(shared.withColumnRenamed("id", "node"), ["place"]), "family")
    cells = _in_parts(families, "id").checkpoint()
    links = _compare(cells, tokens, percent)
    large = cells.where("parts > 1").select("family", "id", "size").checkpoint()
    if not large.isEmpty():
        ones = grouped(large, links, "label").groupBy("family", "label").agg(F.min(F.struct("id", "size")).alias("first"))
        links = links.union(_compare(_in_parts(ones.select("family", "label", "first.*"), "label"), tokens, percent))
        links = links.union(_compare(_meeting_parts(shared, grouped(large, links, "label")), tokens, percent))
    return links


def group_by_shingles(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id of its group, of each row of `docs`.

    A text of fewer than `shingle` words is one shingle. Null, empty and blank texts have none and
    link with nothing. Repeated rows stay repeated. Rows without a doc_id link like any other; a
    group of such rows alone has no component_id.
    """
    work_root(docs.sparkSession)
    placed = _place_sets(docs, shingle, percent).checkpoint()
    shared = _shared_places(placed, percent)
    links = _links(docs, placed, shared, shingle, percent)
    linked = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    labels = connected_components(linked, links).withColumnRenamed("node", "id")

    firsts = placed.where("size > 0").groupBy("id").agg(F.min("doc_id").alias("first")).join(labels, "id", "left") \
        .withColumn("label", F.coalesce("label", "id")).checkpoint()
    groups = firsts.groupBy("label").agg(F.min("first").alias("component_id"))
    components = split_hot_join(firsts, groups, "label", salt_cols=["id"]).select("id", "component_id")
    return split_hot_join(placed.select("doc_id", "id", "size"), components, "id", "left", salt_cols=["doc_id"]) \
        .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def documents_shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Size of the shingle set and group of every document."""
    return group_by_shingles(spark.read.parquet(f"{root}/documents.parquet"))
