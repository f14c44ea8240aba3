"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on at most `SAMPLE` vectors: each node splits its vectors around `BRANCHES`
centres until few are left. Every vector of the table is then stored under its leaf. A query
walks the tree best-bin-first: a priority queue holds the nodes seen so far, the one whose
centre is nearest is opened next, and leaves are visited in the order in which they come up.

How many leaves to visit is calibrated: for `CALIBRATION` queries the true neighbours among all
vectors are found by comparison, and visits are widened until `RECALL` of them are reached. A
query goes on past that number until its leaves hold enough rows for a whole result.

Equal vectors are one entry with its smallest ids; as many are kept as a result can hold, so
nothing is lost. Leaves and their visitors meet in groups of bounded size, which return only
rows that can still be among the nearest: the fitted sample tells how near those must be.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstar.sources.snapshots import work_root

SAMPLE = 20_000
BRANCHES = 8
LEAF_ROWS = 256
CALIBRATION = 200
RECALL = 0.97
BLOCK_ROWS = 20_000

PAIRS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


class KMeansTree:
    """Nodes with a centre and children; a node without children is a leaf."""

    def __init__(self, vectors: np.ndarray, leaf_rows: float):
        self.centres, self.children = [vectors.mean(axis=0)], [np.array([], int)]
        random = np.random.default_rng(5)
        todo = [(0, vectors)]
        while todo:
            node, inside = todo.pop()
            if len(inside) <= max(leaf_rows, BRANCHES):
                continue
            centres = inside[random.choice(len(inside), BRANCHES, replace=False)]
            for _ in range(10):
                nearest = self._nearest(inside, centres)
                centres = np.stack([inside[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
            parts = [inside[(nearest := self._nearest(inside, centres)) == k] for k in range(BRANCHES)]
            if max(map(len, parts)) == len(inside):
                continue
            self.children[node] = np.arange(len(self.centres), len(self.centres) + BRANCHES)
            for centre, part in zip(centres, parts):
                todo.append((len(self.centres), part))
                self.centres.append(centre)
                self.children.append(np.array([], int))
        self.centres = np.stack(self.centres)

    @staticmethod
    def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmax(vectors @ centres.T - 0.5 * (centres * centres).sum(axis=1), axis=1)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that holds each vector."""
        at = np.zeros(len(vectors), int)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            at[rows] = node
            if len(self.children[node]) and len(rows):
                nearest = self._nearest(vectors[rows], self.centres[self.children[node]])
                todo += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return at

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        closeness = self.centres @ query
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not len(self.children[node]):
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (-closeness[child], int(child)))

    def visit_enough(self, query: np.ndarray, rows: dict[int, int], visits: int, least: int) -> list[int]:
        """The first `visits` leaves among those in `rows`, and more until they hold `least` rows."""
        leaves, held = [], 0
        for leaf in self.visit(query):
            if len(leaves) >= visits and held >= least:
                break
            if leaf in rows:
                leaves.append(leaf)
                held += rows[leaf]
        return leaves


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0).astype(np.float64)


def _nearest_pairs(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray,
                   vectors: np.ndarray, k: int) -> pa.Table:
    """query_id, vec_id and score of each query's k nearest rows, itself left out.

    Rows under a query's floor may be missing. Ties go to the smaller id.
    """
    found = []
    for at in range(0, len(queries), 256):
        own, some, least = query_ids[at:at + 256], queries[at:at + 256], floors[at:at + 256]
        rough = some @ vectors.T
        rough[own[:, None] == ids] = -np.inf
        if len(ids) > k:
            least = np.maximum(least, np.partition(rough, -k, axis=1)[:, -k])
        # The matrix product may round equal pairs differently: settle the order by plain sums.
        query, row = np.nonzero(rough >= (least - 1e-9 * (1 + np.abs(least)))[:, None])
        other = own[query] != ids[row]
        query, row = query[other], row[other]
        scores = (vectors[row] * some[query]).sum(axis=1)
        order = np.lexsort((ids[row], -scores, query))
        query, row, scores = query[order], row[order], scores[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append(pa.table([own[query[best]], ids[row[best]], scores[best]], schema=PAIRS))
    return pa.concat_tables(found) if found else PAIRS.empty_table()


def _first(rows: DataFrame, by: str, order: list, k: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be compared.

    Left out are null vectors, those with null or non-finite components, zero vectors and those
    of another length than most.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "embedding").where("vec_id is not null and embedding is not null") \
        .where(finite & F.exists("embedding", lambda x: x != 0)).withColumn("n", F.size("embedding"))
    usual = rows.groupBy("n").count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.col("n") == (usual["n"] if usual else 0)).drop("n")


def search_vectors(vectors: DataFrame, is_query: Callable, k: int = 20) -> DataFrame:
    """The k rows of `vectors` (vec_id, embedding) nearest to each query, the query itself left out.

    `is_query` makes a condition of the id column. Returns query_id, rank, vec_id and score, the
    inner product in double precision. Fewer rows than k give shorter results, none gives an
    empty one. See `usable_vectors` for the rows that take no part.
    """
    spark = vectors.sparkSession
    work_root(spark)
    rows = usable_vectors(vectors).checkpoint()
    vector = rows.schema["embedding"].dataType.simpleString()
    # A query can lose its own id from the list of an equal vector, hence one more than k.
    kept = _first(rows, "embedding", ["vec_id"], k + 1).drop("rank").checkpoint()
    total = kept.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = kept.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    sample_ids, points = sample["vec_id"].to_numpy(), _matrix(sample["embedding"])
    tree = KMeansTree(points, LEAF_ROWS * len(points) / total)
    shared = spark.sparkContext.broadcast((tree, sample_ids, points, tree.leaves_of(points)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = shared.value[0].leaves_of(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], names=["vec_id", "embedding", "leaf"])

    placed = kept.mapInArrow(place, f"vec_id long, embedding {vector}, leaf int").checkpoint()
    sizes = placed.groupBy("leaf").agg(F.count("vec_id").alias("rows")).checkpoint()
    used = {r["leaf"]: r["rows"] for r in sizes.collect()}  # never more leaves than nodes of the tree
    queries = rows.where(is_query(F.col("vec_id"))).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    visits = _calibrate(placed, queries, tree, used, k)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, sample_ids, points, sample_leaves = shared.value
        for batch in (whole.slice(at, 256) for whole in batches for at in range(0, whole.num_rows, 256)):
            vectors = _matrix(batch.column(1))
            leaves = [tree.visit_enough(q, used, visits, k + 1) for q in vectors]
            # The k-th best sampled vector in the visited leaves is a floor for what can be in the result.
            seen = np.zeros((len(vectors), len(tree.centres)), bool)
            for row, visited in zip(seen, leaves):
                row[visited] = True
            known = np.where(seen[:, sample_leaves], vectors @ points.T, -np.inf)
            known[batch.column(0).to_numpy()[:, None] == sample_ids] = -np.inf
            floor = np.partition(known, -k, axis=1)[:, -k] if len(points) > k else np.full(len(vectors), -np.inf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floor), pa.array(leaves, pa.list_(pa.int32()))],
                                             names=["query_id", "query", "floor", "leaves"])

    walks = queries.mapInArrow(walk, f"query_id long, query {vector}, floor double, leaves array<int>").checkpoint()

    # Leaves with many rows are cut into blocks, and those with many visitors serve them in parts.
    visitors = walks.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.count("leaf").alias("visitors"))
    cuts = F.broadcast(sizes.join(visitors, "leaf").select(
        "leaf", F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"), F.ceil(F.col("visitors") / BLOCK_ROWS).alias("parts")).checkpoint())
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    asking = walks.select("query_id", "query", "floor", F.explode("leaves").alias("leaf")).join(cuts, "leaf") \
        .select("leaf", numbers("blocks").alias("block"), F.pmod(F.xxhash64("query_id"), "parts").alias("part"), "query_id", "query", "floor")
    stored = placed.join(cuts, "leaf") \
        .select("leaf", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), numbers("parts").alias("part"), "vec_id", "embedding")

    def score(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return PAIRS.empty_table()
        return _nearest_pairs(asked["query_id"].to_numpy(), _matrix(asked["query"]), asked["floor"].to_numpy(),
                              held["vec_id"].to_numpy(), _matrix(held["embedding"]), k)

    group = ["leaf", "block", "part"]
    found = asking.groupBy(*group).cogroup(stored.groupBy(*group)).applyInArrow(score, "query_id long, vec_id long, score double")
    return _first(found, "query_id", [F.desc("score"), "vec_id"], k).select("query_id", "rank", "vec_id", "score")


def _calibrate(placed: DataFrame, queries: DataFrame, tree: KMeansTree, used: dict[int, int], k: int) -> int:
    """Leaves to visit so that `RECALL` of the true neighbours of some queries are reached."""
    some = queries.orderBy(F.xxhash64("query_id")).limit(CALIBRATION).toArrow()
    if not some.num_rows:
        return 1
    ids, points = some["query_id"].to_numpy(), _matrix(some["query"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _nearest_pairs(ids, points, np.full(len(ids), -np.inf), batch.column(0).to_numpy(), _matrix(batch.column(1)), k)
                leaf = dict(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()))
                yield from near.append_column("leaf", pa.array([leaf[v] for v in near["vec_id"].to_pylist()], pa.int32())).to_batches()

    true = placed.mapInArrow(compare, "query_id long, vec_id long, score double, leaf int")
    true = _first(true, "query_id", [F.desc("score"), "vec_id"], k).select("query_id", "leaf").collect()
    position = {q: {leaf: n for n, leaf in enumerate((x for x in tree.visit(p) if x in used), 1)} for q, p in zip(ids.tolist(), points)}
    needed = np.sort([position[q][leaf] for q, leaf in true])
    return int(needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))]) if len(needed) else 1


def embeddings_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, by id."""
    return search_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), lambda vec_id: vec_id % 20 == 0)
