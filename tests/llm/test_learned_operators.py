"""Trained operators: accuracy on held-out rows, recall against comparison with all rows."""

import random
import zlib

import numpy as np

from loomstar.llm import quality, toxicity, vector_search
from loomstar.llm.labelled_terms import sample_per_class
from made_up_corpus import corpus, docs, no_docs, prose  # fixtures too


def accuracy(scored, truth, held_out):
    rows = [(r["predicted"], truth[r["doc_id"]]) for r in scored.collect() if r["doc_id"] in truth and held_out(r["doc_id"])]
    return sum(p == t for p, t in rows) / len(rows)


def test_sample_has_the_smallest_hashes_of_each_class(spark):
    rows = spark.range(20000).selectExpr("id as doc_id", "int(id % 10 = 0) as label")
    hashed = rows.selectExpr("label", "xxhash64(doc_id) as h", "doc_id").collect()
    want = {d for c in (0, 1) for _, _, d in sorted(r for r in hashed if r[0] == c)[:300]}
    assert {r["doc_id"] for r in sample_per_class(rows, "label", 300).collect()} == want
    assert sample_per_class(rows, "label", 30000).count() == 20000


def test_toxic_words_are_learned(spark, no_docs):
    # Invented insults.
    rows = [(k, prose(60) + (random.choice([" grobnik ", " grobnaks ", " snurfel "]) if k % 5 == 0 else " ") + prose(30)) for k in range(600)]
    rows += [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    truth = {k: int(k % 5 == 0) for k in range(600)}
    labels = spark.createDataFrame([*truth.items(), (1001, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels)
    assert accuracy(scored, truth, lambda k: zlib.crc32(str(k).encode()) % 5 == 0) > 0.97
    assert scored.where("doc_id >= 1000 and predicted = 0").count() == 2
    assert toxicity.score_toxicity(docs, labels.where("false")).where("score > 0").count() == 0
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


def test_factorization_learns_pairs():
    """Two terms that mean nothing alone and much together."""
    random_ = np.random.default_rng(0)
    both = random_.integers(0, 2, (3000, 2))
    rows = [np.array([1, 2], np.int32)[b == 1] for b in both.astype(int)]
    labels = both.prod(axis=1)
    model = toxicity.FactorizationMachine.fit(rows, labels, np.ones(len(rows)), epochs=20)
    alone = model.margin(np.array([1])), model.margin(np.array([2]))
    assert max(alone) < 0 < model.margin(np.array([1, 2]))


def test_quality_from_good_and_unlabelled(spark, no_docs):
    bad = lambda: " ".join(random.choice(["| ", "### ", "$$ "]) + w for w in prose(40).split())
    rows = [(k, bad() if k % 4 == 0 else prose(50).capitalize() + ".") for k in range(800)] + [(1000, None), (1001, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    truth = {k: int(k % 4 != 0) for k in range(800)}
    labels = spark.createDataFrame(list(truth.items()), "doc_id long, quality int")
    scored = quality.score_quality(docs, labels)
    assert accuracy(scored, truth, lambda k: zlib.crc32(str(k).encode()) % 3 == 1) > 0.95
    assert scored.count() == len(rows) and scored.where("score between 0 and 1").count() == len(rows)
    assert quality.score_quality(docs, labels.where("false")).where("score > 0").count() == 0
    assert quality.score_quality(no_docs, labels).count() == 0


def test_neighbours_reach_recall(spark):
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(12, 16))
    points = (centres[random_.integers(0, 12, 3000)] + 0.4 * random_.normal(size=(3000, 16))).astype(np.float32)
    points[100:400] = points[100]  # one very common vector
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in vector_search.search_vectors(vectors, lambda vec_id: vec_id % 20 == 0, 10).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == set(range(0, 3000, 20))
    exact, hits = points.astype(float), 0
    for q, near in found.items():
        scores = (exact * exact[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        hits += len({near[k][0] for k in range(1, 11)} & set(best))
        assert all(abs(scores[v] - s) < 1e-12 for v, s in near.values())
    assert hits / (10 * len(found)) >= 0.9
    assert vector_search.search_vectors(vectors.where("vec_id >= 5000 and vec_id < 5080"), lambda v: v % 20 == 0).count() == 0


def test_small_leaves_still_give_whole_results(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    monkeypatch.setattr(vector_search, "_calibrate", lambda *_: 1)  # as with tight clusters
    points = np.random.default_rng(2).normal(size=(400, 8))
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = vector_search.search_vectors(vectors, lambda vec_id: vec_id % 20 == 0).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [20] * 20
