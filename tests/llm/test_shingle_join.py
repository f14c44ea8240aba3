"""The Jaccard join against comparing all pairs of documents."""

import random
import re

import numpy as np
import pytest
from made_up_corpus import corpus, docs, no_docs, prose  # fixtures

from loomstar.llm import shingle_join
from loomstar.llm.signature_tree import SignatureTree

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(sets, percent=80):
    """Group of each place in `sets`, named by its first place."""
    group = list(range(len(sets)))
    for b, two in enumerate(sets):
        for a, one in enumerate(sets[:b]):
            if one and two and group[a] != group[b] and 100 * len(one & two) >= percent * len(one | two):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def edited(text, changes):
    words = text.split()
    for _ in range(changes):
        words[random.randrange(len(words))] = "edit" + str(random.randrange(99))
    return " ".join(words)


# Small limits send the same rows through frequent shingles, parts of places and all three steps.
@pytest.mark.parametrize("limits", [{}, {"FREQUENT": 0.1, "COUNTED": 900, "CELL": 400}])
def test_groups_equal_all_pairs(spark, corpus, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(shingle_join, name, value)
    random.seed(11)
    base, other, licence = prose(120), prose(200), prose(40)
    texts = [edited(base, k % 5) for k in range(40)] + [edited(other, k) for k in range(12)] + [f"{prose(30)} {licence}" for _ in range(25)]
    texts += [licence, licence.upper(), edited(licence, 1), "two words", "Two  words", "two word", base, base]
    rows = [(d, t) for d, t, *_ in corpus] + [(3000 - k, t) for k, t in enumerate(texts)]
    rows += [rows[5], rows[-1]]
    rows.sort()
    sets = [shingles(t) for _, t in rows]
    want = sorted((d, len(s), rows[g][0]) for (d, _), s, g in zip(rows, sets, smallest_reachable(sets)))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, shingle_join.group_by_shingles(table).collect())) == want


def test_odd_tables(spark, docs, no_docs):
    assert shingle_join.group_by_shingles(no_docs).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c"), (8, "a b c"), (None, "d"), (None, None), (9, None)], "doc_id long, text string")
    assert sorted(map(tuple, shingle_join.group_by_shingles(unnamed).collect()), key=repr) == [
        (8, 1, 8), (9, 0, 9), (None, 0, None), (None, 1, 8), (None, 1, None)]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_tree_finds_all_links(percent):
    numbers = np.random.default_rng(percent)
    sets = []
    for size in (3, 40, 300):
        for _ in range(6):
            seed = numbers.integers(0, 1 << 63, size)
            sets += [np.unique(np.where(numbers.random(size) < cut, numbers.integers(0, 1 << 63, size), seed)).astype(np.uint64)
                     for cut in (0, 0, 0.02, 0.1, 0.2, 0.3)]
    sets = [sets[k] for k in numbers.permutation(len(sets))]
    want = smallest_reachable([set(s.tolist()) for s in sets], percent)
    known = [k if k % 5 else want.index(want[k]) for k in range(len(sets))]  # some groups are known before
    group = [known.index(g) for g in known]
    for a, b in SignatureTree(sets, known, percent).links():
        low, high = sorted((group[a], group[b]))
        assert low != high
        group = [low if g == high else g for g in group]
    assert [group.index(g) for g in group] == [want.index(g) for g in want]
    assert SignatureTree(sets[:1], [0], percent).links() == []


def test_texts_are_filtered_before_they_move(spark):
    texts = spark.range(-5000, 5000).selectExpr("id AS row", "CAST(id AS STRING) AS text")
    wanted = texts.where("row % 100 = 0").select("row")
    left = {r.row for r in shingle_join._likely(texts, wanted, "row").collect()}
    assert {r.row for r in wanted.collect()} <= left and len(left) < 200
    assert shingle_join._likely(texts, wanted.where("row is null"), "row").count() == 0


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_similar_sets_share_a_run(percent):
    numbers = np.random.default_rng(percent)
    for _ in range(3000):
        size = int(numbers.integers(1, 60))
        common = int(numbers.integers(-(-percent * size // 100), size + 1))
        own = int(numbers.integers(0, 100 * common // percent - size + 1))
        hashes = numbers.integers(0, 1 << 63, size + own, np.uint64)
        one, two = np.sort(hashes[:size]), np.sort(np.concatenate([hashes[:common], hashes[size:]]))
        assert np.intersect1d(shingle_join.shingle_runs(one, percent), shingle_join.shingle_runs(two, percent)).size


def test_passages_shared_by_chance_make_no_family(spark):
    numbers = np.random.default_rng(5)
    passages = numbers.integers(0, 1 << 63, (60, 20), np.uint64)
    # Each set has one passage in common with the set before and one with the set after.
    sets = [np.sort(np.concatenate([passages[k], passages[(k + 1) % 60], numbers.integers(0, 1 << 63, 360, np.uint64)])) for k in range(60)]
    near = np.sort(np.concatenate([sets[7][:390], numbers.integers(0, 1 << 63, 10, np.uint64)]))
    tokens = spark.createDataFrame([(k, bytearray(s.tobytes())) for k, s in enumerate([*sets, near])], "id long, tokens binary")
    assert {r.id for r in shingle_join._shared_runs(tokens, 80).collect()} == {7, 60}
