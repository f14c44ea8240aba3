"""Fill-in-the-middle texts against a plain restatement with regular expressions."""

import hashlib
import re

import numpy as np
from made_up_corpus import corpus, docs, no_docs  # fixtures

from loomstar.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, seed=42):
    text = text or ""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    if doc_id is None or not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if h[2] % 100 >= 50:
        return n, "plain", None, None, text
    one, two = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:one]), "".join(tokens[one:two]), "".join(tokens[two:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_document_and_seed(spark, docs, no_docs, corpus):
    marks = [(5000 + k, text) for k, text in enumerate(["a <P> b c", "<S>", " <M", "x <P", "<S>>", "> < P>", "a  b\x1cc d\xa0e "] * 5)]
    rows = [(r[0], r[1]) for r in corpus] + marks + [(None, "no id at all"), marks[3], marks[3]]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    done = fim.fill_in_middle(table, seeds=(42, 7)).withColumn("back", fim.restored(fim.F.col("output"), fim.F.col("form"))).collect()
    found = sorted(((r["doc_id"], r["seed"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in done), key=repr)
    assert found == sorted(((d, s, *expected(d, t, s)) for d, t in rows for s in (42, 7)), key=repr)
    texts = {d: t or "" for d, t in rows}
    assert all(r["back"] == texts[r["doc_id"]] for r in done)
    assert {r["form"] for r in done} == {"plain", "spm", "psm"}
    assert fim.fill_in_middle(no_docs).count() == 0


def test_index_returns_every_offset():
    random = np.random.default_rng(3)
    jumps = random.integers(1, 12, 30_000)
    jumps[random.integers(0, 30_000, 40)] = 100_000  # very long words
    for offsets in (np.concatenate([[0], np.cumsum(jumps)]), np.array([0]), np.array([0, 9]), np.arange(5000) * 7, np.arange(3000) ** 2):
        index = fim.RankIndex(offsets)
        assert (index.offset(np.arange(len(offsets))) == offsets).all()
        assert index.missed.dtype == np.int8
    assert len(fim.RankIndex(np.arange(5000) * 7).starts) == 1


def test_registered_digests(spark, corpus, scratch_dir):
    spark.createDataFrame([r[:2] for r in corpus], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r["doc_id"]: tuple(r)[1:] for r in fim.documents_fill_in_middle(spark, scratch_dir).collect()}
    assert found == {d: (*(e := expected(d, t))[:4], sha(e[4]), sha(t or "")) for d, t, *_ in corpus}
