"""The filter audit against running every order of the filters one document at a time."""

import re
from collections import Counter
from itertools import permutations

import pytest
from made_up_corpus import corpus, docs, no_docs, prose  # fixtures

from loomstar.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(text, is_copy):
    words = WORD.findall(text)
    return {f for f, bad in zip("ABCDE", (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        re.search("[#$%&*|]", text) is not None, is_copy)) if bad}


def replayed(rows, labels):
    """(part, order, step) -> kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley."""
    texts = [(d, t or "", s or "") for d, t, s in rows]
    fails = [(s, failures(t, any(t == u and e is not None and (d is None or e < d) for e, u, _ in texts)),
              (d, 1) in labels["good"], (d, 1) in labels["toxic"]) for d, t, s in texts]
    out, shapley = {}, Counter()
    for part in {s for s, *_ in fails}:
        mine = [f for f in fails if f[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                redundant = sum(name in f[1] for f in mine) - len(gone)
                left = [f for f in left if name not in f[1]]
                shapley[part, name] += len(gone)
                out[part, order, step] = [len(left), len(gone), redundant, sum(f[1] == {name} for f in mine),
                                          sum(f[2] for f in gone), sum(f[3] for f in gone)]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_all_orders(spark, corpus, no_docs, scratch_dir):
    long = [prose(260) for _ in range(6)]
    texts = long + long[:3] + [long[0] + " $", long[1].upper(), "one two " * 150, "Ab " * 250 + "|", None, ""]
    rows = [(d, t, s) for d, t, _, s in corpus] + [(2000 - k, t, [None, "", "a", "b"][k % 4]) for k, t in enumerate(texts)]
    rows += [rows[3], rows[-3], (None, long[0], "a"), (None, "only here", "b"), (None, "only here", "b"), (None, long[5], None)]
    marked = [(d, k % 2, k % 3 % 2) for k, (d, *_) in enumerate(rows) if k % 4] + [(1999, 1, None), (1999, None, 1), (None, 1, 1), (77777, 1, 1)]
    labels = {"good": {(d, q) for d, q, _ in marked if d is not None}, "toxic": {(d, t) for d, _, t in marked if d is not None}}
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    marks = spark.createDataFrame(marked, "doc_id long, quality int, toxic int")
    marks.write.parquet(f"{scratch_dir}/labels.parquet")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.documents_filter_audit(spark, scratch_dir).collect()}
    assert found == replayed(rows, labels)
    assert filter_audit.audit_orders(filter_audit.failure_profile(no_docs, marks)).count() == 0


@pytest.mark.parametrize("block", [1, 3, 64, 1 << 20])
def test_transducer_in_blocks(corpus, block):
    for _, text, *_ in corpus[-25:]:
        text = (text or "")[:3000] + " Ünd #1 |x"
        words = WORD.findall(text)
        assert filter_audit.measure(text.encode(), block) == (
            len(words), len(re.findall("[A-Z]", text)), len(text), len(re.findall("[#$%&*|]", text)), len(set(words)))
