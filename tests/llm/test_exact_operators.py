"""Operators with one right answer, against plain restatements of it."""

import base64
import hashlib
import math
import random
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from made_up_corpus import corpus, docs, no_docs, prose, tokenizer_file  # fixtures too
from pyarrow import fs
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from loomstar.llm import decontamination, repeated_bytes, secret_scan, simhash, source_mixing, token_files, warc_archive
from loomstar.llm.suffix_merge import front_code, merge_runs

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_id(frame, *columns):
    return {r[0]: tuple(r[1:]) for r in frame.select(*columns).collect()}


def test_base_secrets_and_learned_formats(spark):
    # Made-up credentials.
    rows = [(k, f"login {k} key_{k % 10}{k:04d}-ZQ{k * 7919 % 100000:05d}XW then token: key_{k % 7}{k:04d}-ZQ{k * 104729 % 100000:05d}XW") for k in range(200)]
    rows += [(900, "PassWord = 'abcdefabcdef0123' AKIAABCDEFGHIJKLMN 0123456789abcdef"), (901, "token=short secret: abcdefghijkl"),
             (902, None), (903, "unbelievably straightforward considerations")] + [(1000 + k, "notwithstanding characteristically incomprehensible") for k in range(50)]
    found = {r["doc_id"]: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[900]["spans"][:2] == ["assign:0:28", "hex:12:28"] and found[900]["n_access"] == 1
    assert found[901]["base"] == ["assign:12:32"] and found[902]["spans"] == [] and found[903]["spans"] == []
    learned = [r for k, r in found.items() if k < 200 and any(s.startswith("learned") for s in r["spans"])]
    assert len(learned) > 150 and all(set(r["base"]) <= set(r["spans"]) for r in found.values())


def test_archive_returns_every_record(spark, scratch_dir):
    pages = [(5, "http://a", "<p>ä</p>"), (3, "http://b", "<p>ä</p>"), (9, None, None), (4, "u\r\nx: y", ""), (7, "http://c", "other")]
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{scratch_dir}/a")
    records = {r["record_id"]: r for r in warc_archive.read_records(spark, f"file://{scratch_dir}/a").collect()}
    firsts = {"<p>ä</p>": 3, "": 4, "other": 7}
    for page_id, _, html in pages:
        body, r = (html or "").encode(), records[page_id]
        assert bytes(r["payload"]) == body
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        revisit = firsts[html or ""] != page_id
        assert (r["record_type"], r["refers_to"]) == (("revisit", firsts[html or ""]) if revisit else ("response", None))
        assert re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", r["header"])
        assert ("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n" in r["header"]) == revisit
        assert bytes(r["record"]) == r["header"].encode() + (b"" if revisit else body) + b"\r\n\r\n"
    assert spark.read.parquet(f"file://{scratch_dir}/a/payloads.parquet").count() == 3


def test_token_files_round_trip(spark, docs, no_docs, corpus, scratch_dir, tokenizer_file):
    folder = f"file://{scratch_dir}/t"
    token_files.write_token_files(docs, folder, tokenizer_file)
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    found = by_id(token_files.read_token_files(spark, folder), "doc_id", "start", "ids")
    for doc_id, text, *_ in sorted(corpus):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert found[doc_id] == (start, bytearray(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    some = set(list(found)[::9])
    assert by_id(token_files.read_token_files(spark, folder, some), "doc_id", "start", "ids") == {k: found[k] for k in some}
    token_files.write_token_files(no_docs, f"{folder}-none", tokenizer_file)
    assert token_files.read_token_files(spark, f"{folder}-none").count() == 0


def test_each_file_is_read_by_its_own_task(spark, docs, scratch_dir, tokenizer_file):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # or Spark merges the few rows into one file
    try:
        token_files.write_token_files(docs, f"file://{scratch_dir}/t", tokenizer_file)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    files = spark.read.parquet(f"{scratch_dir}/t/files.parquet").count()
    tasks = token_files.read_token_files(spark, f"file://{scratch_dir}/t").select(spark_partition_id()).distinct().count()
    assert tasks == files > 2


def test_damaged_frame_is_noticed(scratch_dir):
    path = f"{scratch_dir}/one.zst"
    with fs.LocalFileSystem().open_output_stream(path) as sink:
        writer = token_files.FrameWriter(sink)
        writer.add(1, bytes(range(256)) * 4)
        writer.close()
    raw = bytearray(open(path, "rb").read())
    raw[20] ^= 1
    open(path, "wb").write(raw)
    with fs.LocalFileSystem().open_input_file(path) as source, pytest.raises(Exception):
        list(token_files.read_frames(source))


@pytest.mark.parametrize("block_words", [1_000_000, 60])
def test_contamination(spark, docs, no_docs, corpus, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    long = [t for _, t, *_ in corpus if t and len(t) > 300]
    items = [(1, " ".join(long[0].split()[3:30])), (2, long[1].upper()), (2, "ri no"), (3, None), (None, " ".join(long[2].split()[:14])), (4, "...")]
    windows: dict = {}
    for item, text in items:
        w = words(text)
        for k in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(item)
    want = {}
    for doc_id, text, *_ in corpus:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        want[doc_id] = (len(w), len(hit), sorted(str(i) for i in found if i is not None), bool(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert by_id(decontamination.judge_contamination(docs, benchmark), "doc_id", "n_words", "n_hit", "items", "contaminated") == want
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {k for k, v in want.items() if not v[3]} and kept.columns == docs.columns
    assert decontamination.judge_contamination(no_docs, benchmark).count() == 0
    assert decontamination.judge_contamination(docs, benchmark.where("false")).where("n_hit > 0").count() == 0


def test_items_with_one_text_are_spread_over_blocks(spark, monkeypatch):
    sizes, build = [], decontamination.PassageAutomaton.__init__

    def measured(automaton, items):
        items = list(items)
        sizes.append(sum(len(words) for _, words in items))
        build(automaton, items)

    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 500)
    monkeypatch.setattr(decontamination.PassageAutomaton, "__init__", measured)
    text = " ".join(f"word{k}" for k in range(20))
    benchmark = spark.createDataFrame([(k, text) for k in range(100)], "item_id long, text string")
    found = decontamination.find_passages(spark.createDataFrame([(1, text)], "doc_id long, text string"), benchmark).first()
    assert sorted(map(int, found["items"])) == list(range(100))
    assert sum(sizes) == 2000 and max(sizes) < 1000


def test_passages_are_cut_from_texts(spark):
    passage = " ".join(f"wört{k}" for k in range(15))
    rows = [(1, f"Before, ({passage.upper().replace('Ö', 'ö')}) after.", 5), (1, f"{passage}!", 6), (None, f"ä {passage}", 7), (2, "Nothing here.", 8), (3, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    cut = decontamination.cut_passages(docs, spark.createDataFrame([("q", passage)], "item_id string, text string"))
    assert cut.columns == docs.columns
    assert {r["size"]: (r["doc_id"], r["text"]) for r in cut.collect()} == {
        5: (1, "Before, () after."), 6: (1, "!"), 7: (None, "ä "), 8: (2, "Nothing here."), 9: (3, None)}


def test_merged_runs_are_sorted_with_their_shared_prefixes():
    random = np.random.default_rng(1)
    rows = random.integers(97, 99, (300, 12)).astype(np.uint8)
    runs, texts = [], []
    for part in np.array_split(rows, 7):
        part = part[np.lexsort(part.T[::-1])]
        runs.append(front_code(part))
        texts.append([bytes(r) for r in part])
    run, place, shared = merge_runs(runs, 12)
    merged = [texts[r][p] for r, p in zip(run, place)]
    assert merged == sorted(bytes(r) for r in rows)
    for one, two, n in zip(merged, merged[1:], shared[1:]):
        assert one[:n] == two[:n] and (n == 12 or one[n] != two[n])


def test_repeated_bytes(docs, no_docs, corpus):
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(corpus):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(raw[k:k + 100])
        want[doc_id] = ([(m.start(), m.end()) for m in re.finditer(b"\1+", gone)], bytearray(b for b, g in zip(raw, gone) if not g))
    found = {r["doc_id"]: ([tuple(s) for s in r["removed"]], r["kept"]) for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    assert found == want
    assert repeated_bytes.remove_repeated_bytes(docs.union(docs)).where("doc_id = 0 and size(removed) = 0").count() == 2
    assert repeated_bytes.remove_repeated_bytes(no_docs).count() == 0


def test_runs_of_one_character_are_spread_over_tasks(spark):
    texts = [(k, "-" * 3000) for k in range(64)]
    batch = pa.RecordBatch.from_pylist([{"doc_id": k, "text": t} for k, t in texts])
    sent = [r for b in repeated_bytes._find_blocks(16)(iter([batch])) for r in b.to_pylist()]
    assert max(sum(len(v) for v in r.values() if isinstance(v, bytes)) for r in sent) < 1000
    found = by_id(repeated_bytes.remove_repeated_bytes(spark.createDataFrame(texts, "doc_id long, text string")), "doc_id", "removed", "kept")
    assert found == {k: ([(0 if k else 1, 3000)], b"" if k else b"-") for k, _ in texts}


def groups(prints, max_bits):
    ids = sorted(prints)
    values, root = np.array([prints[i] for i in ids], np.uint64), list(range(len(ids)))
    changed = True
    while changed:
        changed = False
        for k in range(len(ids)):
            least = min(root[j] for j in np.flatnonzero(np.bitwise_count(values ^ values[k]) <= max_bits))
            changed |= least < root[k]
            root[k] = min(root[k], least)
    return {i: ids[r] for i, r in zip(ids, root)}


def test_simhash_groups(docs, no_docs, corpus):
    prints = {}
    for doc_id, text, *_ in corpus:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]).encode(), 42) for k in range(max(1, len(w) - 2))] if w else []
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    found = by_id(simhash.group_near_duplicates(docs), "doc_id", "fingerprint", "component_id")
    assert {k: v[0] % 2**64 for k, v in found.items()} == prints
    assert {k: v[1] for k, v in found.items()} == groups(prints, 2)
    assert simhash.keep_one_per_group(docs).count() == len(set(groups(prints, 2).values()))
    assert simhash.keep_one_per_group(docs.union(docs)).count() == len(set(groups(prints, 2).values()))
    assert simhash.group_near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_dense_and_sparse_keys_give_the_same_groups(spark, max_bits, monkeypatch):
    random = np.random.default_rng(max_bits)
    centres = random.integers(0, 2**63, 6)
    values = sorted({int(c) ^ sum(1 << int(b) for b in random.integers(0, 63, random.integers(0, 5))) for c in centres for _ in range(60)})
    rows = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    want = groups(dict(enumerate(values)), max_bits)
    for limit in (256, 2):
        monkeypatch.setattr(simhash, "PAIRWISE", limit)
        top = dict.fromkeys(range(len(values)))
        edges = [(r["src"], r["dst"]) for r in simhash.link_fingerprints(rows, max_bits).collect()]
        top = {k: k for k in top}
        for _ in range(len(values)):
            before = dict(top)
            for a, b in edges:
                top[a] = top[b] = min(top[a], top[b])
            if top == before:
                break
        assert top == want


def test_documents_without_an_id_pass_every_stage(spark, corpus, scratch_dir, tokenizer_file):
    one, two, three, four = [t for _, t, *_ in corpus if t and len(t) > 300][:4]
    rows = [(None, one, "a"), (None, two, "a"), (None, three, "a"), (7, three, "a"), (8, four, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = lambda frame: sorted((r["text"], r["doc_id"]) for r in frame.collect())
    left = sorted([(one, None), (two, None), (three, 7), (four, 8)])
    kept = simhash.keep_one_per_group(docs)
    assert texts(kept) == left and texts(source_mixing.mix_documents(kept)) == left
    benchmark = spark.createDataFrame([(1, two)], "item_id long, text string")
    assert texts(decontamination.remove_contaminated(kept, benchmark)) == [x for x in left if x[0] != two]
    token_files.write_token_files(docs, f"file://{scratch_dir}/t", tokenizer_file)
    found = sorted(token_files.read_token_files(spark, f"file://{scratch_dir}/t").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [7, 8, None, None, None]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    ids = lambda text: struct.pack(f"<{len(i := tokenizer.encode(text, add_special_tokens=False).ids + [1])}I", *i)
    assert sorted(bytes(r["ids"]) for r in found) == sorted(ids(text) for _, text, _ in rows)


def test_mix_meets_targets(docs, no_docs, corpus):
    found = source_mixing.plan_copies(docs).collect()
    source, size = {r[0]: r[3] for r in corpus}, {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in corpus}
    totals = {s: sum(size[d] for d in size if source[d] == s) for s in set(source.values())}
    weights, stopped = dict(zip(["a", "b", "ä", None], (5, 2, 1, 5))), set()
    for _ in weights:
        level = (sum(totals.values()) - sum(3 * totals[s] for s in stopped)) / sum(w for s, w in weights.items() if s not in stopped)
        stopped |= {s for s in weights if s not in stopped and weights[s] * level > 3 * totals[s]}
    for s, total in totals.items():
        rows = [r for r in found if source[r["doc_id"]] == s]
        target = 3 * total if s in stopped else weights[s] * level
        assert {round(r["target"], 6) for r in rows} == {round(target, 6)} and {r["source_size"] for r in rows} == {total}
        assert abs(sum(r["copies"] * r["size"] for r in rows) - target) <= 10
    assert all(0 <= r["copies"] <= 3 and r["size"] == size[r["doc_id"]] for r in found)
    assert source_mixing.mix_documents(docs).count() == sum(r["copies"] for r in found)
    assert source_mixing.plan_copies(no_docs).count() == 0


def test_mix_rates_solve_the_dual(spark):
    rng = random.Random(8)
    sizes = {s: [rng.choice([0, 1, 3, 20, 90, 700, 6000]) + rng.randrange(1, 9) for _ in range(n)]
             for s, n in (("shrinks", 400), ("grows", 300), (None, 200), ("stays", 50), ("full", 20))}
    share = {"shrinks": 0.2, "grows": 2.5, None: 1.1, "stays": 1.0, "full": 3.0}
    targets = spark.createDataFrame([(s, sum(z), share[s] * sum(z)) for s, z in sizes.items()] + [("wordless", 0, 0.0)],
                                    "source string, source_size long, target double")
    rows = spark.createDataFrame([(s, z) for s, all_ in sizes.items() for z in all_] + [("wordless", 0)], "source string, size long")
    found = {r["source"]: r["multiplier"] for r in source_mixing.balance(rows, targets).collect()}
    assert found == {r["source"]: r["multiplier"] for r in source_mixing.balance(rows.repartition(7), targets).collect()}
    assert found["wordless"] == found["stays"] == 0
    for source, all_ in sizes.items():
        low, high = -5.0, 5.0  # a plain search for the multiplier that meets the target
        for _ in range(200):
            middle = (low + high) / 2
            taken = sum(z * min(3.0, math.exp(min(middle * z, 9))) for z in all_)
            low, high = (middle, high) if taken < share[source] * sum(all_) * (1 - 1e-12) else (low, middle)
        rate = lambda m, z: min(3.0, math.exp(min(m * z, 9)))
        assert all(abs(rate(found[source], z) - rate(high, z)) < 1e-4 for z in all_), source
        assert source in ("stays", "full") or len({round(rate(found[source], z), 6) for z in all_}) > 3


def test_stages_keep_columns_with_clashing_names(spark):
    texts = [prose(60) for _ in range(3)]
    docs = spark.createDataFrame([(k, t, "a", f"r{k}", k, -k) for k, t in enumerate(texts)],
                                 "doc_id long, text string, source string, _row string, _times int, __hits int")
    benchmark = spark.createDataFrame([(1, texts[2])], "item_id long, text string")
    want = sorted(map(tuple, docs.collect()))
    assert sorted(map(tuple, source_mixing.mix_documents(docs).collect())) == want
    assert sorted(map(tuple, simhash.keep_one_per_group(docs).collect())) == want
    assert sorted(map(tuple, decontamination.remove_contaminated(docs, benchmark).collect())) == want[:2]
    assert [r["_row"] for r in decontamination.cut_passages(docs, benchmark).orderBy("doc_id").collect()] == ["r0", "r1", "r2"]
