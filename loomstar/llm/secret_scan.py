"""Finding credentials in text: fixed patterns, plus formats learned from what they match.

The fixed patterns find assignments (`password=...`), access keys and long hexadecimal runs.
Their matches are labelled examples of credential formats. For each kind, a probabilistic
automaton is inferred from a prefix tree of the examples by merging states whose outgoing
distributions are statistically compatible. One more automaton is inferred from ordinary long
tokens. Every long token of every text is then scored: if a credential automaton explains it
better than the ordinary one, and as well as it explains its own examples, its span is added.

Two passes read the texts. The first keeps, per kind, the `EXAMPLES` distinct values with the
smallest checksums; this sample is bounded and does not depend on how rows are partitioned.
"""

from __future__ import annotations

import heapq
import json
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "learned")
ORDINARY = "ordinary"
EXAMPLES = 2000

_ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")

# Characters are generalised to classes, so that an automaton learns a format and not values.
_CLASS = {**{c: "9" for c in "0123456789"}, **{c: "f" for c in "abcdef"},
          **{chr(c): "z" for c in range(ord("g"), ord("z") + 1)}, **{chr(c): "A" for c in range(65, 91)}}
_TO_CLASS = str.maketrans(_CLASS)
_SYMBOLS = 11  # four classes, + / _ . = - and the end of the token

SPANS_SCHEMA = "doc_id long, base array<string>, spans array<string>, n_assign long, n_access long, n_hex long"


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind as index into KINDS, end, value) of the fixed patterns' matches, sorted."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


def other_tokens(text: str, base: list[tuple[int, int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """(start, end, value) of the long tokens that touch none of the base spans."""
    k, upto = 0, 0
    for m in _TOKEN.finditer(text):
        start, end = m.span()
        while k < len(base) and base[k][0] < end:
            upto = max(upto, base[k][2])
            k += 1
        if start >= upto:
            yield start, end, m[0]


class Automaton:
    """A deterministic automaton with transition and stopping probabilities."""

    def __init__(self, rows: list[list]):
        self.rows = rows  # per state: [times seen, times a token ended there, {symbol: [times, next state]}]
        self.floor = -math.inf

    @classmethod
    def infer(cls, tokens: Iterable[str], alpha: float = 0.05) -> Automaton:
        """Build the prefix tree, then merge each frontier state into the first compatible kept state."""
        tree: list[list] = [[0, 0, {}]]
        for word, n in Counter(t.translate(_TO_CLASS) for t in tokens).items():
            at = 0
            tree[0][0] += n
            for symbol in word:
                step = tree[at][2].get(symbol)
                if step is None:
                    step = tree[at][2][symbol] = [0, len(tree)]
                    tree.append([0, 0, {}])
                step[0] += n
                at = step[1]
                tree[at][0] += n
            tree[at][1] += n
        bound = math.sqrt(0.5 * math.log(2 / alpha))

        def differ(f1: int, n1: int, f2: int, n2: int) -> bool:
            return abs(f1 / n1 - f2 / n2) > bound * (1 / math.sqrt(n1) + 1 / math.sqrt(n2))

        def compatible(a: int, b: int) -> bool:
            todo = [(a, b)]
            while todo:
                a, b = todo.pop()
                (n1, end1, out1), (n2, end2, out2) = tree[a], tree[b]
                if differ(end1, n1, end2, n2):
                    return False
                for symbol in out1.keys() | out2.keys():
                    one, two = out1.get(symbol), out2.get(symbol)
                    if differ(one[0] if one else 0, n1, two[0] if two else 0, n2):
                        return False
                    if one and two:
                        todo.append((one[1], two[1]))
            return True

        def fold(a: int, b: int) -> None:
            todo = [(a, b)]
            while todo:
                a, b = todo.pop()
                tree[a][0] += tree[b][0]
                tree[a][1] += tree[b][1]
                for symbol, (n, child) in tree[b][2].items():
                    if step := tree[a][2].get(symbol):
                        step[0] += n
                        todo.append((step[1], child))
                    else:
                        tree[a][2][symbol] = [n, child]

        kept = [0]
        while True:
            done = set(kept)
            frontier = [(tree[step[1]][0], state, symbol) for state in kept
                        for symbol, step in tree[state][2].items() if step[1] not in done]
            if not frontier:
                break
            _, parent, symbol = max(frontier)
            step = tree[parent][2][symbol]
            blue = step[1]
            same = next((state for state in kept if compatible(state, blue)), None)
            if same is None:
                kept.append(blue)
            else:
                step[1] = same
                fold(same, blue)
        number = {state: k for k, state in enumerate(kept)}
        return cls([[tree[s][0], tree[s][1], {c: [n, number[t]] for c, (n, t) in tree[s][2].items()}] for s in kept])

    def score(self, token: str) -> float:
        """Mean log-likelihood per symbol, the end included; unseen steps keep the state."""
        at, total = 0, 0.0
        word = token.translate(_TO_CLASS)
        for symbol in word:
            seen, _, out = self.rows[at]
            n, nxt = out.get(symbol, (0, at))
            total += math.log((n + 0.1) / (seen + 0.1 * _SYMBOLS))
            at = nxt
        seen, ends, _ = self.rows[at]
        return (total + math.log((ends + 0.1) / (seen + 0.1 * _SYMBOLS))) / (len(word) + 1)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per kind, the distinct values with the smallest checksums in this partition."""
    least: dict[str, list[tuple[int, str]]] = {k: [] for k in (*KINDS[:3], ORDINARY)}
    held: dict[str, set[str]] = {k: set() for k in least}

    def offer(kind: str, value: str) -> None:
        heap, key = least[kind], -zlib.crc32(value.encode())
        if (len(heap) == EXAMPLES and key <= heap[0][0]) or value in held[kind]:
            return
        held[kind].add(value)
        if len(heap) < EXAMPLES:
            heapq.heappush(heap, (key, value))
        else:
            held[kind].discard(heapq.heappushpop(heap, (key, value))[1])

    for batch in batches:
        for text in batch.column(0):
            text = text.as_py() or ""
            base = base_spans(text)
            for _, kind, _, value in base:
                offer(KINDS[kind], value)
            for _, _, value in other_tokens(text, base):
                offer(ORDINARY, value)
    rows = [(kind, -key, value) for kind, heap in least.items() for key, value in heap]
    yield pa.RecordBatch.from_pylist([{"kind": k, "key": c, "value": v} for k, c, v in rows],
                                     schema=pa.schema([("kind", pa.string()), ("key", pa.int64()), ("value", pa.string())]))


def _infer(group: pd.DataFrame) -> pd.DataFrame:
    values = sorted(group["value"])
    automaton = Automaton.infer(values)
    scores = sorted(map(automaton.score, values))
    return pd.DataFrame({"kind": [group["kind"].iloc[0]], "rows": [json.dumps(automaton.rows)],
                         "floor": [scores[len(scores) // 20]]})


def learn_formats(docs: DataFrame) -> dict[str, Automaton]:
    """One automaton per credential kind that occurs, and one for ordinary long tokens."""
    order = Window.partitionBy("kind").orderBy("key", "value")
    rows = docs.select("text").mapInArrow(_examples, "kind string, key long, value string").distinct() \
        .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= EXAMPLES) \
        .groupBy("kind").applyInPandas(_infer, "kind string, rows string, floor double").collect()
    found = {}
    for row in rows:
        found[row["kind"]] = Automaton(json.loads(row["rows"]))
        found[row["kind"]].floor = row["floor"]
    return found


def find_secrets(docs: DataFrame) -> DataFrame:
    """All secret spans of `docs` (doc_id, text), as `kind:start:end` in code points.

    `base` holds the fixed patterns' spans and `spans` those plus the learned ones, both sorted
    by start and then kind. Null and empty texts have no spans. Repeated rows are scanned one
    by one. Without any credential or ordinary token to learn from, no span is learned.
    """
    formats = learn_formats(docs)
    ordinary = formats.pop(ORDINARY, None)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bool] = {}

        def is_secret(token: str) -> bool:
            verdict = known.get(token)
            if verdict is None:
                if len(known) > 100_000:
                    known.clear()
                plain = ordinary.score(token)
                verdict = known[token] = any((s := a.score(token)) > plain and s >= a.floor for a in formats.values())
            return verdict

        for batch in batches:
            out = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                base = base_spans(text)
                more = [(s, 3, e, v) for s, e, v in other_tokens(text, base) if is_secret(v)] if formats and ordinary else []
                kinds = Counter(k for _, k, _, _ in base)
                out.append({"doc_id": key, "base": [f"{KINDS[k]}:{s}:{e}" for s, k, e, _ in base],
                            "spans": [f"{KINDS[k]}:{s}:{e}" for s, k, e, _ in sorted(base + more)],
                            "n_assign": kinds[0], "n_access": kinds[1], "n_hex": kinds[2]})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("doc_id", pa.int64()), ("base", pa.list_(pa.string())), ("spans", pa.list_(pa.string())),
                ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64())]))

    return docs.select("doc_id", "text").mapInArrow(scan, SPANS_SCHEMA)


def documents_secrets(spark, root: str) -> DataFrame:
    """Secret spans of every document, with counts per kind and a digest of the base spans."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(F.concat_ws(",", "base"), 256).alias("base_sha256"),
                        F.concat_ws(",", "spans").alias("spans"))
