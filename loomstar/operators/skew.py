"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a customer holding a third of all
orders would put a third of the fact through one task. `split_hot_join` salts the hot keys:
it finds the keys holding at least `fraction` of the big side's rows (about 1 / fraction of
them at most), gives each big-side row of such a key a salt in [0, salts) from a hash of chosen
columns, replicates only those keys' small-side rows once per salt, and joins on (key, salt).
Every big-side row meets exactly one replica, so the result equals the plain join (NULL keys
included), the big side is read once, and the replicated rows are bounded by
(1 / fraction) * salts * rows per key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_FRACTION = 0.001

# Hot keys per (plan, key, fraction). The list only decides how rows are routed, never which
# rows a join returns, so a list computed earlier for the same plan is always safe to reuse.
_HOT_CACHE: dict[tuple, list] = {}
_HOT_CACHE_SIZE = 64


def hot_keys(df: DataFrame, key: str | list[str], fraction: float = DEFAULT_HOT_FRACTION,
             among: Sequence[str | list[str]] = ()) -> list:
    """Values of `key` that hold at least `fraction` of the rows of `df`.

    A key of several columns is given by its 64-bit hash. One pass reads only the key columns, and
    each task sends a frequency sketch of fixed size instead of its distinct keys. A sketch counts
    too high by a fifth of `fraction` at most: it misses no hot key and may add one that is almost
    as frequent. The keys in `among` are counted in the same pass, for later calls.
    """
    columns = {str(k): F.col(k) if isinstance(k, str) else F.xxhash64(*k) for k in [key, *among]}
    tags = {name: (df.select(column.alias("_key")).semanticHash(), fraction) for name, column in columns.items()}
    if tags[str(key)] not in _HOT_CACHE:
        sketched = [F.call_function("approx_top_k", column, F.lit(math.ceil(2 / fraction)), F.lit(max(1000, math.ceil(10 / fraction))))
                    for column in columns.values()]
        rows, *found = df.agg(F.count(F.lit(1)), *sketched).first()
        least = max(2, math.ceil(fraction * rows))
        for tag, counts in zip(tags.values(), found):
            if len(_HOT_CACHE) >= _HOT_CACHE_SIZE:
                _HOT_CACHE.pop(next(iter(_HOT_CACHE)))
            _HOT_CACHE[tag] = sorted(c["item"] for c in counts or [] if c["item"] is not None and c["count"] >= least)
    return _HOT_CACHE[tags[str(key)]]


def split_hot_join(big: DataFrame, small: DataFrame, key: str | list[str], how: str = "inner",
                   hot: list | None = None, fraction: float = DEFAULT_HOT_FRACTION,
                   salts: int | None = None, salt_cols: list[str] | None = None) -> DataFrame:
    """`big.join(small, key, how)` with the hot keys of `big` spread over `salts` partitions.

    `hot` defaults to the hot keys counted on `big`; pass those of a table that `big` derives
    from to count once for several joins. A key of several columns is recognised by its hash (a
    collision only salts one more key). `small` must hold each key a bounded number of times (a
    dimension or a key set). `salt_cols` (default: all of `big`'s columns) feed the
    deterministic salt. Supports inner, left, left_semi and left_anti joins. The plan does not
    depend on the size of either side; Spark still broadcasts a small one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hot = hot_keys(big, key, fraction) if hot is None else hot
    if not hot:
        return big.join(small, keys, how)
    n = salts or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = (F.col(key) if isinstance(key, str) else F.xxhash64(*keys)).isin(hot)
    salt = F.when(is_hot, F.pmod(F.xxhash64(*(salt_cols or big.columns)), F.lit(n))).otherwise(F.lit(0))
    replicas = F.when(is_hot, F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))
    return big.withColumn("_salt", salt.cast("int")) \
        .join(small.withColumn("_salt", F.explode(replicas)), [*keys, "_salt"], how).drop("_salt")
