"""Helpers that the text operators share: word splitting on UTF-8 bytes and Arrow batches.

Splitting bytes instead of strings is exact here, because every separator is ASCII and every
byte of a longer character is above 0x7F.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_ALNUM = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in _LOWER)


def alnum_words(raw: bytes) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and all non-ASCII characters."""
    return raw.translate(_ALNUM).split()


def alnum_places(raw: bytes) -> list[tuple[int, int]]:
    """Where each of the `alnum_words` starts and ends."""
    return [word.span() for word in re.finditer(rb"[^ ]+", raw.translate(_ALNUM))]


def spaced_words(raw: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased."""
    return raw.translate(_LOWER).split()


def row_id(*content: str) -> Column:
    """doc_id, or a hash of the columns `content` for rows without one, so that joins find them."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(*content))


def unused_names(frame: DataFrame, *names: str) -> list[str]:
    """`names` with as many leading underscores as it takes to differ from the columns of `frame`."""
    taken = {column.lower() for column in frame.columns}
    mark = "_"
    while any(mark + name in taken for name in names):
        mark += "_"
    return [mark + name for name in names]


def ids_and_bytes(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
    """(first column, second column as UTF-8 bytes) of each row; a null text is empty."""
    texts = batch.column(1).cast(pa.binary())
    for key, raw in zip(batch.column(0).to_pylist(), texts):
        yield key, raw.as_py() or b""
