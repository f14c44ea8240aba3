"""Leaving out the rows of a large table that a join can't match, before the join moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGES = 2048  # bitmaps of 32,768 bits: 8 MB at most


def likely_matches(large: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """`large` without most of the rows that have no partner in `wanted` by `key`, moving none of them.

    Bitmaps of hashed keys tell them. The join that follows decides, so a corpus that fills the
    bitmaps only has more rows moved.
    """
    at = F.pmod(F.xxhash64(key), F.lit(PAGES << 15))
    page, bit = F.shiftright(at, 15), at.bitwiseAND(F.lit((1 << 15) - 1))
    pages = wanted.select(page.alias("page"), bit.alias("bit")).groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0
    return large.join(F.broadcast(pages), (page == F.col("page")) & known, "left_semi")
