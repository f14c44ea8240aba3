"""Scalar column expressions. All of them stay inside the JVM except `fold_text`."""

from __future__ import annotations

import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql import types as T

# Share of the monthly spend the platform keeps.
PLATFORM_RATE = Decimal("0.1")


def completion_days(end: str = "order_completion_date", start: str = "order_created_date") -> Column:
    """Whole days from creation to completion; NULL without both dates, negatives kept."""
    return F.datediff(F.col(end), F.col(start))


def report_period(date_col: str = "order_created_date") -> Column:
    """Creation month as 'YYYY-MM' (upper-case MM: lower-case mm would mean minutes)."""
    return F.date_format(F.col(date_col), "yyyy-MM")


def round_half_away(col: Column, scale: int = 0) -> Column:
    """Round a decimal half away from zero (Spark's ROUND is HALF_UP on decimals)."""
    return F.round(col, scale)


def platform_fee(amount: Column) -> Column:
    """The platform's share of a monthly sum, rounded half away from zero to a whole number.

    The rate is an exact decimal literal so the product stays a decimal, and the rounding
    happens before the cast because a cast alone would truncate 2.5 to 2.
    """
    return F.round(amount * F.lit(PLATFORM_RATE), 0).cast("long")


def half_away_mean(total: str, n: str, scale: int = 2) -> Column:
    """Exact mean of `n` decimals summing to column `total`, rounded half away from zero.

    Spark's AVG and decimal division first round to six places, which can round twice
    (x.xx4999996 -> x.xx5 -> x.xx+1). Here the mean is computed on unscaled integers with
    integral division: round(u / n) = sign(u) * ((2|u| + n) div 2n). NULL when n is 0.
    """
    u = f"CAST({total} * {10**scale} AS DECIMAL(38,0))"
    q = F.expr(f"(abs({u}) * 2 + {n}) div ({n} * 2)") * F.expr(f"CAST(signum({u}) AS BIGINT)")
    return F.when(F.col(n) > 0, q.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal(38,{scale})")


def status_is(value: str, status: str = "order_status") -> Column:
    """1-or-0 flag for an exact status match (case and spaces matter)."""
    return F.col(status) == F.lit(value)


def latest_stamp(*cols: str) -> Column:
    """Greatest of several stamps; NULLs are skipped."""
    return F.greatest(*[F.col(c) for c in cols])


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


@pandas_udf(T.StringType())
def _nfc_lower_trim(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def fold_text(col: Column) -> Column:
    """Trim, NFC-normalise and lower-case a string; Spark has no Unicode normaliser, so this
    one step runs as an Arrow-batched pandas UDF."""
    return _nfc_lower_trim(col)
