"""Value rules: payload bytes to text, text to a number, and float storage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.settings import CURRENT_VALUE_THRESHOLD



def payload_text(payload: Column) -> Column:
    """Decode bytes as UTF-8; each maximal invalid subsequence becomes U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def value_normalize(text: Column) -> Column:
    """Turn reading text into a double.

    Lower-cased text containing 'on' gives 1.0, else containing 'off' gives
    0.0 (so 'none' and 'connection lost' are 1).  Otherwise the text is read
    as a Java floating literal after stripping characters at or below U+0020:
    decimal or hexadecimal with a 'p' exponent, optional 'f'/'d' suffix, and
    overflow to a signed infinity.  Anything else is NaN, including the words
    'nan', 'inf' and 'infinity', which Spark's cast would otherwise accept.
    """
    lowered = F.lower(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(lowered.contains("on"), F.lit(1.0))
        .when(lowered.contains("off"), F.lit(0.0))
        .when(lowered.contains("inf") | lowered.contains("nan"), F.lit(float("nan")))
        .otherwise(F.coalesce(lowered.try_cast("double"), F.lit(float("nan"))))
    )


def stats_narrow(value: Column) -> Column:
    """Nearest float, ties to even; overflow gives a signed infinity."""
    return value.cast("float")


def stats_widen(value: Column) -> Column:
    """Exact float to double widening (21.1f reads 21.100000381469727)."""
    return value.cast("double")


def threshold_status(value: Column, threshold: float = CURRENT_VALUE_THRESHOLD) -> Column:
    """'red' at or above the threshold, 'green' below, null for null or NaN.

    NaN must not reach the comparison: Spark orders NaN above every number,
    so ``NaN >= 90`` would be true.
    """
    valid = value.isNotNull() & ~F.isnan(value)
    return (
        F.when(~valid, F.lit(None).cast("string"))
        .when(value >= F.lit(threshold), F.lit("red"))
        .otherwise(F.lit("green"))
    )
