"""Daily statistics: minimum, maximum, mean and exact median per sensor and day.

Values order ascending with NaN above every number, which is Spark's own
ordering, so min is NaN only when all values are, max is NaN as soon as one
is, and the mean is NaN when a NaN or both infinities occur.

The exact median never gathers a group's raw rows in one place.  Readings are
first counted per (group, value): that shuffle is keyed by the value as well,
so a hot sensor-day spreads over many tasks and repeated values collapse
map-side.  The distinct values are then summed per order-preserving bucket
(a hundredth of a decade of magnitude each), a running count over a group's
buckets finds the buckets holding the middle positions, and only those are
ranked value by value.  No task holds more than one group's bucket list or
one bucket's distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import utc_date
from sensorlake.functions.values import stats_narrow
from sensorlake.schemas import SERIES, STAT_VALUES

COUNT = "_n_value"


def value_counts(readings: DataFrame, keys: list[str], value: str = "sensor_value",
                 distinct_by: str | None = None) -> DataFrame:
    """Rows per (keys, value); with ``distinct_by`` each distinct id counts once.

    Copies are dropped first by a shuffle on the id, which spreads evenly
    whatever the sensor; the count then combines map-side, so even a hot
    sensor-day with a single repeated value shrinks before it is shuffled.
    """
    rows = readings.select(*keys, value, *([distinct_by] if distinct_by else []))
    if distinct_by is not None:
        rows = rows.dropDuplicates([distinct_by])
    return rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(COUNT))


def _middle_mean(lo, hi):
    """Mean of the two middle values without overflow for huge equal values."""
    plain = (lo + hi) / 2
    return (
        F.when(lo == hi, lo)
        .when(F.abs(plain) == F.lit(float("inf")), lo / 2 + hi / 2)
        .otherwise(plain)
    )


# Buckets per decade of magnitude in the order-preserving value buckets.
_PER_DECADE = 100
_POSITIVE = 1_000_000
_TOP = 3_000_000


def order_bucket(v):
    """A bigint that never decreases as ``v`` rises in Spark's order (NaN last).

    Finite non-zero values fall into buckets of one hundredth of a decade of
    magnitude (about 2.3% wide), so a group has at most a few hundred
    buckets per decade its values span; zero, the infinities and NaN have
    buckets of their own.
    """
    mag = F.floor(F.log10(F.abs(v)) * _PER_DECADE)
    return (
        F.when(F.isnan(v), F.lit(_TOP))
        .when(v == F.lit(float("inf")), F.lit(_TOP - 1))
        .when(v == F.lit(float("-inf")), F.lit(-_TOP))
        .when(v == 0, F.lit(0))
        .when(v > 0, F.lit(_POSITIVE) + mag)
        .otherwise(-(F.lit(_POSITIVE) + mag))
        .cast("long")
    )


def statistics_from_counts(counts: DataFrame, keys: list[str], value: str = "sensor_value",
                           columns=tuple(STAT_VALUES)) -> DataFrame:
    """min/max/mean/median (doubles) per ``keys`` from a value-count table.

    Two levels of ranking.  Value counts are summed per order-preserving
    bucket (``order_bucket``); a running count over each group's buckets,
    whose number is bounded by the value range and not by the data size,
    locates the bucket of each middle position, and the group's minimum,
    maximum, sum and count ride along on the same window.  Only the one or
    two middle buckets are then ranked value by value, and at most two rows
    per group reach the final aggregation.
    """
    v = F.col(value)
    bucketed = counts.withColumn("_bucket", order_bucket(v))
    per_bucket = bucketed.groupBy(*keys, "_bucket").agg(
        F.sum(COUNT).alias("_rows"), F.min(v).alias("_min"), F.max(v).alias("_max"),
        F.sum(v * F.col(COUNT)).alias("_sum"))
    by_group = Window.partitionBy(*keys)
    upto = F.sum("_rows").over(by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
    ranked = (per_bucket.withColumn("_upto", upto)
              .withColumn("_n", F.sum("_rows").over(by_group))
              .withColumn("_gmin", F.min("_min").over(by_group))
              .withColumn("_gmax", F.max("_max").over(by_group))
              .withColumn("_gsum", F.sum("_sum").over(by_group))
              .withColumn("_before", F.col("_upto") - F.col("_rows")))
    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.floor(F.col("_n") / 2) + 1

    def holds(position):
        return (F.col("_before") < position) & (position <= F.col("_upto"))

    # One row per group and middle bucket, with the middle positions inside it.
    targets = ranked.where(holds(lower) | holds(upper)).select(
        *keys, "_bucket", "_n", "_gmin", "_gmax", "_gsum",
        F.when(holds(lower), lower - F.col("_before")).alias("_lo_at"),
        F.when(holds(upper), upper - F.col("_before")).alias("_hi_at"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    at_lo = (F.col("_vbefore") < F.col("_lo_at")) & (F.col("_lo_at") <= F.col("_vupto"))
    at_hi = (F.col("_vbefore") < F.col("_hi_at")) & (F.col("_hi_at") <= F.col("_vupto"))
    middle = (
        _same_keys_join(bucketed, targets, [*keys, "_bucket"])
        .withColumn("_vupto", F.sum(COUNT).over(inside))
        .withColumn("_vbefore", F.col("_vupto") - F.col(COUNT))
        .where(at_lo | at_hi)
        .groupBy(*keys).agg(
            F.max(F.when(at_lo, v)).alias("_lo"), F.max(F.when(at_hi, v)).alias("_hi"),
            F.max("_gmin").alias("min_value"), F.max("_gmax").alias("max_value"),
            (F.max("_gsum") / F.max("_n")).alias("mean_value"), F.max("_n").alias("readings"))
    )
    out = middle.withColumn("median_value", _middle_mean(F.col("_lo"), F.col("_hi")))
    return out.select(*keys, *columns)


def _same_keys_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join on null-safe key equality, keeping the left side's key columns.

    Null-safe equality adds no inferred not-null filters to either side, so
    the branches that start from the same value counts stay identical and
    Spark computes their shuffle once and reuses it.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                     *[c for c in right.columns if c not in on])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in on]
    return left.join(r, cond).drop(*[f"_r_{c}" for c in on])


def daily_statistics(readings: DataFrame, time_col: str = "timestamp", keys=tuple(SERIES),
                     extra_keys=(), distinct_by: str | None = None,
                     as_float: bool = True) -> DataFrame:
    """The four statistics per sensor and UTC day of ``time_col``.

    ``extra_keys`` adds grouping columns (the processing day, for instance);
    ``distinct_by`` counts each id once (message seq).  Output is float, as
    the statistics table stores it, unless ``as_float`` is false.
    """
    group = [*keys, "date", *extra_keys]
    dated = readings.withColumn("date", utc_date(F.col(time_col)))
    stats = statistics_from_counts(value_counts(dated, group, distinct_by=distinct_by), group)
    if as_float:
        stats = stats.select(*group, *[stats_narrow(F.col(c)).alias(c) for c in STAT_VALUES])
    return stats


def daily_simple(readings: DataFrame, column: str, time_col: str = "timestamp",
                 keys=tuple(SERIES)) -> DataFrame:
    """One of min/max/mean per sensor and day as a plain partial aggregation."""
    fn = {"min_value": F.min, "max_value": F.max, "mean_value": F.avg}[column]
    return (
        readings.withColumn("date", utc_date(F.col(time_col)))
        .groupBy(*keys, "date").agg(fn("sensor_value").alias(column))
    )


def daily_median(readings: DataFrame, time_col: str = "timestamp", keys=tuple(SERIES)) -> DataFrame:
    """Exact median per sensor and day, in double."""
    group = [*keys, "date"]
    dated = readings.withColumn("date", utc_date(F.col(time_col)))
    return statistics_from_counts(value_counts(dated, group), group, columns=("median_value",))
