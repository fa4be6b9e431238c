"""Serving: what the dashboard shows for a chosen sensor.

Lookups are filters that reach the Parquet scan (the history is laid out by
sensor type and date, so a type or a time range prunes whole folders).
Per-request answers join requests to readings on the sensor key *and a time
bucket* (an hour for short ranges and as-of lookups, a day for long ranges),
so a sensor that everyone looks at is still spread over its hours; an hour
with very many requests is further split into salted parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import date_to_time, utc_date
from sensorlake.functions.values import stats_widen, threshold_status
from sensorlake.schemas import SERIES
from sensorlake.settings import CURRENT_VALUE_THRESHOLD, DEFAULT_RANGE, STAT_LABELS


def for_sensor(df: DataFrame, sensor_type: str, sensor_number: int, board_uuid: str) -> DataFrame:
    """Rows of one sensor, matched exactly (case-sensitive, no trimming)."""
    return df.where(
        (F.col("sensor_type") == F.lit(sensor_type))
        & (F.col("sensor_number") == F.lit(sensor_number))
        & (F.col("board_uuid") == F.lit(board_uuid)))


def in_time_range(df: DataFrame, start, end, ts_col: str = "timestamp",
                  date_col: str | None = "date") -> DataFrame:
    """Rows with ``start <= ts <= end``; the same bound on the date column
    lets the scan skip whole date folders."""
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    out = df.where(F.col(ts_col).between(s, e))
    if date_col:
        out = out.where(F.col(date_col).between(utc_date(s), utc_date(e)))
    return out


def current_values(readings: DataFrame, threshold: float | None = None) -> DataFrame:
    """Each sensor's newest reading that is not NaN, with its time.

    A partial aggregation per sensor: a sensor with a long history reduces
    map-side before anything is shuffled.
    """
    latest = F.max_by(F.struct("sensor_value", "timestamp"), F.col("timestamp"))
    out = (
        readings.where(~F.isnan("sensor_value"))
        .groupBy(*SERIES).agg(latest.alias("_c"))
        .select(*SERIES, F.col("_c.sensor_value").alias("sensor_value"),
                F.col("_c.timestamp").alias("value_time"))
    )
    if threshold is not None:
        out = out.withColumn("status", threshold_status(F.col("sensor_value"), threshold))
    return out


def positions_newest_first(rows: DataFrame, group: list[str], ts_col: str = "timestamp",
                           tiebreak: list[str] = ()) -> DataFrame:
    """Add ``position``: 1 for each group's newest row, rising toward older ones.

    Rows are blocked by UTC day: per-day row counts (one row per group and
    day) give each day its offset, and a window inside one group-day numbers
    the rows.  No task ever holds a whole group's history.
    """
    dated = rows.withColumn("_day", utc_date(F.col(ts_col)))
    counts = dated.groupBy(*group, "_day").agg(F.count(F.lit(1)).alias("_rows"))
    newer = Window.partitionBy(*group).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_day", F.coalesce(F.sum("_rows").over(newer), F.lit(0)).alias("_before"))
    order = [F.desc(ts_col), *[F.desc(c) for c in tiebreak]]
    inside = Window.partitionBy(*group, "_day").orderBy(*order)
    return (
        dated.join(offsets, [*group, "_day"])
        .withColumn("position", (F.col("_before") + F.row_number().over(inside)).cast("int"))
        .drop("_day", "_before")
    )


def request_ranges(requests: DataFrame, default_range: dt.timedelta = DEFAULT_RANGE) -> DataFrame:
    """Requests with their effective [range_lo, range_hi] (inclusive).

    Where the user chose no range, the default is the ``default_range``
    before the load; a single missing bound falls back to the same default.
    """
    back = F.make_dt_interval(secs=F.lit(default_range.total_seconds()))
    lo = F.coalesce(F.col("range_from"), F.col("requested_at") - back)
    hi = F.coalesce(F.col("range_to"), F.col("requested_at"))
    return requests.withColumn("range_lo", lo).withColumn("range_hi", hi)


def explode_days(requests: DataFrame, lo: str = "range_lo", hi: str = "range_hi",
                 name: str = "date") -> DataFrame:
    """One row per request and UTC day its range touches (none for an empty range)."""
    lo_d, hi_d = utc_date(F.col(lo)), utc_date(F.col(hi))
    days = F.when(F.col(lo) <= F.col(hi), F.sequence(lo_d, hi_d))
    return requests.withColumn(name, F.explode(days))


def _hour(ts):
    micros = F.unix_micros(ts)
    hour = 3_600_000_000
    return ((micros - F.pmod(micros, F.lit(hour))) / F.lit(hour)).cast("long")


def _salted_join(requests: DataFrame, rows: DataFrame, on: list[str], per_part: int) -> DataFrame:
    """Join requests to rows on ``on``, splitting a key with many requests.

    A key with more than ``per_part`` requests is split into salted parts,
    each with a share of the requests and a copy of the key's rows, so one
    task joins at most ``per_part`` requests with one bucket of rows.
    Rows of keys nobody asked about are dropped before the join.
    """
    load = requests.groupBy(*on).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(per_part)).cast("int").alias("_salts"))
    req = requests.join(load, on).withColumn(
        "_salt", F.pmod(F.xxhash64("request_id"), F.col("_salts")).cast("int")).drop("_salts")
    copies = rows.join(load, on).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
    return req.join(copies, [*on, "_salt"]).drop("_salt")


def history_panel(requests: DataFrame, readings: DataFrame,
                  short_range: dt.timedelta = dt.timedelta(hours=24),
                  requests_per_task: int = 50_000) -> DataFrame:
    """Each request's stored readings in its range, newest first, positioned.

    Requests are joined to readings on the sensor key and a time bucket the
    range covers: hours for ranges up to ``short_range`` (the default six
    hours touches at most seven), days for longer ones, so the candidate
    pairs stay close to the rows returned.  A bucket many loads ask for is
    split into salted parts (``_salted_join``).

    Readings are numbered once per sensor.  A range holds neighbouring numbers, so a
    reading's position follows from the least number in the range, and the rows of the
    answer, which may far outnumber the stored readings, are never shuffled or sorted.
    """
    ranged = request_ranges(requests).select("request_id", *SERIES, "range_lo", "range_hi")
    rows = positions_newest_first(readings.select(*SERIES, "date", "timestamp", "sensor_value"), SERIES).checkpoint()
    first = (_in_ranges(ranged, rows, short_range, requests_per_task)
             .groupBy("request_id").agg((F.min("position") - 1).alias("_newer")))
    return _in_ranges(ranged.join(first, "request_id"), rows, short_range, requests_per_task).select(
        "request_id", (F.col("position") - F.col("_newer")).alias("position"), "timestamp", "sensor_number", "sensor_value")


def _in_ranges(ranged: DataFrame, rows: DataFrame, short_range: dt.timedelta, requests_per_task: int) -> DataFrame:
    """Each request with every row of its sensor from ``range_lo`` to ``range_hi``."""
    is_short = (F.unix_micros("range_hi") - F.unix_micros("range_lo")) <= F.lit(
        int(short_range.total_seconds() * 1_000_000))
    by_hour = (ranged.where(is_short & (F.col("range_lo") <= F.col("range_hi")))
               .withColumn("_hour", F.explode(F.sequence(_hour(F.col("range_lo")), _hour(F.col("range_hi"))))))
    by_day = explode_days(ranged.where(~is_short))
    in_range = F.col("timestamp").between(F.col("range_lo"), F.col("range_hi"))
    short = (_salted_join(by_hour, rows.withColumn("_hour", _hour(F.col("timestamp"))).drop("date"),
                          [*SERIES, "_hour"], requests_per_task)
             .where(in_range).drop("_hour"))
    long = (_salted_join(by_day, rows, [*SERIES, "date"], requests_per_task)
            .where(in_range).drop("date"))
    return short.unionByName(long)


def long_series(stats: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Statistics rows as labelled (label, time, value) points, widened to double."""
    return stats.select(
        *keep,
        date_to_time(F.col("date")).alias("time"),
        *[stats_widen(F.col(c)).alias(lbl) for lbl, c in
          zip(STAT_LABELS, ["mean_value", "min_value", "max_value", "median_value"])],
    ).unpivot([*keep, "time"], list(STAT_LABELS), "label", "value").select(*keep, "label", "time", "value")


def statistics_panel(requests: DataFrame, stats: DataFrame, requests_per_task: int = 50_000) -> DataFrame:
    """Each request's stored daily statistics whose midnight lies in its range.

    A sensor-day that many loads ask for is split into salted parts."""
    req = explode_days(request_ranges(requests)).select("request_id", *SERIES, "date", "range_lo", "range_hi")
    matched = (
        _salted_join(req, stats, [*SERIES, "date"], requests_per_task)
        .where(date_to_time(F.col("date")).between(F.col("range_lo"), F.col("range_hi")))
    )
    return long_series(matched, ["request_id"])


def as_of_current_value(requests: DataFrame, readings: DataFrame,
                        threshold: float = CURRENT_VALUE_THRESHOLD,
                        bucket: dt.timedelta = dt.timedelta(hours=1),
                        requests_per_task: int = 50_000) -> DataFrame:
    """Per request, the chosen sensor's newest non-NaN reading at or before the load.

    Two levels, neither of which gathers a sensor's history or its requests
    in one task:

    * same bucket (an hour by default): readings and requests of one sensor
      and hour are merged in time order.  A bucket with many requests is
      split into ``ceil(requests / requests_per_task)`` salted parts, each
      holding a copy of that hour's readings (bounded by one hour of one
      sensor) and a share of its requests.  Readings of hours nobody asked
      about are dropped before the merge.
    * earlier buckets: each sensor-hour's newest valid reading (a partial
      aggregation) is merged with the distinct requested hours, one row per
      sensor and hour.
    """
    width = int(bucket.total_seconds() * 1_000_000)

    def bucket_of(ts):
        micros = F.unix_micros(ts)
        return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("long")

    candidate = F.struct(F.col("sensor_value").alias("value"), F.col("timestamp").alias("value_time"))
    valid = readings.where(~F.isnan("sensor_value")).select(
        *SERIES, bucket_of(F.col("timestamp")).alias("_b"), F.col("timestamp").alias("_t"),
        candidate.alias("_c"))
    c_type = valid.schema["_c"].dataType
    req = requests.select("request_id", *SERIES, bucket_of(F.col("requested_at")).alias("_b"),
                          F.col("requested_at").alias("_t"))
    load = req.groupBy(*SERIES, "_b").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(requests_per_task)).cast("int").alias("_salts"))

    req_parts = req.join(load, [*SERIES, "_b"]).select(
        *SERIES, "_b", F.pmod(F.xxhash64("request_id"), F.col("_salts")).cast("int").alias("_salt"),
        "_t", F.lit(1).alias("_kind"), F.lit(None).cast(c_type).alias("_c"), "request_id")
    reading_parts = valid.join(load, [*SERIES, "_b"]).select(
        *SERIES, "_b", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"),
        "_t", F.lit(0).alias("_kind"), "_c", F.lit(None).cast("long").alias("request_id"))
    upto = (Window.partitionBy(*SERIES, "_b", "_salt").orderBy("_t", "_kind")
            .rowsBetween(Window.unboundedPreceding, 0))
    same_bucket = (
        reading_parts.unionByName(req_parts)
        .withColumn("_same", F.last("_c", ignorenulls=True).over(upto))
        .where(F.col("_kind") == 1)
        .select("request_id", *SERIES, "_b", "_same")
    )

    bucket_last = (valid.groupBy(*SERIES, "_b").agg(F.max_by("_c", F.col("_t")).alias("_c"))
                   .withColumn("_kind", F.lit(1)))
    asked = (load.select(*SERIES, "_b").withColumn("_c", F.lit(None).cast(c_type))
             .withColumn("_kind", F.lit(0)))
    before = Window.partitionBy(*SERIES).orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    earlier = (
        asked.unionByName(bucket_last)
        .withColumn("_prev", F.last("_c", ignorenulls=True).over(before))
        .where(F.col("_kind") == 0)
        .select(*SERIES, "_b", "_prev")
    )
    best = F.coalesce(F.col("_same"), F.col("_prev"))
    return (
        same_bucket.join(earlier, [*SERIES, "_b"], "left")
        .select("request_id", best.getField("value").alias("value"),
                best.getField("value_time").alias("value_time"))
        .withColumn("status", threshold_status(F.col("value"), threshold))
    )
