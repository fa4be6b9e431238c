"""Monitoring reports over ingest, the log and the stored tables.

Each report is an aggregation that reduces map-side before its one shuffle;
none orders a whole sensor's history inside one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import MICROS_PER_SECOND, epoch_seconds, utc_date
from sensorlake.schemas import SERIES
from sensorlake.settings import CURRENT_VALUE_THRESHOLD, DEFAULT_RANGE

_HOUR_MICROS = 3600 * MICROS_PER_SECOND


def series_inventory(readings: DataFrame) -> DataFrame:
    """Per sensor: first and last stored reading, row count and NaN rows."""
    return readings.groupBy(*SERIES).agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.isnan("sensor_value")).alias("nan_readings"),
    )


def stale_series(readings: DataFrame, as_of: dt.datetime,
                 silence: dt.timedelta = DEFAULT_RANGE) -> DataFrame:
    """Sensors with a reading at or before ``as_of`` but none in (as_of - silence, as_of]."""
    cutoff = F.lit(as_of).cast("timestamp")
    quiet_from = F.lit(as_of - silence).cast("timestamp")
    last = (
        readings.where((F.col("timestamp") <= cutoff) & (F.col("date") <= utc_date(cutoff)))
        .groupBy(*SERIES).agg(F.max("timestamp").alias("last_time"))
    )
    return (
        last.where(F.col("last_time") <= quiet_from)
        .withColumn("silent_seconds", epoch_seconds(cutoff) - epoch_seconds(F.col("last_time")))
    )


def red_episodes(readings: DataFrame, threshold: float = CURRENT_VALUE_THRESHOLD) -> DataFrame:
    """Maximal runs of consecutive readings at or above ``threshold`` per sensor.

    NaN rows are dropped first.  Runs are found inside each sensor-day
    (gaps and islands), then runs that reach a day's edge are stitched to the
    run at the adjacent edge of the sensor's previous non-empty day, using a
    per-sensor table with at most two pieces per day.
    """
    rows = (
        readings.where(~F.isnan("sensor_value"))
        .select(*SERIES, "timestamp", "sensor_value", utc_date(F.col("timestamp")).alias("_day"))
        .withColumn("_red", F.col("sensor_value") >= F.lit(threshold))
    )
    block = [*SERIES, "_day"]
    in_block = Window.partitionBy(*block).orderBy("timestamp")
    in_colour = Window.partitionBy(*block, "_red").orderBy("timestamp")
    marked = (
        rows.withColumn("_i", F.row_number().over(in_block))
        .withColumn("_island", F.col("_i") - F.row_number().over(in_colour))
    )
    block_size = marked.groupBy(*block).agg(F.max("_i").alias("_rows"))
    islands = (
        marked.where("_red").groupBy(*block, "_island").agg(
            F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
            F.count(F.lit(1)).alias("readings"), F.max("sensor_value").alias("peak"),
            F.min("_i").alias("_first_i"), F.max("_i").alias("_last_i"))
        .join(block_size, block)
        .withColumn("_at_start", F.col("_first_i") == 1)
        .withColumn("_at_end", F.col("_last_i") == F.col("_rows"))
    )
    out_cols = [*SERIES, "started_at", "ended_at", "readings", "peak"]
    inner = islands.where(~F.col("_at_start") & ~F.col("_at_end")).select(*out_cols)

    prev_day = block_size.withColumn(
        "_prev_day", F.lag("_day").over(Window.partitionBy(*SERIES).orderBy("_day"))
    ).select(*block, "_prev_day")
    pieces = islands.where(F.col("_at_start") | F.col("_at_end")).join(prev_day, block)
    order = Window.partitionBy(*SERIES).orderBy("started_at")
    joins_previous = (
        F.col("_at_start")
        & F.coalesce(F.lag("_at_end").over(order), F.lit(False))
        & (F.lag("_day").over(order) == F.col("_prev_day"))
    )
    stitched = (
        pieces.withColumn("_new", F.when(F.coalesce(joins_previous, F.lit(False)), 0).otherwise(1))
        .withColumn("_episode", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*SERIES, "_episode").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"), F.max("peak").alias("peak"))
        .select(*out_cols)
    )
    return inner.unionByName(stitched)


def panel_load_counts(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Loads per chosen sensor and UTC day, and loads that found no history."""
    loads = requests.groupBy(*SERIES, utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("loads"))
    known = readings.select(*SERIES).distinct().withColumn("_known", F.lit(True))
    return (
        loads.join(known, SERIES, "left")
        .select(*SERIES, "day", "loads",
                F.when(F.col("_known"), F.lit(0)).otherwise(F.col("loads")).cast("long").alias("empty_loads"))
    )


def top_series(readings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sensors with most readings, with their share of all readings."""
    counts = readings.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("readings"))
    total = readings.agg(F.count(F.lit(1))).scalar()
    order = [F.desc("readings"), *[F.asc(c) for c in SERIES]]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *SERIES, "readings", (F.col("readings") / total).cast("double").alias("share"))


def statistics_coverage(readings: DataFrame, stats: DataFrame) -> DataFrame:
    """Sensor-days present in only one of history and statistics."""
    key = [*SERIES, "date"]
    h = readings.select(*key).distinct().withColumn("_h", F.lit(True))
    s = stats.select(*key).distinct().withColumn("_s", F.lit(True))
    return (
        h.join(s, key, "full_outer")
        .where(F.col("_h").isNull() | F.col("_s").isNull())
        .select(*key, F.when(F.col("_s").isNull(), F.lit("statistics")).otherwise(F.lit("history")).alias("missing"))
    )


def ingest_reconciliation(classified: DataFrame) -> DataFrame:
    """Per UTC receipt day and outcome: distinct messages and extra copy rows."""
    per_message = classified.groupBy("seq").agg(
        F.first(utc_date(F.col("received_at"))).alias("day"),
        F.first("outcome").alias("outcome"),
        F.count(F.lit(1)).alias("_rows"))
    return per_message.groupBy("day", "outcome").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("_rows") - 1).cast("long").alias("copy_rows"))


def message_redeliveries(messages: DataFrame) -> DataFrame:
    """Seqs landed more than once, with their copy count."""
    return (
        messages.groupBy("seq").agg(
            F.count(F.lit(1)).alias("copies"), F.first("topic").alias("topic"),
            F.first("received_at").alias("received_at"))
        .where(F.col("copies") >= 2)
    )


def envelope_retries(records: DataFrame) -> DataFrame:
    """Groups of log records with byte-equal values (producer retries)."""
    first = F.min(F.struct(F.col("timestamp"), F.col("partition"), F.col("offset")))
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"),
                              F.max("timestamp").alias("last_record_ts"))
        .where(F.col("copies") >= 2)
        .select(F.col("_first.partition").alias("first_partition"),
                F.col("_first.offset").alias("first_offset"), "copies", "last_record_ts")
    )


def envelope_rejects_by_day(decoded: DataFrame) -> DataFrame:
    """Rejected records per UTC record day and reason, with the day's share."""
    per_day = decoded.groupBy(utc_date(F.col("record_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason") == "bad_json").alias("bad_json"),
        F.count_if(F.col("reason") == "missing_field").alias("missing_field"))
    return (
        per_day.unpivot(["day", "records"], ["bad_json", "missing_field"], "reason", "rejected")
        .where(F.col("rejected") > 0)
        .select("day", "reason", "rejected", "records",
                (F.col("rejected") / F.col("records")).cast("double").alias("share"))
    )


def envelope_backlog_lag(readings: DataFrame, threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per sensor and envelope day: readings that entered the log over an hour late."""
    lag = F.unix_micros("record_ts") - F.unix_micros("timestamp")
    limit = int(threshold.total_seconds() * MICROS_PER_SECOND)
    return (
        readings.withColumn("_lag", lag)
        .groupBy(*SERIES, utc_date(F.col("timestamp")).alias("date")).agg(
            F.count_if(F.col("_lag") > limit).alias("delayed"),
            F.count(F.lit(1)).alias("readings"),
            F.max("_lag").alias("_max_lag"))
        .where(F.col("delayed") > 0)
        .select(*SERIES, "date", "delayed", "readings",
                F.floor(F.col("_max_lag") / F.lit(MICROS_PER_SECOND)).cast("long").alias("max_lag_seconds"))
    )


def history_overwrites(readings: DataFrame) -> DataFrame:
    """History keys written by two or more readings, and which one survived."""
    return (
        readings.groupBy(*SERIES, "timestamp").agg(
            F.count(F.lit(1)).alias("writes"),
            F.max("seq").alias("winning_seq"),
            F.max_by("sensor_value", "seq").alias("winning_value"),
            F.count_distinct("sensor_value").alias("distinct_values"))
        .where(F.col("writes") >= 2)
    )


def board_blind_history(readings: DataFrame) -> DataFrame:
    """History under a key without the board: the greatest seq wins, writes counted."""
    winner = F.max_by(F.struct("board_uuid", "sensor_value", "seq"), F.col("seq"))
    return (
        readings.groupBy("sensor_type", "sensor_number", "timestamp")
        .agg(winner.alias("_w"), F.count(F.lit(1)).alias("writes"))
        .select("sensor_type", "sensor_number", "timestamp",
                F.col("_w.board_uuid").alias("board_uuid"), F.col("_w.sensor_value").alias("sensor_value"),
                F.col("_w.seq").alias("seq"), "writes")
    )


def series_counts(readings: DataFrame) -> DataFrame:
    """Readings per sensor, keyed by typed columns (boards with '_' stay whole)."""
    return readings.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("readings"))


def nan_reading_share(readings: DataFrame) -> DataFrame:
    """Per sensor and day: readings, NaN readings, infinite readings, NaN share."""
    is_inf = F.abs(F.col("sensor_value")) == F.lit(float("inf"))
    return (
        readings.groupBy(*SERIES, utc_date(F.col("timestamp")).alias("date")).agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.isnan("sensor_value")).alias("nan_readings"),
            F.count_if(is_inf).alias("infinite_readings"))
        .withColumn("nan_share", (F.col("nan_readings") / F.col("readings")).cast("double"))
    )
