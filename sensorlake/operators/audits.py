"""Audits: what the bridge lost, which stored days are wrong, which boards fail.

Every audit reduces map-side to rows per sensor and day before it compares anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import day_end, date_to_time, epoch_seconds, utc_date
from sensorlake.schemas import SERIES, STAT_VALUES

#: Stored statistics agree with computed ones within this share of the larger value.
TOLERANCE = 0.00001


def delivery_differences(messages: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per sensor and day: readings that one source has more often than the other.

    A bag difference: readings of equal sensor, time and value are counted in each source
    and the counts compared, so a value sent five times and logged four times is missing
    once.  Grouping treats NaN as equal to NaN and 0.0 as equal to -0.0.
    """
    key = [*SERIES, "timestamp", "sensor_value"]
    both = (messages.select(*key, F.lit(1).alias("_m"), F.lit(0).alias("_e"))
            .unionByName(envelopes.select(*key, F.lit(0).alias("_m"), F.lit(1).alias("_e"))))
    alike = both.groupBy(*key).agg(F.sum("_m").alias("_m"), F.sum("_e").alias("_e"))
    return alike.groupBy(*SERIES, utc_date(F.col("timestamp")).alias("date")).agg(
        F.sum("_m").alias("messages"), F.sum("_e").alias("envelopes"),
        F.sum(F.greatest(F.col("_m") - F.col("_e"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("_e") - F.col("_m"), F.lit(0))).alias("surplus"))


def _agree(computed: Column, stored: Column, tolerance: float) -> Column:
    a, b = computed.cast("double"), stored.cast("double")
    finite = (F.abs(a) < float("inf")) & (F.abs(b) < float("inf"))
    return (a == b) | (finite & (F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))))


def statistics_differences(computed: DataFrame, stored: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Computed sensor-days whose stored row is missing or different, with both rows' values."""
    key = [*SERIES, "date"]
    names = {c: f"stored_{c.removesuffix('_value')}" for c in STAT_VALUES}
    kept = stored.select(*key, *[F.col(c).alias(names[c]) for c in STAT_VALUES], F.lit(True).alias("_stored"))
    agree = F.lit(True)
    for c in STAT_VALUES:
        agree = agree & _agree(F.col(c), F.col(names[c]), tolerance)
    return (computed.join(kept, key, "left")
            .withColumn("finding", F.when(F.col("_stored").isNull(), "missing").when(~agree, "different"))
            .where("finding is not null")
            .select(*key, "finding", *STAT_VALUES, *names.values()))


def board_health(readings: DataFrame) -> DataFrame:
    """Per board and day: how many of its sensors sent NaN, infinite or no readings.

    A sensor belongs to its board from its first reading on.  Every day from the board's
    first reading to the last reading of any board has a row, so silent days show.
    """
    sensor = ["board_uuid", "sensor_type", "sensor_number"]
    infinite = F.abs("sensor_value") == float("inf")
    # One row per sensor and day; written once, as three aggregates start from it.
    days = readings.groupBy(*sensor, utc_date(F.col("timestamp")).alias("date")).agg(
        F.max(F.isnan("sensor_value")).alias("nan"), F.max(infinite).alias("infinite")).checkpoint(eager=True)
    sent = days.groupBy("board_uuid", "date").agg(
        F.count_if("nan").alias("nan_sensors"), F.count_if("infinite").alias("infinite_sensors"),
        F.count_if(F.col("nan") | F.col("infinite")).alias("bad"), F.count(F.lit(1)).alias("sending"))
    joined = (days.groupBy(*sensor).agg(F.min("date").alias("date"))
              .groupBy("board_uuid", "date").agg(F.count(F.lit(1)).alias("new")))
    last = days.agg(F.max("date")).scalar()
    calendar = joined.groupBy("board_uuid").agg(F.min("date").alias("first")).select(
        "board_uuid", F.explode(F.sequence("first", last)).alias("date"))
    so_far = Window.partitionBy("board_uuid").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    counts = (calendar.join(sent, ["board_uuid", "date"], "left").join(joined, ["board_uuid", "date"], "left")
              .na.fill(0).withColumn("sensors", F.sum("new").over(so_far))
              .withColumn("silent_sensors", F.col("sensors") - F.col("sending"))
              .withColumn("failing_sensors", F.col("silent_sensors") + F.col("bad")))
    return counts.select("board_uuid", "date", "sensors", "nan_sensors", "infinite_sensors", "silent_sensors",
                         "failing_sensors", (F.col("failing_sensors") / F.col("sensors")).alias("failing_share"))


def on_time(states: DataFrame) -> DataFrame:
    """Seconds that each device was on and off per UTC day.

    ``states`` has one row per device and second, ``sensor_value`` 1 (on) or 0 (off); a
    state holds until the device's next one, over any number of midnights.  Spans inside
    a day are measured day by day; the state at a day's end is carried to the device's next
    day with a reading by a window over one row per day, so no task holds a device's
    whole history.
    """
    daily = [*SERIES, "date"]
    rows = states.select(*SERIES, utc_date(F.col("timestamp")).alias("date"),
                         epoch_seconds(F.col("timestamp")).alias("at"), (F.col("sensor_value") == 1).alias("on"))
    inside = (rows.withColumn("held", F.lead("at").over(Window.partitionBy(*daily).orderBy("at")) - F.col("at"))
              .groupBy(*daily).agg(
                  F.sum(F.when(F.col("on"), F.col("held"))).alias("on_seconds"),
                  F.sum(F.when(~F.col("on"), F.col("held"))).alias("off_seconds"),
                  F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("on", "at").alias("on")))
    carried = inside.withColumn("until", F.lead("first").over(Window.partitionBy(*SERIES).orderBy("date")))
    until = F.date_from_unix_date(F.floor(F.col("until") / 86400).cast("int"))
    start = F.greatest(F.col("last"), epoch_seconds(date_to_time(F.col("date"))))
    end = F.least(F.col("until"), epoch_seconds(day_end(F.col("date"))))
    over_midnight = (carried.where("until is not null")
                     .select(*SERIES, "last", "until", "on", F.explode(F.sequence("date", until)).alias("date"))
                     .select(*daily, F.when(F.col("on"), end - start).alias("on_seconds"),
                             F.when(~F.col("on"), end - start).alias("off_seconds")))
    return (inside.select(*daily, "on_seconds", "off_seconds").unionByName(over_midnight)
            .groupBy(*daily).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("on_seconds", "off_seconds")])
            .where("on_seconds + off_seconds > 0"))
