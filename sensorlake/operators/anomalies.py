"""What departs from the usual: failing probes, silent boards, and what switching changes.

What is usual is always an exact median, taken from counts of equal values, so that no
task holds all readings of one sensor or board.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import epoch_seconds, utc_date
from sensorlake.operators.statistics import COUNT, statistics_from_counts, value_counts
from sensorlake.schemas import SERIES

#: Parts into which the rows of one busy sensor or board are dealt before a join.
PARTS = 16


def _with_usual(rows: DataFrame, usual: DataFrame, keys: list[str], dealt_by: Column) -> DataFrame:
    """Join many rows with the one row of each key, a busy key's rows dealt over PARTS tasks."""
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(dealt_by), F.lit(PARTS)).cast("int"))
    copies = usual.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(copies, [*keys, "_part"]).drop("_part")


def usual_values(history: DataFrame) -> DataFrame:
    """Each sensor's median (`usual_value`), median distance from it (`spread`) and number of
    finite readings (`stored_readings`)."""
    counts = value_counts(history.where(F.abs("sensor_value") < float("inf")), SERIES)
    usual = statistics_from_counts(counts, SERIES, columns=("median_value", "readings")).select(
        *SERIES, F.col("median_value").alias("usual_value"), F.col("readings").alias("stored_readings"))
    apart = (_with_usual(counts, usual, SERIES, F.col("sensor_value"))
             .groupBy(*SERIES, F.abs(F.col("sensor_value") - F.col("usual_value")).alias("apart"))
             .agg(F.sum(COUNT).alias(COUNT)))
    spread = statistics_from_counts(apart, SERIES, "apart", ("median_value",)).withColumnRenamed("median_value", "spread")
    return usual.join(spread, SERIES)


def outliers(readings: DataFrame, history: DataFrame, factor: float = 5.0) -> DataFrame:
    """Readings further than `factor` spreads from what is usual for their sensor in `history`.

    Sensors without spread, such as switches, and NaN readings are not judged; infinite
    readings always count.  `readings` may hold copies of a message; each is judged once.
    """
    usual = usual_values(history).where("spread > 0")
    value = F.col("sensor_value")
    far = (F.abs(value - F.col("usual_value")) > F.col("spread") * F.lit(float(factor))) | (F.abs(value) == float("inf"))
    return (_with_usual(readings.where(~F.isnan(value)), usual, SERIES, F.col("seq")).where(far).dropDuplicates(["seq"])
            .select("seq", *SERIES, "timestamp", "sensor_value", "usual_value", "spread", "stored_readings"))


def silent_spans(readings: DataFrame, factor: float = 10.0) -> DataFrame:
    """Spans in which a whole board sent nothing for over `factor` times its usual pause.

    The usual pause is the median time between the board's neighbouring timestamps.  A
    board that is silent up to the latest reading of all boards has a span without an end.
    Pauses inside a day are measured day by day and those over midnight from one row per
    day, so no task holds a board's whole history.
    """
    daily = ["board_uuid", "date"]
    times = readings.select("board_uuid", utc_date(F.col("timestamp")).alias("date"),
                            epoch_seconds(F.col("timestamp")).alias("since")).distinct()
    # Written once, as the pauses are both what is usual and what is judged.
    times = times.withColumn("until", F.lead("since").over(Window.partitionBy(*daily).orderBy("since"))).checkpoint()
    days = times.groupBy(*daily).agg(F.min("since").alias("first"), F.max("since").alias("since"))
    over_midnight = days.withColumn("until", F.lead("first").over(Window.partitionBy("board_uuid").orderBy("date")))
    columns = ["board_uuid", "since", "until"]
    pauses = (times.select(columns).unionByName(over_midnight.select(columns)).where("until is not null")
              .withColumn("seconds", F.col("until") - F.col("since")))
    usual = statistics_from_counts(
        value_counts(pauses.withColumn("pause", F.col("seconds").cast("double")), ["board_uuid"], "pause"),
        ["board_uuid"], "pause", ("median_value",)).withColumnRenamed("median_value", "usual_seconds")
    latest = times.agg(F.max("since")).scalar()
    ends = days.groupBy("board_uuid").agg(F.max("since").alias("since")).select(
        "board_uuid", "since", F.lit(None).cast("long").alias("until"), (latest - F.col("since")).alias("seconds"))
    return (_with_usual(pauses.unionByName(ends), usual, ["board_uuid"], F.col("since"))
            .where(F.col("seconds") > F.col("usual_seconds") * F.lit(float(factor)))
            .select("board_uuid", F.timestamp_seconds("since").alias("silent_from"),
                    F.timestamp_seconds("until").alias("silent_until"), F.col("seconds").alias("silent_seconds"), "usual_seconds"))


def switch_ons(states: DataFrame) -> DataFrame:
    """When each device went from off to on: `board_uuid, device_type, device_number, switched_at`.

    `states` has one row per device and second, `sensor_value` 1 (on) or 0 (off).
    """
    daily = [*SERIES, "date"]
    rows = states.select(*SERIES, utc_date(F.col("timestamp")).alias("date"), "timestamp", (F.col("sensor_value") == 1).alias("on"))
    inside = rows.withColumn("before", F.lag("on").over(Window.partitionBy(*daily).orderBy("timestamp")))
    days = rows.groupBy(*daily).agg(F.min("timestamp").alias("timestamp"), F.min_by("on", "timestamp").alias("on"),
                                    F.max_by("on", "timestamp").alias("last"))
    first_of_day = days.withColumn("before", F.lag("last").over(Window.partitionBy(*SERIES).orderBy("date")))
    columns = [*SERIES, "timestamp", "on", "before"]
    return inside.select(columns).unionByName(first_of_day.select(columns)).where("on and not before").select(
        "board_uuid", F.col("sensor_type").alias("device_type"), F.col("sensor_number").alias("device_number"),
        F.col("timestamp").alias("switched_at"))


def responses(switched: DataFrame, readings: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Medians of every sensor of a board in the span before and after each switch-on.

    A switch-on meets only readings of its own board from the stretches of time that
    its two spans touch.  Sensors without finite readings on both sides give no row.
    """
    at, stretch = epoch_seconds(F.col("switched_at")), lambda seconds: F.floor(seconds / F.lit(span_seconds))
    wanted = switched.withColumn("_at", at).withColumn(
        "_stretch", F.explode(F.sequence(stretch(F.col("_at") - span_seconds), stretch(F.col("_at") + span_seconds))))
    values = (readings.where(F.abs("sensor_value") < float("inf"))
              .select("board_uuid", "sensor_type", "sensor_number", "sensor_value", epoch_seconds(F.col("timestamp")).alias("_read"))
              .withColumn("_stretch", stretch(F.col("_read"))))
    near = wanted.join(values, ["board_uuid", "_stretch"]).where(
        (F.col("_read") > F.col("_at") - span_seconds) & (F.col("_read") <= F.col("_at") + span_seconds))
    pair = ["board_uuid", "device_type", "device_number", "switched_at", "sensor_type", "sensor_number"]
    sides = [*pair, "after"]
    # Written once, as the medians read the counts twice and would join twice.
    counts = value_counts(near.withColumn("after", F.col("_read") > F.col("_at")), sides).checkpoint()
    medians = statistics_from_counts(counts, sides, columns=("median_value", "readings"))
    side = lambda column, after: F.max(F.when(F.col("after") == after, F.col(column)))
    return medians.groupBy(*pair).agg(
        side("readings", False).alias("readings_before"), side("readings", True).alias("readings_after"),
        side("median_value", False).alias("median_before"), side("median_value", True).alias("median_after")).where(
        "readings_before > 0 and readings_after > 0")
