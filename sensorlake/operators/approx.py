"""Approximate aggregates with bounded memory per group.

These mergeable sketches keep a fixed-size buffer per group however hot the
group is, trading an exact answer for a bounded rank or relative error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import utc_date
from sensorlake.schemas import SERIES

# Rank error of percentile_approx is at most 1/ACCURACY of the group size.
ACCURACY = 10_000
# HLL sketch size: 2^14 buckets, about 0.8% standard error (a 5% bound is
# six standard errors); small sets are kept as exact coupon lists.
HLL_LG_K = 14


def approx_daily_median(readings: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Approximate median per sensor and day; NaN ranks above every number.

    The summary sees NaN as +Infinity (both sort last); exact counts of NaN
    and +Infinity then decide whether the middle rank falls on a NaN.
    """
    v = F.col("sensor_value")
    nan, inf = F.isnan(v), v == F.lit(float("inf"))
    stats = readings.groupBy(*SERIES, utc_date(F.col(time_col)).alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(nan).alias("_nan"),
        F.count_if(inf).alias("_inf"),
        F.percentile_approx(F.when(nan, F.lit(float("inf"))).otherwise(v), 0.5, ACCURACY).alias("_q"))
    middle = F.ceil(F.col("readings") / 2)
    numbers = F.col("readings") - F.col("_nan")
    answer = (
        F.when(middle > numbers, F.lit(float("nan")))
        .when((F.col("_q") == F.lit(float("inf"))) & (F.col("_inf") == 0), F.lit(float("nan")))
        .otherwise(F.col("_q"))
    )
    return stats.select(*SERIES, "date", "readings", answer.alias("approx_median"))


def approx_daily_quantiles(readings: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Approximate 5th and 95th percentiles per sensor and day, NaN dropped."""
    q = F.percentile_approx("sensor_value", [0.05, 0.95], ACCURACY)
    return (
        readings.where(~F.isnan("sensor_value"))
        .groupBy(*SERIES, utc_date(F.col(time_col)).alias("date"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(*SERIES, "date", "readings", F.get("_q", 0).alias("p05"), F.get("_q", 1).alias("p95"))
    )


def approx_active_sensors(readings: DataFrame) -> DataFrame:
    """Approximate distinct (number, board) per UTC day and sensor type (HLL sketch)."""
    sensor = F.concat_ws("\u0001", F.col("sensor_number").cast("string"), F.col("board_uuid"))
    return (
        readings.groupBy(utc_date(F.col("timestamp")).alias("day"), "sensor_type")
        .agg(F.hll_sketch_agg(sensor, HLL_LG_K).alias("_sketch"))
        .select("day", "sensor_type", F.hll_sketch_estimate("_sketch").cast("long").alias("active_sensors"))
    )
