"""Statistics jobs: daily min, max, mean and exact median, and their variants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import utc_date, window_end, window_start
from sensorlake.functions.values import stats_narrow as narrow
from sensorlake.functions.values import stats_widen as widen
from sensorlake.functions.times import date_to_time as midnight
from sensorlake.operators import approx, reports
from sensorlake.operators import ingest as ops
from sensorlake.operators import statistics as st
from sensorlake.operators.lateness import late_by_stream_time, mark_late, stream_times
from sensorlake.schemas import SERIES, STAT_VALUES
from sensorlake.settings import GRACE, shared_dir
from sensorlake.plans.ingest import ENVELOPE_INGEST_SQL, MESSAGE_INGEST_SQL, TOPIC_PARSE_SQL
from sensorlake.sources import (
    read_device_messages,
    read_envelope_records,
    read_sensor_readings,
    read_sensor_statistics,
)


def _message_readings(spark, tables_dir, distinct=True):
    return ops.message_readings(read_device_messages(spark, tables_dir), distinct=distinct)


def _envelope_readings(spark, tables_dir):
    return ops.envelope_readings(read_envelope_records(spark, tables_dir))


def message_daily_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC day of landed messages: min, max, mean, exact median.

    Copies of a message count once: they are dropped by a shuffle on seq,
    which spreads evenly, before values are counted with a map-side combine.
    """
    return st.daily_statistics(_message_readings(spark, tables_dir, distinct=False), distinct_by="seq")


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC day of the envelope log: the four statistics as float."""
    return st.daily_statistics(_envelope_readings(spark, tables_dir))


def daily_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest reading per sensor and day; NaN only when all are NaN."""
    return st.daily_simple(_envelope_readings(spark, tables_dir), "min_value")


def daily_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest reading per sensor and day; NaN when any is NaN."""
    return st.daily_simple(_envelope_readings(spark, tables_dir), "max_value")


def daily_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reading per sensor and day, in double."""
    return st.daily_simple(_envelope_readings(spark, tables_dir), "mean_value")


def daily_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median reading per sensor and day, in double."""
    return st.daily_median(_envelope_readings(spark, tables_dir))


def record_time_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics bucketed by the record's log time instead of the envelope time."""
    return st.daily_statistics(_envelope_readings(spark, tables_dir), time_col="record_ts")


def processing_date_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics split by processing day, the latest processing day's part winning.

    Reproduces the original behaviour in which readings processed after
    midnight start a new accumulator that overwrites the day's row.
    """
    r = _envelope_readings(spark, tables_dir).withColumn("processing_date", utc_date(F.col("record_ts")))
    parts = st.daily_statistics(r, extra_keys=("processing_date",))
    winner = F.max_by(F.struct(*STAT_VALUES, "processing_date"), F.col("processing_date"))
    return (parts.groupBy(*SERIES, "date").agg(winner.alias("_w"))
            .select(*SERIES, "date", *[F.col(f"_w.{c}").alias(c) for c in [*STAT_VALUES, "processing_date"]]))


def window_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each envelope reading's one-day window and its start date."""
    r = _envelope_readings(spark, tables_dir)
    return r.select("partition", "offset", window_start(F.col("timestamp")).alias("window_start"),
                    window_end(F.col("timestamp")).alias("window_end"),
                    utc_date(F.col("timestamp")).alias("date"))


def stats_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stored reading value with its nearest float."""
    return (read_sensor_readings(spark, tables_dir).select(F.col("sensor_value").alias("value")).distinct()
            .select("value", narrow(F.col("value")).alias("as_float")))


def stats_widen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored statistics served as doubles."""
    s = read_sensor_statistics(spark, tables_dir)
    return s.select(*SERIES, "date", *[widen(F.col(c)).alias(c) for c in STAT_VALUES])


def date_to_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each statistics date with the midnight instant its chart point is drawn at."""
    return (read_sensor_statistics(spark, tables_dir).select("date").distinct()
            .select("date", midnight(F.col("date")).alias("time")))


def late_readings_report(spark: SparkSession, tables_dir: str, grace: dt.timedelta = GRACE) -> DataFrame:
    """Message readings that reach the history but miss the statistics' grace."""
    shared_dir(spark)
    timed = stream_times(_message_readings(spark, tables_dir), ["seq"])
    return (timed.where(late_by_stream_time(F.col("timestamp"), F.col("stream_time"), grace))
            .select("seq", *SERIES, "timestamp", "stream_time"))


def late_message_statistics(spark: SparkSession, tables_dir: str, grace: dt.timedelta = GRACE) -> DataFrame:
    """Daily statistics of landed messages with the grace rule, decided in batch."""
    marked = mark_late(_message_readings(spark, tables_dir), ["seq"], grace=grace)
    return st.daily_statistics(marked.where(~F.col("late")))


def approx_daily_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median per sensor with bounded rank error."""
    return approx.approx_daily_median(_envelope_readings(spark, tables_dir))


def approx_daily_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th and 95th percentile per sensor and day."""
    return approx.approx_daily_quantiles(_envelope_readings(spark, tables_dir))


def approx_active_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate count of reporting sensors per day and type."""
    return approx.approx_active_sensors(_message_readings(spark, tables_dir, distinct=False))


def nan_reading_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and day, the share of readings that were not numbers."""
    return reports.nan_reading_share(_message_readings(spark, tables_dir))


def top_series_by_volume(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The sensors sending the most accepted messages."""
    return reports.top_series(_message_readings(spark, tables_dir), n)


def series_rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor under typed key columns."""
    return reports.series_counts(_message_readings(spark, tables_dir))


def history_overwrite_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History keys written by several messages in one second."""
    return reports.history_overwrites(_message_readings(spark, tables_dir))


def reference_key_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history under a key without the board, with writes per key."""
    return reports.board_blind_history(_message_readings(spark, tables_dir))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

STATS_WIDEN_SQL = """
SELECT sensor_type, sensor_number, board_uuid, "date", CAST(min_value AS DOUBLE) AS min_value,
       CAST(max_value AS DOUBLE) AS max_value, CAST(mean_value AS DOUBLE) AS mean_value,
       CAST(median_value AS DOUBLE) AS median_value
FROM sensor_statistics
"""

DATE_TO_TIME_SQL = """
SELECT DISTINCT "date", timezone('UTC', CAST("date" AS TIMESTAMP)) AS "time" FROM sensor_statistics
"""

STATS_NARROW_SQL = """
SELECT DISTINCT sensor_value AS value, CAST(sensor_value AS FLOAT) AS as_float FROM sensor_readings
"""

_ACCEPTED_SERIES_SQL = """
SELECT sensor_type, sensor_number, board_uuid, count(*) AS readings
FROM (""" + TOPIC_PARSE_SQL + """) WHERE reason IS NULL
GROUP BY sensor_type, sensor_number, board_uuid
"""

SERIES_REKEY_SQL = _ACCEPTED_SERIES_SQL

TOP_SERIES_BY_VOLUME_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY readings DESC, sensor_type, sensor_number, board_uuid) AS INTEGER) AS rank,
         sensor_type, sensor_number, board_uuid, readings,
         readings / sum(readings) OVER () AS share
  FROM (""" + _ACCEPTED_SERIES_SQL + """)
) WHERE rank <= 10
"""

STATS_SELECT = """
  CAST(min(sensor_value) AS FLOAT) AS min_value, CAST(max(sensor_value) AS FLOAT) AS max_value,
  CAST(avg(sensor_value) AS FLOAT) AS mean_value, CAST(median(sensor_value) AS FLOAT) AS median_value
"""

MESSAGE_DAILY_STATISTICS_SQL = """
SELECT sensor_type, sensor_number, board_uuid, CAST(timezone('UTC', "timestamp") AS DATE) AS "date",
""" + STATS_SELECT + """
FROM (""" + MESSAGE_INGEST_SQL + """) GROUP BY 1, 2, 3, 4
"""

NAN_READING_SHARE_SQL = """
SELECT sensor_type, sensor_number, board_uuid, CAST(timezone('UTC', "timestamp") AS DATE) AS "date",
       count(*) AS readings,
       count(*) FILTER (WHERE CAST(sensor_value AS VARCHAR) = 'nan') AS nan_readings,
       count(*) FILTER (WHERE CAST(sensor_value AS VARCHAR) IN ('inf', '-inf')) AS infinite_readings,
       count(*) FILTER (WHERE CAST(sensor_value AS VARCHAR) = 'nan') / count(*) AS nan_share
FROM (""" + MESSAGE_INGEST_SQL + """) GROUP BY 1, 2, 3, 4
"""

HISTORY_OVERWRITE_REPORT_SQL = """
SELECT sensor_type, sensor_number, board_uuid, "timestamp", count(*) AS writes, max(seq) AS winning_seq,
       arg_max(sensor_value, seq) AS winning_value, count(DISTINCT sensor_value) AS distinct_values
FROM (""" + MESSAGE_INGEST_SQL + """) GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

REFERENCE_KEY_HISTORY_SQL = """
SELECT sensor_type, sensor_number, "timestamp", arg_max(board_uuid, seq) AS board_uuid,
       arg_max(sensor_value, seq) AS sensor_value, max(seq) AS seq, count(*) AS writes
FROM (""" + MESSAGE_INGEST_SQL + """) GROUP BY 1, 2, 3
"""

_LATENESS_SQL = """
WITH r AS (""" + MESSAGE_INGEST_SQL + """),
l AS (
  SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM r
)
SELECT *, coalesce(timezone('UTC', CAST(CAST(timezone('UTC', "timestamp") AS DATE) + 1 AS TIMESTAMP))
                   <= stream_time - INTERVAL 1 HOUR, false) AS late
FROM l
"""

LATE_READINGS_REPORT_SQL = """
SELECT seq, sensor_type, sensor_number, board_uuid, "timestamp", stream_time
FROM (""" + _LATENESS_SQL + """) WHERE late
"""

LATE_MESSAGE_STATISTICS_SQL = """
SELECT sensor_type, sensor_number, board_uuid, CAST(timezone('UTC', "timestamp") AS DATE) AS "date",
""" + STATS_SELECT + """
FROM (""" + _LATENESS_SQL + """) WHERE NOT late GROUP BY 1, 2, 3, 4
"""

STREAM_CURRENT_VALUE_SQL = """
SELECT sensor_type, sensor_number, board_uuid, sensor_value AS value, "timestamp" AS value_time,
       CASE WHEN sensor_value >= 90 THEN 'red' ELSE 'green' END AS status
FROM (""" + MESSAGE_INGEST_SQL + """)
WHERE CAST(sensor_value AS VARCHAR) <> 'nan'
QUALIFY row_number() OVER (PARTITION BY sensor_type, sensor_number, board_uuid
                           ORDER BY "timestamp" DESC, seq DESC) = 1
"""

STREAM_TUMBLING_SQL = """
SELECT seq, timezone('UTC', date_trunc('day', timezone('UTC', "timestamp"))) AS window_start,
       timezone('UTC', date_trunc('day', timezone('UTC', "timestamp")) + INTERVAL 1 DAY) AS window_end
FROM (""" + MESSAGE_INGEST_SQL + """)
"""

_KEY_DAY = 'sensor_type, sensor_number, board_uuid, CAST(timezone(\'UTC\', "timestamp") AS DATE) AS "date"'

DAILY_STATS_SQL = """
SELECT """ + _KEY_DAY + """, """ + STATS_SELECT + """
FROM (""" + ENVELOPE_INGEST_SQL + """) GROUP BY 1, 2, 3, 4
"""

DAILY_MIN_SQL = """
SELECT """ + _KEY_DAY + """, min(sensor_value) AS min_value FROM (""" + ENVELOPE_INGEST_SQL + """) GROUP BY 1, 2, 3, 4
"""

DAILY_MAX_SQL = """
SELECT """ + _KEY_DAY + """, max(sensor_value) AS max_value FROM (""" + ENVELOPE_INGEST_SQL + """) GROUP BY 1, 2, 3, 4
"""

DAILY_MEAN_SQL = """
SELECT """ + _KEY_DAY + """, avg(sensor_value) AS mean_value FROM (""" + ENVELOPE_INGEST_SQL + """) GROUP BY 1, 2, 3, 4
"""

DAILY_MEDIAN_SQL = """
SELECT """ + _KEY_DAY + """, median(sensor_value) AS median_value FROM (""" + ENVELOPE_INGEST_SQL + """) GROUP BY 1, 2, 3, 4
"""

RECORD_TIME_STATISTICS_SQL = """
SELECT sensor_type, sensor_number, board_uuid, CAST(timezone('UTC', record_ts) AS DATE) AS "date",
""" + STATS_SELECT + """
FROM (""" + ENVELOPE_INGEST_SQL + """) GROUP BY 1, 2, 3, 4
"""

PROCESSING_DATE_STATISTICS_SQL = """
SELECT * FROM (
  SELECT """ + _KEY_DAY + """, """ + STATS_SELECT + """,
         CAST(timezone('UTC', record_ts) AS DATE) AS processing_date
  FROM (""" + ENVELOPE_INGEST_SQL + """) GROUP BY 1, 2, 3, 4, 9
) QUALIFY row_number() OVER (PARTITION BY sensor_type, sensor_number, board_uuid, "date"
                             ORDER BY processing_date DESC) = 1
"""

WINDOW_DATE_SQL = """
SELECT partition, "offset",
       timezone('UTC', date_trunc('day', timezone('UTC', "timestamp"))) AS window_start,
       timezone('UTC', date_trunc('day', timezone('UTC', "timestamp")) + INTERVAL 1 DAY) AS window_end,
       CAST(timezone('UTC', "timestamp") AS DATE) AS "date"
FROM (""" + ENVELOPE_INGEST_SQL + """)
"""

STREAM_HISTORY_AND_STATS_SQL = """
WITH r AS (""" + ENVELOPE_INGEST_SQL + """),
l AS (
  SELECT *, max("timestamp") OVER (ORDER BY record_ts, partition, "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM r
)
SELECT """ + _KEY_DAY + """, """ + STATS_SELECT + """
FROM l
WHERE NOT coalesce(timezone('UTC', CAST(CAST(timezone('UTC', "timestamp") AS DATE) + 1 AS TIMESTAMP))
                   <= stream_time - INTERVAL 1 HOUR, false)
GROUP BY 1, 2, 3, 4
"""
