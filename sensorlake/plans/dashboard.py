"""Dashboard jobs: current values, history and statistics panels, monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import reports, serving
from sensorlake.schemas import STAT_VALUES
from sensorlake.settings import (
    CURRENT_VALUE_THRESHOLD,
    DEFAULT_RANGE,
    DEFAULT_SENSOR,
    UTC,
)
from sensorlake.sources import read_panel_requests, read_sensor_readings, read_sensor_statistics

DEFAULT_NOW = dt.datetime(2026, 3, 10, 12, 0, tzinfo=UTC)
DEFAULT_AS_OF = dt.datetime(2026, 3, 11, 0, 0, tzinfo=UTC)


def current_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored sensor's newest reading that is not NaN."""
    return serving.current_values(read_sensor_readings(spark, tables_dir))


def threshold_status(spark: SparkSession, tables_dir: str,
                     threshold: float = CURRENT_VALUE_THRESHOLD) -> DataFrame:
    """Each sensor's current value coloured red (>= threshold) or green."""
    return (serving.current_values(read_sensor_readings(spark, tables_dir), threshold)
            .drop("value_time"))


def readings_scan(spark: SparkSession, tables_dir: str, sensor_type: str = "humidity") -> DataFrame:
    """One sensor type's stored history (the type prunes the scan)."""
    r = read_sensor_readings(spark, tables_dir)
    return (r.where(F.col("sensor_type") == F.lit(sensor_type))
            .select("sensor_number", "board_uuid", "timestamp", "sensor_value"))


def readings_lookup(spark: SparkSession, tables_dir: str, sensor=DEFAULT_SENSOR) -> DataFrame:
    """One sensor's stored readings."""
    r = serving.for_sensor(read_sensor_readings(spark, tables_dir), *sensor)
    return r.select("timestamp", "sensor_number", "sensor_value")


def reading_history(spark: SparkSession, tables_dir: str, sensor=DEFAULT_SENSOR) -> DataFrame:
    """One sensor's whole stored history, newest first, with positions."""
    r = serving.for_sensor(read_sensor_readings(spark, tables_dir), *sensor)
    rows = r.select("timestamp", "sensor_number", "sensor_value", "seq")
    return (serving.positions_newest_first(rows, [], tiebreak=["seq"])
            .select("position", "timestamp", "sensor_number", "sensor_value")
            .orderBy("position"))


def stats_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily statistics, unchanged."""
    return read_sensor_statistics(spark, tables_dir)


def stats_lookup(spark: SparkSession, tables_dir: str, sensor=DEFAULT_SENSOR) -> DataFrame:
    """One sensor's stored daily statistics."""
    s = serving.for_sensor(read_sensor_statistics(spark, tables_dir), *sensor)
    return s.select("date", *STAT_VALUES)


def stats_series(spark: SparkSession, tables_dir: str, sensor=DEFAULT_SENSOR) -> DataFrame:
    """One sensor's statistics as labelled Mean/Min/Max/Median points in date order."""
    s = serving.for_sensor(read_sensor_statistics(spark, tables_dir), *sensor)
    return serving.long_series(s).orderBy("label", "time")


def time_range(spark: SparkSession, tables_dir: str, range_from=None, range_to=None,
               now: dt.datetime = DEFAULT_NOW, default_range: dt.timedelta = DEFAULT_RANGE) -> DataFrame:
    """Stored history inside [range_from, range_to], by default the six hours before ``now``."""
    start = range_from if range_from is not None else now - default_range
    end = range_to if range_to is not None else now
    return serving.in_time_range(read_sensor_readings(spark, tables_dir), start, end)


def dashboard_current_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dashboard load: the chosen sensor's newest valid value and colour."""
    return serving.as_of_current_value(read_panel_requests(spark, tables_dir),
                                       read_sensor_readings(spark, tables_dir))


def dashboard_history_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dashboard load: the chosen sensor's readings in range, newest first."""
    return serving.history_panel(read_panel_requests(spark, tables_dir),
                                 read_sensor_readings(spark, tables_dir))


def dashboard_statistics_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dashboard load: the chosen sensor's daily statistics as a long series."""
    return serving.statistics_panel(read_panel_requests(spark, tables_dir),
                                    read_sensor_statistics(spark, tables_dir))


def stale_series(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 silence: dt.timedelta = DEFAULT_RANGE) -> DataFrame:
    """Sensors silent for ``silence`` before ``as_of`` that had reported earlier."""
    return reports.stale_series(read_sensor_readings(spark, tables_dir), as_of, silence)


def red_episodes(spark: SparkSession, tables_dir: str,
                 threshold: float = CURRENT_VALUE_THRESHOLD) -> DataFrame:
    """Maximal runs of readings at or above the threshold, per sensor."""
    return reports.red_episodes(read_sensor_readings(spark, tables_dir), threshold)


def series_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensors the dashboard can offer, with first and last reading."""
    return reports.series_inventory(read_sensor_readings(spark, tables_dir))


def panel_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard loads per sensor and day, and those that found no history."""
    return reports.panel_load_counts(read_panel_requests(spark, tables_dir),
                                     read_sensor_readings(spark, tables_dir))


def statistics_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor-days with history but no statistics, or the reverse."""
    return reports.statistics_coverage(read_sensor_readings(spark, tables_dir),
                                       read_sensor_statistics(spark, tables_dir))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
# NaN is tested through its text form: DuckDB folds isnan() on Parquet columns
# to false from the file statistics, which do not record NaN. for the jobs above, over views named after the tables.

_RANGE = """
  coalesce(range_from, requested_at - INTERVAL 6 HOUR) AS lo,
  coalesce(range_to, requested_at) AS hi
"""

CURRENT_VALUE_SQL = """
SELECT sensor_type, sensor_number, board_uuid,
       arg_max(sensor_value, "timestamp") AS sensor_value, max("timestamp") AS value_time
FROM sensor_readings WHERE CAST(sensor_value AS VARCHAR) <> 'nan'
GROUP BY sensor_type, sensor_number, board_uuid
"""

THRESHOLD_STATUS_SQL = """
SELECT sensor_type, sensor_number, board_uuid, sensor_value,
       CASE WHEN sensor_value >= 90 THEN 'red' ELSE 'green' END AS status
FROM (""" + CURRENT_VALUE_SQL + """)
"""

READINGS_SCAN_SQL = """
SELECT sensor_number, board_uuid, "timestamp", sensor_value FROM sensor_readings
WHERE sensor_type = 'humidity'
"""

READINGS_LOOKUP_SQL = """
SELECT "timestamp", sensor_number, sensor_value FROM sensor_readings
WHERE sensor_type = 'temperature' AND sensor_number = 1 AND board_uuid = 'LOADGEN-5E21-C09B'
"""

READING_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC) AS INTEGER) AS position,
       "timestamp", sensor_number, sensor_value
FROM sensor_readings
WHERE sensor_type = 'temperature' AND sensor_number = 1 AND board_uuid = 'LOADGEN-5E21-C09B'
"""

STATS_SCAN_SQL = """
SELECT sensor_type, sensor_number, board_uuid, "date", min_value, max_value, mean_value, median_value
FROM sensor_statistics
"""

STATS_LOOKUP_SQL = """
SELECT "date", min_value, max_value, mean_value, median_value FROM sensor_statistics
WHERE sensor_type = 'temperature' AND sensor_number = 1 AND board_uuid = 'LOADGEN-5E21-C09B'
"""

STATS_SERIES_SQL = """
SELECT label, timezone('UTC', CAST("date" AS TIMESTAMP)) AS "time", value FROM (
  SELECT "date", 'Mean' AS label, CAST(mean_value AS DOUBLE) AS value FROM sensor_statistics
    WHERE sensor_type = 'temperature' AND sensor_number = 1 AND board_uuid = 'LOADGEN-5E21-C09B'
  UNION ALL SELECT "date", 'Min', CAST(min_value AS DOUBLE) FROM sensor_statistics
    WHERE sensor_type = 'temperature' AND sensor_number = 1 AND board_uuid = 'LOADGEN-5E21-C09B'
  UNION ALL SELECT "date", 'Max', CAST(max_value AS DOUBLE) FROM sensor_statistics
    WHERE sensor_type = 'temperature' AND sensor_number = 1 AND board_uuid = 'LOADGEN-5E21-C09B'
  UNION ALL SELECT "date", 'Median', CAST(median_value AS DOUBLE) FROM sensor_statistics
    WHERE sensor_type = 'temperature' AND sensor_number = 1 AND board_uuid = 'LOADGEN-5E21-C09B'
)
"""

TIME_RANGE_SQL = """
SELECT * FROM sensor_readings
WHERE "timestamp" BETWEEN TIMESTAMPTZ '2026-03-10 06:00:00+00' AND TIMESTAMPTZ '2026-03-10 12:00:00+00'
"""

SERIES_INVENTORY_SQL = """
SELECT sensor_type, sensor_number, board_uuid, min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) AS readings, count(*) FILTER (WHERE CAST(sensor_value AS VARCHAR) = 'nan') AS nan_readings
FROM sensor_readings GROUP BY sensor_type, sensor_number, board_uuid
"""

STALE_SERIES_SQL = """
SELECT sensor_type, sensor_number, board_uuid, max("timestamp") AS last_time,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-03-11 00:00:00+00') - epoch_us(max("timestamp"))) / 1000000) AS BIGINT)
         AS silent_seconds
FROM sensor_readings WHERE "timestamp" <= TIMESTAMPTZ '2026-03-11 00:00:00+00'
GROUP BY sensor_type, sensor_number, board_uuid
HAVING max("timestamp") <= TIMESTAMPTZ '2026-03-10 18:00:00+00'
"""

STATISTICS_COVERAGE_SQL = """
WITH h AS (SELECT DISTINCT sensor_type, sensor_number, board_uuid, "date" FROM sensor_readings),
     s AS (SELECT DISTINCT sensor_type, sensor_number, board_uuid, "date" FROM sensor_statistics)
SELECT coalesce(h.sensor_type, s.sensor_type) AS sensor_type, coalesce(h.sensor_number, s.sensor_number) AS sensor_number,
       coalesce(h.board_uuid, s.board_uuid) AS board_uuid, coalesce(h."date", s."date") AS "date",
       CASE WHEN s."date" IS NULL THEN 'statistics' ELSE 'history' END AS missing
FROM h FULL OUTER JOIN s ON h.sensor_type = s.sensor_type AND h.sensor_number = s.sensor_number
  AND h.board_uuid = s.board_uuid AND h."date" = s."date"
WHERE h."date" IS NULL OR s."date" IS NULL
"""

PANEL_LOAD_COUNTS_SQL = """
WITH known AS (SELECT DISTINCT sensor_type, sensor_number, board_uuid FROM sensor_readings)
SELECT r.sensor_type, r.sensor_number, r.board_uuid, CAST(timezone('UTC', r.requested_at) AS DATE) AS day,
       count(*) AS loads, count(*) FILTER (WHERE k.board_uuid IS NULL) AS empty_loads
FROM panel_requests r LEFT JOIN known k ON r.sensor_type = k.sensor_type
  AND r.sensor_number = k.sensor_number AND r.board_uuid = k.board_uuid
GROUP BY ALL
"""

DASHBOARD_CURRENT_VALUE_SQL = """
SELECT r.request_id, arg_max(s.sensor_value, s."timestamp") AS value, max(s."timestamp") AS value_time,
       CASE WHEN max(s."timestamp") IS NULL THEN NULL
            WHEN arg_max(s.sensor_value, s."timestamp") >= 90 THEN 'red' ELSE 'green' END AS status
FROM panel_requests r LEFT JOIN sensor_readings s
  ON s.sensor_type = r.sensor_type AND s.sensor_number = r.sensor_number AND s.board_uuid = r.board_uuid
  AND s."timestamp" <= r.requested_at AND CAST(s.sensor_value AS VARCHAR) <> 'nan'
GROUP BY r.request_id
"""

DASHBOARD_HISTORY_PANEL_SQL = """
WITH q AS (SELECT request_id, sensor_type, sensor_number, board_uuid, """ + _RANGE + """ FROM panel_requests)
SELECT q.request_id,
       CAST(row_number() OVER (PARTITION BY q.request_id ORDER BY s."timestamp" DESC) AS INTEGER) AS position,
       s."timestamp", s.sensor_number, s.sensor_value
FROM q JOIN sensor_readings s ON s.sensor_type = q.sensor_type AND s.sensor_number = q.sensor_number
  AND s.board_uuid = q.board_uuid AND s."timestamp" BETWEEN q.lo AND q.hi
"""

DASHBOARD_STATISTICS_PANEL_SQL = """
WITH q AS (SELECT request_id, sensor_type, sensor_number, board_uuid, """ + _RANGE + """ FROM panel_requests),
m AS (
  SELECT q.request_id, timezone('UTC', CAST(s."date" AS TIMESTAMP)) AS t, s.*
  FROM q JOIN sensor_statistics s ON s.sensor_type = q.sensor_type AND s.sensor_number = q.sensor_number
    AND s.board_uuid = q.board_uuid AND timezone('UTC', CAST(s."date" AS TIMESTAMP)) BETWEEN q.lo AND q.hi
)
SELECT request_id, 'Mean' AS label, t AS "time", CAST(mean_value AS DOUBLE) AS value FROM m
UNION ALL SELECT request_id, 'Min', t, CAST(min_value AS DOUBLE) FROM m
UNION ALL SELECT request_id, 'Max', t, CAST(max_value AS DOUBLE) FROM m
UNION ALL SELECT request_id, 'Median', t, CAST(median_value AS DOUBLE) FROM m
"""

RED_EPISODES_SQL = """
WITH r AS (
  SELECT sensor_type, sensor_number, board_uuid, "timestamp", sensor_value, sensor_value >= 90 AS red,
         row_number() OVER (PARTITION BY sensor_type, sensor_number, board_uuid ORDER BY "timestamp")
         - row_number() OVER (PARTITION BY sensor_type, sensor_number, board_uuid, sensor_value >= 90
                              ORDER BY "timestamp") AS island
  FROM sensor_readings WHERE CAST(sensor_value AS VARCHAR) <> 'nan'
)
SELECT sensor_type, sensor_number, board_uuid, min("timestamp") AS started_at, max("timestamp") AS ended_at,
       count(*) AS readings, max(sensor_value) AS peak
FROM r WHERE red GROUP BY sensor_type, sensor_number, board_uuid, island
"""
