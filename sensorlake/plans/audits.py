"""Audit jobs: deliveries, stored statistics, board health and switched-on time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import audits
from sensorlake.operators import ingest as ops
from sensorlake.operators.merge import HISTORY_KEY, last_write_wins
from sensorlake.plans.ingest import ENVELOPE_INGEST_SQL, MESSAGE_INGEST_SQL
from sensorlake.plans.statistics import DAILY_STATS_SQL, daily_stats
from sensorlake.settings import shared_dir
from sensorlake.sources import read_device_messages, read_envelope_records, read_sensor_statistics


def bridge_delivery_audit(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Per sensor and day: landed readings that the envelope log lacks, or holds too often."""
    return audits.delivery_differences(
        ops.message_readings(read_device_messages(spark, tables_dir)),
        ops.envelope_readings(read_envelope_records(spark, tables_dir, path=log_path)))


def statistics_audit(spark: SparkSession, tables_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """Sensor-days whose stored statistics are missing or disagree with the envelope log."""
    stored = read_sensor_statistics(spark, tables_dir) if stored is None else stored
    return audits.statistics_differences(daily_stats(spark, tables_dir), stored)


def board_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per board and day: the share of its sensors that sent NaN, infinite or no readings."""
    shared_dir(spark)
    return audits.board_health(ops.message_readings(read_device_messages(spark, tables_dir), distinct=False))


def switch_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds that each pump, valve or other switched device was on and off per day."""
    typed = ops.typed_messages(read_device_messages(spark, tables_dir))
    state = ((F.col("outcome") == ops.ACCEPTED) & (F.substring_index("topic", "/", 1) == "state")
             & F.col("sensor_value").isin(0.0, 1.0))
    rows = ops.keep_rows(typed, state, [*HISTORY_KEY, "sensor_value", "seq"])
    return audits.on_time(last_write_wins(rows, HISTORY_KEY, ["seq"], ["sensor_value"]))


# Reference statements of the jobs' results, in DuckDB SQL over the same tables.

BRIDGE_DELIVERY_AUDIT_SQL = """
WITH alike AS (
  SELECT sensor_type, sensor_number, board_uuid, "timestamp", sensor_value, sum(m) AS m, sum(e) AS e
  FROM (SELECT sensor_type, sensor_number, board_uuid, "timestamp", sensor_value + 0 AS sensor_value, 1 AS m, 0 AS e
        FROM (""" + MESSAGE_INGEST_SQL + """)
        UNION ALL
        SELECT sensor_type, sensor_number, board_uuid, "timestamp", sensor_value + 0, 0, 1
        FROM (""" + ENVELOPE_INGEST_SQL + """))
  GROUP BY ALL
)
SELECT sensor_type, sensor_number, board_uuid, CAST(timezone('UTC', "timestamp") AS DATE) AS "date",
       CAST(sum(m) AS BIGINT) AS messages, CAST(sum(e) AS BIGINT) AS envelopes,
       CAST(sum(greatest(m - e, 0)) AS BIGINT) AS missing, CAST(sum(greatest(e - m, 0)) AS BIGINT) AS surplus
FROM alike GROUP BY 1, 2, 3, 4
"""


def _agree_sql(name: str) -> str:
    a, b = f"CAST(c.{name}_value AS DOUBLE)", f"CAST(s.{name}_value AS DOUBLE)"
    return (f"({a} = {b} OR (abs({a}) < 'inf' AND abs({b}) < 'inf' "
            f"AND abs({a} - {b}) <= 0.00001 * greatest(abs({a}), abs({b}))))")


STATISTICS_AUDIT_SQL = """
SELECT c.*, CASE WHEN s."date" IS NULL THEN 'missing' ELSE 'different' END AS finding,
       s.min_value AS stored_min, s.max_value AS stored_max, s.mean_value AS stored_mean, s.median_value AS stored_median
FROM (""" + DAILY_STATS_SQL + """) c LEFT JOIN sensor_statistics s USING (sensor_type, sensor_number, board_uuid, "date")
WHERE s."date" IS NULL OR NOT (""" + " AND ".join(map(_agree_sql, ("min", "max", "mean", "median"))) + ")"

BOARD_HEALTH_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS d, CAST(sensor_value AS VARCHAR) AS v
           FROM (""" + MESSAGE_INGEST_SQL + """)),
sensors AS (SELECT board_uuid, sensor_type, sensor_number, min(d) AS since FROM r GROUP BY 1, 2, 3),
member_days AS (
  SELECT board_uuid, sensor_type, sensor_number,
         CAST(unnest(generate_series(CAST(since AS TIMESTAMP), CAST((SELECT max(d) FROM r) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM sensors),
flags AS (
  SELECT m.board_uuid, m.d, coalesce(bool_or(v = 'nan'), false) AS nan,
         coalesce(bool_or(v IN ('inf', '-inf')), false) AS infinite, count(r.seq) = 0 AS silent
  FROM member_days m LEFT JOIN r USING (board_uuid, sensor_type, sensor_number, d)
  GROUP BY m.board_uuid, m.sensor_type, m.sensor_number, m.d)
SELECT board_uuid, d AS "date", count(*) AS sensors, count(*) FILTER (nan) AS nan_sensors,
       count(*) FILTER (infinite) AS infinite_sensors, count(*) FILTER (silent) AS silent_sensors,
       count(*) FILTER (nan OR infinite OR silent) AS failing_sensors,
       count(*) FILTER (nan OR infinite OR silent) / count(*) AS failing_share
FROM flags GROUP BY 1, 2
"""

SWITCH_ON_TIME_SQL = """
WITH r AS (
  SELECT m.sensor_type, m.sensor_number, m.board_uuid, epoch(m."timestamp")::BIGINT AS since, m.sensor_value AS state
  FROM (""" + MESSAGE_INGEST_SQL + """) m
  WHERE m.sensor_value IN (0, 1) AND m.seq IN (SELECT seq FROM device_messages WHERE split_part(topic, '/', 1) = 'state')
  QUALIFY row_number() OVER (PARTITION BY m.sensor_type, m.sensor_number, m.board_uuid, m."timestamp" ORDER BY m.seq DESC) = 1),
spans AS (SELECT *, lead(since) OVER (PARTITION BY sensor_type, sensor_number, board_uuid ORDER BY since) AS until FROM r),
days AS (SELECT *, unnest(generate_series(since // 86400, until // 86400)) AS day FROM spans WHERE until IS NOT NULL),
cut AS (SELECT *, least(until, (day + 1) * 86400) - greatest(since, day * 86400) AS seconds FROM days)
SELECT sensor_type, sensor_number, board_uuid, DATE '1970-01-01' + CAST(day AS INTEGER) AS "date",
       CAST(coalesce(sum(seconds) FILTER (state = 1), 0) AS BIGINT) AS on_seconds,
       CAST(coalesce(sum(seconds) FILTER (state = 0), 0) AS BIGINT) AS off_seconds
FROM cut GROUP BY 1, 2, 3, 4 HAVING sum(seconds) > 0
"""
