"""Jobs that find what departs from the usual in landed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import anomalies
from sensorlake.operators import ingest as ops
from sensorlake.operators.merge import HISTORY_KEY, last_write_wins
from sensorlake.plans.ingest import MESSAGE_INGEST_SQL
from sensorlake.settings import shared_dir
from sensorlake.sources import read_device_messages, read_sensor_readings


def outlier_readings(spark: SparkSession, tables_dir: str, factor: float = 5.0) -> DataFrame:
    """New readings far outside what the same sensor's stored history shows, to catch failing probes."""
    return anomalies.outliers(ops.message_readings(read_device_messages(spark, tables_dir), distinct=False),
                              read_sensor_readings(spark, tables_dir), factor)


def board_outages(spark: SparkSession, tables_dir: str, factor: float = 10.0) -> DataFrame:
    """Spans in which a whole board fell silent, measured against its own rhythm."""
    shared_dir(spark)
    return anomalies.silent_spans(ops.message_readings(read_device_messages(spark, tables_dir), distinct=False), factor)


def switch_response(spark: SparkSession, tables_dir: str, span_seconds: int = 3600) -> DataFrame:
    """How a board's sensors change after a pump, valve or other device switches on."""
    shared_dir(spark)
    typed = ops.typed_messages(read_device_messages(spark, tables_dir)).withColumn("root", F.substring_index("topic", "/", 1))
    rows = ops.one_per_seq(ops.keep_rows(typed, F.col("outcome") == ops.ACCEPTED, ["seq", "root", *HISTORY_KEY, "sensor_value"]))
    states = last_write_wins(rows.where((F.col("root") == "state") & F.col("sensor_value").isin(0.0, 1.0)), HISTORY_KEY, ["seq"], ["sensor_value"])
    return anomalies.responses(anomalies.switch_ons(states), rows.where("root = 'sensor'"), span_seconds)


# Reference statements of the jobs' results, in DuckDB SQL over the same tables.

OUTLIER_READINGS_SQL = """
WITH stored AS (SELECT * FROM sensor_readings WHERE CAST(sensor_value AS VARCHAR) NOT IN ('nan', 'inf', '-inf')),
usual AS (SELECT sensor_type, sensor_number, board_uuid, median(sensor_value) AS usual_value, count(*) AS stored_readings
          FROM stored GROUP BY ALL),
spreads AS (SELECT sensor_type, sensor_number, board_uuid, median(abs(sensor_value - usual_value)) AS spread
            FROM stored JOIN usual USING (sensor_type, sensor_number, board_uuid) GROUP BY ALL)
SELECT r.seq, r.sensor_type, r.sensor_number, r.board_uuid, r."timestamp", r.sensor_value, usual_value, spread, stored_readings
FROM (""" + MESSAGE_INGEST_SQL + """) r
JOIN usual USING (sensor_type, sensor_number, board_uuid) JOIN spreads USING (sensor_type, sensor_number, board_uuid)
WHERE spread > 0 AND CAST(r.sensor_value AS VARCHAR) <> 'nan' AND abs(r.sensor_value - usual_value) > 5 * spread
"""

BOARD_OUTAGES_SQL = """
WITH times AS (SELECT DISTINCT board_uuid, "timestamp" AS t FROM (""" + MESSAGE_INGEST_SQL + """)),
pauses AS (SELECT board_uuid, t, lead(t) OVER (PARTITION BY board_uuid ORDER BY t) AS until FROM times),
usual AS (SELECT board_uuid, median(CAST(epoch(until) - epoch(t) AS DOUBLE)) AS usual_seconds
          FROM pauses WHERE until IS NOT NULL GROUP BY 1),
spans AS (SELECT *, CAST(epoch(coalesce(until, (SELECT max(t) FROM times))) - epoch(t) AS BIGINT) AS seconds FROM pauses)
SELECT board_uuid, t AS silent_from, until AS silent_until, seconds AS silent_seconds, usual_seconds
FROM spans JOIN usual USING (board_uuid) WHERE seconds > 10 * usual_seconds
"""

SWITCH_RESPONSE_SQL = """
WITH r AS (SELECT m.*, epoch(m."timestamp")::BIGINT AS secs, d.root
           FROM (""" + MESSAGE_INGEST_SQL + """) m
           JOIN (SELECT DISTINCT seq, split_part(topic, '/', 1) AS root FROM device_messages) d USING (seq)),
states AS (SELECT * FROM r WHERE root = 'state' AND sensor_value IN (0, 1)
           QUALIFY row_number() OVER (PARTITION BY sensor_type, sensor_number, board_uuid, secs ORDER BY seq DESC) = 1),
steps AS (SELECT *, lag(sensor_value) OVER (PARTITION BY sensor_type, sensor_number, board_uuid ORDER BY secs) AS before FROM states),
near AS (
  SELECT s.board_uuid, s.sensor_type AS device_type, s.sensor_number AS device_number, s."timestamp" AS switched_at,
         v.sensor_type, v.sensor_number, v.sensor_value, v.secs > s.secs AS after
  FROM steps s JOIN r v ON v.board_uuid = s.board_uuid AND v.secs > s.secs - 3600 AND v.secs <= s.secs + 3600
  WHERE s.sensor_value = 1 AND s.before = 0 AND v.root = 'sensor' AND CAST(v.sensor_value AS VARCHAR) NOT IN ('nan', 'inf', '-inf'))
SELECT board_uuid, device_type, device_number, switched_at, sensor_type, sensor_number,
       count(*) FILTER (NOT after) AS readings_before, count(*) FILTER (after) AS readings_after,
       median(sensor_value) FILTER (NOT after) AS median_before, median(sensor_value) FILTER (after) AS median_after
FROM near GROUP BY 1, 2, 3, 4, 5, 6 HAVING bool_or(after) AND bool_or(NOT after)
"""
