"""Table jobs: create, route, upsert, merge and backfill the stored tables.

Each job works on its own copy of the stored tables, made under the shared
checkpoint folder, so the landed inputs are never modified; point the
``HistoryTable``/``StatisticsTable`` classes at production paths to run the
same upserts in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import ingest as ops
from sensorlake.operators import statistics as st
from sensorlake.operators.merge import HISTORY_KEY, last_write_wins
from sensorlake.plans.ingest import ENVELOPE_INGEST_SQL, MESSAGE_INGEST_SQL, TOPIC_PARSE_SQL
from sensorlake.plans.statistics import DAILY_STATS_SQL, MESSAGE_DAILY_STATISTICS_SQL
from sensorlake.functions.times import utc_date
from sensorlake.settings import new_run_dir
from sensorlake.sinks.tables import HistoryTable, StatisticsTable, ensure_tables as ensure, table_columns
from sensorlake.sources import (
    read_device_messages,
    read_envelope_records,
    read_sensor_readings,
    read_sensor_statistics,
)

BACKFILL_FIRST_DAY = dt.date(2026, 3, 9)
BACKFILL_LAST_DAY = dt.date(2026, 3, 22)


def copy_history(spark, tables_dir, run) -> HistoryTable:
    """A history table under ``run`` holding a copy of the stored history."""
    return HistoryTable(spark, run + "/sensor_readings").load(read_sensor_readings(spark, tables_dir))


def copy_statistics(spark, tables_dir, run) -> StatisticsTable:
    """A statistics table under ``run`` holding a copy of the stored statistics."""
    return StatisticsTable(spark, run + "/sensor_statistics").load(read_sensor_statistics(spark, tables_dir))


def ensure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create both tables when missing (here over copies of the stored ones,
    then once more to show a second run changes nothing); list their columns."""
    run = new_run_dir(spark, "ensure_tables")
    copy_history(spark, tables_dir, run)
    copy_statistics(spark, tables_dir, run)
    h, s = run + "/sensor_readings", run + "/sensor_statistics"
    ensure(spark, h, s)
    rows = [("sensor_readings", *c) for c in table_columns(spark, h, schemas.HISTORY_LAYOUT)]
    rows += [("sensor_statistics", *c) for c in table_columns(spark, s, schemas.STATISTICS_LAYOUT)]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, layout_key boolean")


def route_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write message readings into a history laid out by type and date; count each part."""
    run = new_run_dir(spark, "route_by_type")
    readings = ops.message_readings(read_device_messages(spark, tables_dir), distinct=False)
    rows = last_write_wins(readings, HISTORY_KEY, ["seq"], ["sensor_value", "seq"])
    history = HistoryTable(spark, run + "/history").ensure()
    history.load(rows.withColumn("date", utc_date(F.col("timestamp"))))
    return history.read().groupBy("sensor_type", "date").agg(F.count(F.lit(1)).alias("readings"))


def readings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history after upserting landed messages (greatest seq wins)."""
    run = new_run_dir(spark, "readings_upsert")
    history = copy_history(spark, tables_dir, run)
    history.upsert_by_seq(ops.message_readings(read_device_messages(spark, tables_dir), distinct=False))
    return history.read()


def history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history after upserting the envelope log (incoming wins, then log order)."""
    run = new_run_dir(spark, "history_merge")
    history = copy_history(spark, tables_dir, run)
    history.upsert_from_log(ops.envelope_readings(read_envelope_records(spark, tables_dir)))
    return history.read()


def stats_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored statistics after replacing rows with those computed from landed messages."""
    run = new_run_dir(spark, "stats_upsert")
    stats = copy_statistics(spark, tables_dir, run)
    computed = st.daily_statistics(
        ops.message_readings(read_device_messages(spark, tables_dir), distinct=False), distinct_by="seq")
    stats.replace_rows(computed)
    return stats.read()


def statistics_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored statistics after replacing rows with those computed from the envelope log."""
    run = new_run_dir(spark, "statistics_merge")
    stats = copy_statistics(spark, tables_dir, run)
    stats.replace_rows(st.daily_statistics(ops.envelope_readings(read_envelope_records(spark, tables_dir))))
    return stats.read()


def statistics_backfill(spark: SparkSession, tables_dir: str, first_day: dt.date = BACKFILL_FIRST_DAY,
                        last_day: dt.date = BACKFILL_LAST_DAY) -> DataFrame:
    """Recompute [first_day, last_day] from the whole log, no lateness rule, and replace those days."""
    run = new_run_dir(spark, "statistics_backfill")
    stats = copy_statistics(spark, tables_dir, run)
    computed = st.daily_statistics(ops.envelope_readings(read_envelope_records(spark, tables_dir)))
    stats.replace_days(computed, first_day, last_day)
    return stats.read()


# Reference SQL (DuckDB) over views named after the tables.

ROUTE_BY_TYPE_SQL = """
WITH keys AS (
  SELECT DISTINCT t.sensor_type, t.sensor_number, t.board_uuid,
         CAST(floor(epoch_us(m.received_at) / 1000000) AS BIGINT) AS sec
  FROM (""" + TOPIC_PARSE_SQL + """) t JOIN device_messages m ON m.seq = t.seq
  WHERE t.reason IS NULL
)
SELECT sensor_type, DATE '1970-01-01' + CAST(floor(sec / 86400) AS INTEGER) AS "date", count(*) AS readings
FROM keys GROUP BY 1, 2
"""

READINGS_UPSERT_SQL = """
WITH rows AS (
  SELECT sensor_type, sensor_number, board_uuid, "timestamp", sensor_value, seq FROM sensor_readings
  UNION ALL
  SELECT sensor_type, sensor_number, board_uuid, "timestamp", sensor_value, seq FROM (""" + MESSAGE_INGEST_SQL + """)
)
SELECT sensor_type, sensor_number, board_uuid, "timestamp", arg_max(sensor_value, seq) AS sensor_value,
       CAST(timezone('UTC', "timestamp") AS DATE) AS "date", max(seq) AS seq
FROM rows GROUP BY sensor_type, sensor_number, board_uuid, "timestamp"
"""

STATS_UPSERT_SQL = """
WITH c AS (""" + MESSAGE_DAILY_STATISTICS_SQL + """)
SELECT sensor_type, sensor_number, board_uuid, "date", min_value, max_value, mean_value, median_value FROM c
UNION ALL
SELECT s.sensor_type, s.sensor_number, s.board_uuid, s."date", s.min_value, s.max_value, s.mean_value, s.median_value
FROM sensor_statistics s ANTI JOIN c
  ON s.sensor_type = c.sensor_type AND s.sensor_number = c.sensor_number
  AND s.board_uuid = c.board_uuid AND s."date" = c."date"
"""

HISTORY_MERGE_SQL = """
WITH rows AS (
  SELECT sensor_type, sensor_number, board_uuid, "timestamp", sensor_value, seq, 0 AS src,
         CAST(NULL AS TIMESTAMPTZ) AS record_ts, CAST(NULL AS INTEGER) AS partition, CAST(NULL AS BIGINT) AS "offset"
  FROM sensor_readings
  UNION ALL
  SELECT sensor_type, sensor_number, board_uuid, "timestamp", sensor_value, "offset", 1, record_ts, partition, "offset"
  FROM (""" + ENVELOPE_INGEST_SQL + """)
)
SELECT sensor_type, sensor_number, board_uuid, "timestamp", sensor_value,
       CAST(timezone('UTC', "timestamp") AS DATE) AS "date", seq
FROM rows
QUALIFY row_number() OVER (PARTITION BY sensor_type, sensor_number, board_uuid, "timestamp"
                           ORDER BY src DESC, record_ts DESC, partition DESC, "offset" DESC) = 1
"""

_REPLACE = """
SELECT sensor_type, sensor_number, board_uuid, "date", min_value, max_value, mean_value, median_value FROM c
UNION ALL
SELECT s.sensor_type, s.sensor_number, s.board_uuid, s."date", s.min_value, s.max_value, s.mean_value, s.median_value
FROM sensor_statistics s ANTI JOIN c
  ON s.sensor_type = c.sensor_type AND s.sensor_number = c.sensor_number
  AND s.board_uuid = c.board_uuid AND s."date" = c."date"
"""

STATISTICS_MERGE_SQL = "WITH c AS (" + DAILY_STATS_SQL + ")" + _REPLACE

STATISTICS_BACKFILL_SQL = """
WITH c AS (SELECT * FROM (""" + DAILY_STATS_SQL + """) WHERE "date" BETWEEN DATE '2026-03-09' AND DATE '2026-03-22')
SELECT sensor_type, sensor_number, board_uuid, "date", min_value, max_value, mean_value, median_value FROM c
UNION ALL
SELECT sensor_type, sensor_number, board_uuid, "date", min_value, max_value, mean_value, median_value
FROM sensor_statistics WHERE "date" NOT BETWEEN DATE '2026-03-09' AND DATE '2026-03-22'
"""
