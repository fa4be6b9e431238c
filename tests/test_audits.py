"""Audits over small rows that the tests build, and the laws that tie jobs together."""

import math

from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import audits
from sensorlake.plans import audits as plans
from sensorlake.plans.ingest import bridge_publish
from sensorlake.plans.tables import statistics_merge
from tests import model
from tests.conftest import ODD, SMALL, rows_of, utc

READING = "sensor_type string, sensor_number int, board_uuid string, timestamp timestamp, sensor_value double"


def test_differences_count_alike_readings(spark):
    at = utc(2024, 1, 1, 5)
    sent = [("t", 1, "B", at, v) for v in (1.0, 1.0, 1.0, math.nan, 0.0)] + [("t", 1, "b", at, 1.0)]
    logged = [("t", 1, "B", at, v) for v in (1.0, math.nan, math.nan, -0.0)] + [("T", 1, "B", at, 1.0)]
    got = {(r.sensor_type, r.board_uuid): (r.messages, r.envelopes, r.missing, r.surplus) for r in
           audits.delivery_differences(spark.createDataFrame(sent, READING), spark.createDataFrame(logged, READING)).collect()}
    assert got == {("t", "B"): (5, 4, 2, 1), ("t", "b"): (1, 0, 1, 0), ("T", "B"): (0, 1, 0, 1)}


def test_published_log_has_no_differences(spark, tmp_path):
    published = bridge_publish(spark, ODD)
    (published.select(F.lit(None).cast("binary").alias("key"), F.col("envelope").cast("binary").alias("value"),
                      F.lit("log").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"),
                      F.timestamp_seconds(F.lit(0)).alias("timestamp"), F.lit(0).alias("timestamp_type"))
     .write.parquet(str(tmp_path / "log")))
    rows = plans.bridge_delivery_audit(spark, ODD, log_path=str(tmp_path / "log")).collect()
    assert rows and all(r.missing == r.surplus == 0 and r.messages == r.envelopes for r in rows)


def test_statistics_agree_after_their_merge(spark):
    assert plans.statistics_audit(spark, SMALL).count() > 0
    assert plans.statistics_audit(spark, SMALL, stored=statistics_merge(spark, SMALL)).count() == 0


def test_statistics_tolerance(spark):
    day = utc(2024, 1, 1).date()
    computed = [("t", n, "B", day, 1.0, math.inf, math.nan, 100.0) for n in range(4)]
    stored = [("t", 0, "B", day, 1.0, math.inf, math.nan, 100.0005), ("t", 1, "B", day, 1.0, math.inf, math.nan, 100.01),
              ("t", 2, "B", day, 1.0, 5.0, math.nan, 100.0), ("t", 9, "B", day, 1.0, 1.0, 1.0, 1.0)]
    rows = audits.statistics_differences(spark.createDataFrame(computed, schemas.SENSOR_STATISTICS),
                                         spark.createDataFrame(stored, schemas.SENSOR_STATISTICS)).collect()
    assert {r.sensor_number: r.finding for r in rows} == {1: "different", 2: "different", 3: "missing"}


def test_silent_boards_keep_their_days(spark):
    rows = [("t", 1, "A", utc(2024, 1, 1), 1.0), ("t", 2, "A", utc(2024, 1, 2), math.nan),
            ("t", 2, "A", utc(2024, 1, 2, 1), math.inf), ("t", 1, "B", utc(2024, 1, 5), 1.0)]
    got = [(r.board_uuid, r.date.day, r.sensors, r.nan_sensors, r.infinite_sensors, r.silent_sensors, r.failing_sensors)
           for r in audits.board_health(spark.createDataFrame(rows, READING)).orderBy("board_uuid", "date").collect()]
    assert got == [("A", 1, 1, 0, 0, 0, 0), ("A", 2, 2, 1, 1, 1, 2), ("A", 3, 2, 0, 0, 2, 2), ("A", 4, 2, 0, 0, 2, 2),
                   ("A", 5, 2, 0, 0, 2, 2), ("B", 5, 1, 0, 0, 0, 0)]
    assert audits.board_health(spark.createDataFrame([], READING)).count() == 0


def test_states_hold_over_midnights(spark):
    rows = [("pump", 1, "A", utc(2024, 1, 1, 23), 1.0), ("pump", 1, "A", utc(2024, 1, 4, 1), 0.0),
            ("pump", 1, "A", utc(2024, 1, 4, 2), 1.0), ("pump", 2, "A", utc(2024, 1, 1), 1.0),
            ("pump", 3, "A", utc(2024, 1, 1), 0.0), ("pump", 3, "A", utc(2024, 1, 2), 1.0)]
    got = {(r.sensor_number, r.date.day): (r.on_seconds, r.off_seconds)
           for r in audits.on_time(spark.createDataFrame(rows, READING)).collect()}
    assert got == {(1, 1): (3600, 0), (1, 2): (86400, 0), (1, 3): (86400, 0), (1, 4): (3600, 3600), (3, 1): (0, 86400)}


def test_on_and_off_fill_each_device_span(spark):
    got = {}
    for r in plans.switch_on_time(spark, SMALL).collect():
        key = (r.sensor_type, r.sensor_number, r.board_uuid)
        got[key] = got.get(key, 0) + r.on_seconds + r.off_seconds
    topics = {r["seq"]: r["topic"] for r in rows_of(SMALL, "device_messages")}
    times = {}
    for r in model.message_readings(rows_of(SMALL, "device_messages")).values():
        if topics[r["seq"]].startswith("state/") and r["sensor_value"] in (0, 1):
            times.setdefault((r["sensor_type"], r["sensor_number"], r["board_uuid"]), []).append(r["timestamp"])
    assert got == {k: (max(t) - min(t)).total_seconds() for k, t in times.items() if max(t) > min(t)}
