"""Outliers, silent boards and switch responses over small rows that the tests build."""

import math
import random
import statistics

from sensorlake.operators import anomalies
from tests.conftest import utc

READING = "sensor_type string, sensor_number int, board_uuid string, timestamp timestamp, sensor_value double"


def test_outliers_are_judged_by_the_stored_history(spark):
    stored = [("t", 1, "B", utc(2024, 1, 1, 0, i), v) for i, v in enumerate([10.0, 11.0, 12.0, 13.0, 90.0, math.nan, math.inf])]
    stored += [("pump", 1, "B", utc(2024, 1, 1, 0, i), 1.0) for i in range(3)]  # no spread
    new = [(1, "t", 17.0), (2, "t", 17.5), (2, "t", 17.5), (3, "t", -math.inf), (4, "t", math.nan), (5, "pump", 0.0), (6, "T", 99.0)]
    rows = spark.createDataFrame([(n, kind, 1, "B", utc(2024, 2, 1), v) for n, kind, v in new], f"seq long, {READING}")
    found = anomalies.outliers(rows, spark.createDataFrame(stored, READING)).orderBy("seq").collect()
    assert [(r.seq, r.usual_value, r.spread, r.stored_readings) for r in found] == [(2, 12.0, 1.0, 5), (3, 12.0, 1.0, 5)]
    assert anomalies.outliers(rows, spark.createDataFrame([], READING)).count() == 0


def test_silent_spans_equal_a_plain_loop(spark):
    rng, times = random.Random(4), {"A": [], "B": [], "b": []}
    for board, found in times.items():
        at = 1_700_000_000
        for _ in range(300):
            at += rng.choice([30, 60, 60, 61]) if rng.random() < 0.97 else rng.randrange(400, 300_000)
            found.append(at)
    rows = [("t", rng.randrange(3), b, t, 1.0) for b, found in times.items() for t in found for _ in range(rng.randrange(1, 3))]
    rows.append(("t", 1, "once", 1_700_000_000, 1.0))
    table = spark.createDataFrame(rows, READING.replace("timestamp timestamp", "at long")).selectExpr("*", "timestamp_seconds(at) as timestamp")
    latest, wanted = max(t for found in times.values() for t in found), set()
    for board, found in times.items():
        usual = statistics.median(b - a for a, b in zip(found, found[1:]))
        wanted |= {(board, a, b, b - a, usual) for a, b in zip(found, found[1:]) if b - a > 10 * usual}
        if latest - found[-1] > 10 * usual:
            wanted.add((board, found[-1], None, latest - found[-1], usual))
    got = anomalies.silent_spans(table).selectExpr("board_uuid", "unix_seconds(silent_from)", "unix_seconds(silent_until)", "silent_seconds", "usual_seconds")
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(wanted) and set(got) == wanted and any(r[2] is None for r in wanted)
    assert anomalies.silent_spans(table.limit(0)).count() == 0


def test_responses_to_switching_on(spark):
    midnight = utc(2024, 1, 2)  # so that the device's state comes from the day before
    states = [("pump", 1, "A", utc(2024, 1, 1, 23), 0.0), ("pump", 1, "A", midnight, 1.0), ("pump", 1, "A", utc(2024, 1, 2, 0, 30), 1.0),
              ("valve", 2, "A", midnight, 1.0)]
    soil = [(utc(2024, 1, 1, 23), 99.0), (utc(2024, 1, 1, 23, 0, 1), 10.0), (midnight, 20.0), (utc(2024, 1, 2, 0, 0, 1), 30.0),
            (utc(2024, 1, 2, 1), 50.0), (utc(2024, 1, 2, 1), math.nan), (utc(2024, 1, 2, 1, 0, 1), 99.0)]
    readings = [("soil", 7, "A", t, v) for t, v in soil] + [("soil", 7, "a", t, v) for t, v in soil] + [("air", 1, "A", midnight, 1.0)]
    switched = anomalies.switch_ons(spark.createDataFrame(states, READING))
    got = anomalies.responses(switched, spark.createDataFrame(readings, READING)).collect()
    assert [(r.board_uuid, r.device_type, r.sensor_type, r.readings_before, r.readings_after, r.median_before, r.median_after)
            for r in got] == [("A", "pump", "soil", 2, 2, 15.0, 40.0)]


def test_responses_join_readings_once(spark):
    switched = spark.createDataFrame([("B", "pump", 1, utc(2024, 1, 1, 12))],
                                     "board_uuid string, device_type string, device_number int, switched_at timestamp")
    readings = spark.createDataFrame([], "sensor_type string, sensor_number int, board_uuid string, timestamp timestamp, sensor_value double")
    plan = anomalies.responses(switched, readings)._jdf.queryExecution().optimizedPlan().toString()
    assert "_stretch" not in plan
