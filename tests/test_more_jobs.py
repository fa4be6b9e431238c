"""The remaining jobs against the Python model or an exact round trip."""

import json
import math

import numpy as np

from sensorlake.plans import ingest as ingest_plans
from sensorlake.plans import statistics as stat_plans
from sensorlake.plans import tables as table_plans
from tests import model
from tests.conftest import ODD, SMALL, rows_of


def test_envelope_scan_and_decode(spark):
    rows = rows_of(ODD, "envelope_records")
    scan = {(r.partition, r.offset): r.value_text for r in ingest_plans.envelope_scan(spark, ODD).collect()}
    assert scan == {(r["partition"], r["offset"]): None if r["value"] is None else model.text_of(r["value"])
                    for r in rows}
    decoded = {(r.partition, r.offset): r.reason for r in ingest_plans.envelope_decode(spark, ODD).collect()}
    assert decoded == {(r["partition"], r["offset"]): model.decode_envelope(r["value"])[0] for r in rows}


def test_envelope_encode_round_trips(spark):
    msgs = {r["seq"]: r for r in rows_of(ODD, "device_messages")}
    got = {r.seq: json.loads(r.envelope) for r in ingest_plans.envelope_encode(spark, ODD).collect()}
    want = {s for s, r in msgs.items() if model.root_ok(r["topic"]) and model.parse_topic(r["topic"])[4] != "bad_topic"}
    assert set(got) == want
    for s, env in got.items():
        t, _, n, b, _ = model.parse_topic(msgs[s]["topic"])
        assert (env["sensorType"], env["sensorNumber"], env["boardUuid"]) == (t, n, b)
        assert env["value"] == model.text_of(msgs[s]["payload"])
        assert env["timestamp"] == int(msgs[s]["received_at"].timestamp()) * 1000


def test_statistics_merge_replaces_touched_rows(spark):
    stored = {(r["sensor_type"], r["sensor_number"], r["board_uuid"], r["date"]): r for r in rows_of(SMALL, "sensor_statistics")}
    computed = model.daily_stats(model.envelope_readings(rows_of(SMALL, "envelope_records")))
    got = {(r.sensor_type, r.sensor_number, r.board_uuid, r.date): r for r in table_plans.statistics_merge(spark, SMALL).collect()}
    assert set(got) == set(stored) | set(computed)
    for k, g in got.items():
        if k in computed:
            w = float(np.float32(computed[k][3]))
            assert (math.isnan(g.median_value) and math.isnan(w)) or g.median_value == w
        else:
            s = stored[k]["median_value"]
            assert (math.isnan(g.median_value) and math.isnan(s)) or g.median_value == s


def test_window_date_rows(spark):
    readings = {(r["partition"], r["offset"]): r for r in model.envelope_readings(rows_of(ODD, "envelope_records"))}
    got = stat_plans.window_date(spark, ODD).collect()
    assert {(r.partition, r.offset) for r in got} == set(readings)
    for r in got:
        ts = readings[(r.partition, r.offset)]["timestamp"].replace(tzinfo=None)
        assert r.window_start <= ts < r.window_end and r.date == ts.date()
