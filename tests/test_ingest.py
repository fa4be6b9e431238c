"""Ingest jobs against the Python model, on the smallest tables and the odd ones."""

import math

import pytest

from sensorlake.operators import ingest as ops
from sensorlake.plans import ingest as plans
from sensorlake.sources import read_device_messages, read_envelope_records
from tests import model
from tests.conftest import ODD, SMALL, rows_of


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_message_readings_match_model(spark, folder):
    want = model.message_readings(rows_of(folder, "device_messages"))
    got = {r.seq: r.asDict() for r in ops.message_readings(read_device_messages(spark, folder)).collect()}
    assert got.keys() == want.keys()
    for seq, w in want.items():
        g = got[seq]
        for k in ("sensor_type", "sensor_number", "board_uuid", "sensor_value"):
            assert same(g[k], w[k]), (seq, k, g[k], w[k])
        assert g["timestamp"] == w["timestamp"].replace(tzinfo=None)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_every_message_accounted_once(spark, folder):
    rows = rows_of(folder, "device_messages")
    recon = plans.ingest_reconciliation(spark, folder).collect()
    assert sum(r.messages for r in recon) == len({r["seq"] for r in rows})
    assert sum(r.messages + r.copy_rows for r in recon) == len(rows)
    want = {}
    for r in {r["seq"]: r for r in rows}.values():
        key = (r["received_at"].date(), model.outcome(r["topic"]))
        want[key] = want.get(key, 0) + 1
    assert {(r.day, r.outcome): r.messages for r in recon} == want


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_envelope_readings_and_rejects_partition_the_log(spark, folder):
    rows = rows_of(folder, "envelope_records")
    want = {(r["partition"], r["offset"]): r for r in model.envelope_readings(rows)}
    records = read_envelope_records(spark, folder)
    got = {(r.partition, r.offset): r for r in ops.envelope_readings(records).collect()}
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        assert (g.sensor_type, g.sensor_number, g.board_uuid) == (w["sensor_type"], w["sensor_number"], w["board_uuid"])
        assert same(g.sensor_value, w["sensor_value"]), key
    rejects = ops.envelope_rejects(records).collect()
    assert len(rejects) + len(got) == len(rows)
    want_reasons = {(r["partition"], r["offset"]): model.decode_envelope(r["value"])[0] for r in rows}
    for r in rejects:
        assert r.reason == want_reasons[(r.partition, r.offset)]


def test_message_ingest_writes_rejects(spark, tmp_path):
    path = str(tmp_path / "rejects")
    readings = plans.message_ingest(spark, SMALL, rejects_path=path)
    rejects = spark.read.parquet(path).collect()
    rows = rows_of(SMALL, "device_messages")
    distinct = {r["seq"]: r for r in rows}
    filtered = sum(1 for r in distinct.values() if not model.root_ok(r["topic"]))
    assert readings.count() + len(rejects) + filtered == len(distinct)
    assert {r.reason for r in rejects} <= {"bad_topic", "missing_field"}


def test_bridge_publish_envelopes_decode_back(spark):
    out = plans.bridge_publish(spark, SMALL)
    import json
    got = {r.seq: json.loads(r.envelope) for r in out.collect()}
    msgs = {r["seq"]: r for r in rows_of(SMALL, "device_messages")}
    for seq, env in got.items():
        t, _, n, b, reason = model.parse_topic(msgs[seq]["topic"])
        assert reason != "bad_topic"
        assert set(env) == {"sensorType", "sensorNumber", "boardUuid", "timestamp", "value"}
        assert (env["sensorType"], env["sensorNumber"], env["boardUuid"]) == (t, n, b)
        assert env["timestamp"] % 1000 == 0
        assert env["value"] == model.text_of(msgs[seq]["payload"])


def test_reading_time_keeps_milliseconds(spark):
    import datetime as dt
    rows = rows_of(ODD, "envelope_records")
    want = {}
    for r in rows:
        reason, f = model.decode_envelope(r["value"])
        if reason != "bad_json" and f and f.get("epoch_ms") is not None:
            want[(r["partition"], r["offset"])] = f["epoch_ms"]
    got = plans.reading_time(spark, ODD).collect()
    assert {(r.partition, r.offset): r.epoch_ms for r in got} == want
    for r in got:
        assert r.timestamp == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.epoch_ms)


def test_copies_are_dropped_after_the_rows_are_dealt_by_seq(spark):
    """No task sorts all rows that it reads to find copies among them."""
    rows = spark.createDataFrame([(n % 7, f"text {n % 7}") for n in range(50)], "seq long, text string")
    kept = ops.one_per_seq(rows)
    assert sorted(r.seq for r in kept.collect()) == list(range(7))
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]
