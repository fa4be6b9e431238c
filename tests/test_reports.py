"""Monitoring reports against the Python model."""

import datetime as dt
import math

import numpy as np

from sensorlake.plans import ingest as ingest_plans
from sensorlake.plans import statistics as plans
from sensorlake.plans import tables as table_plans
from tests import model
from tests.conftest import ODD, SMALL, rows_of

UTC = dt.timezone.utc


def k3(r):
    return (r["sensor_type"], r["sensor_number"], r["board_uuid"])


def test_history_overwrites_and_rekey(spark):
    readings = list(model.message_readings(rows_of(ODD, "device_messages")).values())
    groups = {}
    for r in readings:
        groups.setdefault((*k3(r), r["timestamp"].replace(tzinfo=None)), []).append(r)
    want = {}
    for k, rs in groups.items():
        if len(rs) >= 2:
            win = max(rs, key=lambda r: r["seq"])
            vals = {"nan" if math.isnan(r["sensor_value"]) else r["sensor_value"] for r in rs}
            want[k] = (len(rs), win["seq"], len(vals))
    got = {(r.sensor_type, r.sensor_number, r.board_uuid, r.timestamp): (r.writes, r.winning_seq, r.distinct_values)
           for r in plans.history_overwrite_report(spark, ODD).collect()}
    assert got == want
    counts = {}
    for r in readings:
        counts[k3(r)] = counts.get(k3(r), 0) + 1
    rekey = {(r.sensor_type, r.sensor_number, r.board_uuid): r.readings for r in plans.series_rekey(spark, ODD).collect()}
    assert rekey == counts and sum(rekey.values()) == len(readings)


def test_nan_share(spark):
    readings = model.message_readings(rows_of(ODD, "device_messages")).values()
    want = {}
    for r in readings:
        c = want.setdefault((*k3(r), r["timestamp"].date()), [0, 0, 0])
        c[0] += 1
        c[1] += math.isnan(r["sensor_value"])
        c[2] += math.isinf(r["sensor_value"])
    got = {(r.sensor_type, r.sensor_number, r.board_uuid, r.date): [r.readings, r.nan_readings, r.infinite_readings]
           for r in plans.nan_reading_share(spark, ODD).collect()}
    assert got == want


def test_envelope_rejects_by_day_and_backlog(spark):
    rows = rows_of(ODD, "envelope_records")
    per_day = {}
    for r in rows:
        reason = model.decode_envelope(r["value"])[0]
        d = per_day.setdefault(r["timestamp"].date(), {"records": 0})
        d["records"] += 1
        if reason:
            d[reason] = d.get(reason, 0) + 1
    want = {(day, reason): (n, d["records"]) for day, d in per_day.items() for reason, n in d.items() if reason != "records"}
    got = {(r.day, r.reason): (r.rejected, r.records) for r in ingest_plans.envelope_rejects_by_day(spark, ODD).collect()}
    assert got == want
    lag = {}
    for r in model.envelope_readings(rows):
        micros = (r["record_ts"] - r["timestamp"]) // dt.timedelta(microseconds=1)
        g = lag.setdefault((*k3(r), r["timestamp"].date()), [0, 0, None])
        g[0] += micros > 3600 * 10**6
        g[1] += 1
        g[2] = micros if g[2] is None else max(g[2], micros)
    want = {k: (v[0], v[1], v[2] // 10**6) for k, v in lag.items() if v[0] > 0}
    got = {(r.sensor_type, r.sensor_number, r.board_uuid, r.date): (r.delayed, r.readings, r.max_lag_seconds)
           for r in ingest_plans.envelope_backlog_lag(spark, ODD).collect()}
    assert got == want


def test_window_date_and_narrow(spark):
    for r in plans.window_date(spark, SMALL).collect():
        assert r.window_start.time() == dt.time() and r.window_end - r.window_start == dt.timedelta(days=1)
        assert r.date == r.window_start.date()
    got = plans.stats_narrow(spark, SMALL).collect()
    vals = {v["sensor_value"] for v in rows_of(SMALL, "sensor_readings")}
    assert len(got) == len({"nan" if math.isnan(v) else v for v in vals})
    for r in got:
        want = float(np.float32(r.value))
        assert (math.isnan(want) and math.isnan(r.as_float)) or r.as_float == want


def test_route_by_type_counts_one_row_per_key(spark):
    readings = model.message_readings(rows_of(SMALL, "device_messages")).values()
    keys = {(*k3(r), r["timestamp"]) for r in readings}
    want = {}
    for t, _, _, ts in keys:
        want[(t, ts.date())] = want.get((t, ts.date()), 0) + 1
    got = {(r.sensor_type, r.date): r.readings for r in table_plans.route_by_type(spark, SMALL).collect()}
    assert got == want
