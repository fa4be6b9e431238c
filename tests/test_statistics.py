"""Daily statistics against the Python model and the worked examples."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import statistics as st
from sensorlake.plans import statistics as plans
from tests import model
from tests.conftest import ODD, SMALL, rows_of, utc


def f32(x):
    return float(np.float32(x))


def same32(a, b):
    a, b = f32(a), f32(b)
    return (math.isnan(a) and math.isnan(b)) or a == b


CASES = [
    ([1, 2, 3, 10], (1, 10, 4, 2.5)),
    ([1, 2, math.nan], (1, math.nan, math.nan, 2)),
    ([1, 2, 3, math.nan], (1, math.nan, math.nan, 2.5)),
    ([1, 2, 3, math.nan, math.nan], (1, math.nan, math.nan, 3)),
    ([1, math.nan], (1, math.nan, math.nan, math.nan)),
    ([math.nan], (math.nan,) * 4),
    ([math.inf, -math.inf, 5], (-math.inf, math.inf, math.nan, 5)),
    ([math.inf, 1], (1, math.inf, math.inf, math.inf)),
    ([2, 2, 2, 2], (2, 2, 2, 2)),
    ([1e308, 1e308], (1e308, 1e308, math.inf, 1e308)),
]


def test_worked_examples(spark):
    rows = [("t", 1, "B", utc(2024, 1, 1 + i, 12), float(v)) for i, (vals, _) in enumerate(CASES) for v in vals]
    df = spark.createDataFrame(rows, "sensor_type string, sensor_number int, board_uuid string, "
                                     "timestamp timestamp, sensor_value double")
    got = {r.date.day: r for r in st.daily_statistics(df, as_float=False).collect()}
    for i, (vals, want) in enumerate(CASES):
        g = got[1 + i]
        for name, w in zip(["min_value", "max_value", "mean_value", "median_value"], want):
            if name == "mean_value" and vals == [1e308, 1e308]:
                continue
            v = g[name]
            assert (math.isnan(v) and math.isnan(w)) or v == w, (vals, name, v, w)


def _check(got_rows, want):
    got = {(r.sensor_type, r.sensor_number, r.board_uuid, r.date): r for r in got_rows}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        for name, wv in zip(["min_value", "max_value", "mean_value", "median_value"], w):
            assert same32(g[name], wv), (k, name, g[name], wv)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_message_daily_statistics_match_model(spark, folder):
    readings = model.message_readings(rows_of(folder, "device_messages")).values()
    _check(plans.message_daily_statistics(spark, folder).collect(), model.daily_stats(readings))


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_envelope_daily_stats_match_model(spark, folder):
    readings = model.envelope_readings(rows_of(folder, "envelope_records"))
    want = model.daily_stats(readings)
    _check(plans.daily_stats(spark, folder).collect(), want)
    med = {(r.sensor_type, r.sensor_number, r.board_uuid, r.date): r.median_value
           for r in plans.daily_median(spark, folder).collect()}
    mn = {(r.sensor_type, r.sensor_number, r.board_uuid, r.date): r.min_value
          for r in plans.daily_min(spark, folder).collect()}
    mx = {(r.sensor_type, r.sensor_number, r.board_uuid, r.date): r.max_value
          for r in plans.daily_max(spark, folder).collect()}
    mean = {(r.sensor_type, r.sensor_number, r.board_uuid, r.date): r.mean_value
            for r in plans.daily_mean(spark, folder).collect()}
    for k, w in want.items():
        assert (math.isnan(med[k]) and math.isnan(w[3])) or med[k] == w[3]
        assert (math.isnan(mn[k]) and math.isnan(w[0])) or mn[k] == w[0]
        assert (math.isnan(mx[k]) and math.isnan(w[1])) or mx[k] == w[1]
        assert (math.isnan(mean[k]) and math.isnan(w[2])) or mean[k] == w[2] or \
            abs(mean[k] - w[2]) <= 1e-9 * max(1.0, abs(w[2]))


def test_record_time_statistics_use_log_time(spark):
    readings = model.envelope_readings(rows_of(SMALL, "envelope_records"))
    _check(plans.record_time_statistics(spark, SMALL).collect(), model.daily_stats(readings, "record_ts"))


def test_processing_date_statistics_keep_latest_part(spark):
    readings = model.envelope_readings(rows_of(SMALL, "envelope_records"))
    parts = {}
    for r in readings:
        key = (r["sensor_type"], r["sensor_number"], r["board_uuid"], r["timestamp"].date())
        parts.setdefault(key, {}).setdefault(r["record_ts"].date(), []).append(r["sensor_value"])
    want = {k: model.stats(v[max(v)]) for k, v in parts.items()}
    got = plans.processing_date_statistics(spark, SMALL).collect()
    _check(got, want)
    assert all(r.processing_date == max(parts[(r.sensor_type, r.sensor_number, r.board_uuid, r.date)])
               for r in got)


def test_approximate_median_within_rank_bound(spark):
    readings = model.envelope_readings(rows_of(ODD, "envelope_records"))
    groups = {}
    for r in readings:
        groups.setdefault((r["sensor_type"], r["sensor_number"], r["board_uuid"], r["timestamp"].date()), []).append(r["sensor_value"])
    for r in plans.approx_daily_median(spark, ODD).collect():
        vals = sorted(groups[(r.sensor_type, r.sensor_number, r.board_uuid, r.date)], key=model.nan_last_key)
        n = len(vals)
        assert r.readings == n
        target = math.ceil(n / 2)
        ok = [i + 1 for i, v in enumerate(vals)
              if (math.isnan(v) and math.isnan(r.approx_median)) or v == r.approx_median]
        assert any(abs(p - target) <= 0.01 * n + 1 for p in ok), (r, vals)


def test_approximate_quantiles_within_rank_bound(spark):
    readings = model.envelope_readings(rows_of(ODD, "envelope_records"))
    groups = {}
    for r in readings:
        if not math.isnan(r["sensor_value"]):
            groups.setdefault((r["sensor_type"], r["sensor_number"], r["board_uuid"], r["timestamp"].date()), []).append(r["sensor_value"])
    got = plans.approx_daily_quantiles(spark, ODD).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.sensor_type, r.sensor_number, r.board_uuid, r.date)])
        m = len(vals)
        assert r.readings == m
        for q, p in ((r.p05, 0.05), (r.p95, 0.95)):
            positions = [i + 1 for i, v in enumerate(vals) if v == q]
            assert any(abs(pos - math.ceil(p * m)) <= 0.01 * m + 1 for pos in positions)


def test_active_sensors_exact_when_small(spark):
    readings = model.message_readings(rows_of(ODD, "device_messages")).values()
    want = {}
    for r in readings:
        want.setdefault((r["timestamp"].date(), r["sensor_type"]), set()).add((r["sensor_number"], r["board_uuid"]))
    got = {(r.day, r.sensor_type): r.active_sensors for r in plans.approx_active_sensors(spark, ODD).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_top_series_ranks_and_shares(spark):
    readings = list(model.message_readings(rows_of(ODD, "device_messages")).values())
    counts = {}
    for r in readings:
        k = (r["sensor_type"], r["sensor_number"], r["board_uuid"])
        counts[k] = counts.get(k, 0) + 1
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0].encode(), kv[0][1], kv[0][2].encode()))[:10]
    got = plans.top_series_by_volume(spark, ODD).orderBy("rank").collect()
    assert [(r.sensor_type, r.sensor_number, r.board_uuid, r.readings) for r in got] == [(*k, c) for k, c in order]
    assert [r.rank for r in got] == list(range(1, len(order) + 1))
    assert abs(got[0].share - order[0][1] / len(readings)) < 1e-12


def test_order_bucket_never_decreases(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as hs

    from sensorlake.operators.statistics import order_bucket

    values = hs.lists(hs.floats(allow_nan=True, allow_infinity=True), min_size=1, max_size=200)

    @settings(max_examples=15, deadline=None)
    @given(values)
    def check(vals):
        vals = vals + [0.0, -0.0, 1e-320, -1e-320, 1e308, -1e308, 1000.0, 999.9999999999999]
        df = spark.createDataFrame([(float(v),) for v in vals], "v double")
        got = [r.b for r in df.orderBy("v").select(order_bucket(F.col("v")).alias("b")).collect()]
        assert got == sorted(got)
    check()


def test_median_across_many_buckets_matches_model(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as hs
    value = hs.one_of(hs.floats(allow_nan=True, allow_infinity=True),
                      hs.sampled_from([0.0, -0.0, 1.0, -1.0, 21.5, 1e-300, -1e300]))
    groups = hs.lists(hs.lists(value, min_size=1, max_size=40), min_size=1, max_size=8)

    @settings(max_examples=25, deadline=None)
    @given(groups)
    def check(gs):
        rows = [("t", i, "B", utc(2024, 1, 1, 12), float(v)) for i, vals in enumerate(gs) for v in vals]
        df = spark.createDataFrame(rows, "sensor_type string, sensor_number int, board_uuid string, "
                                         "timestamp timestamp, sensor_value double")
        got = {r.sensor_number: r for r in st.daily_statistics(df, as_float=False).collect()}
        for i, vals in enumerate(gs):
            want = model.stats([float(v) for v in vals])
            g = got[i]
            for name, w in zip(["min_value", "max_value", "median_value"], [want[0], want[1], want[3]]):
                v = g[name]
                assert (math.isnan(v) and math.isnan(w)) or v == w, (vals, name, v, w)
    check()


def test_hot_sensor_with_few_values(spark):
    """A made-up state sensor holding most rows with only two values, plus copies."""
    rows = []
    seq = 0
    for i in range(6000):
        seq += 1
        rows.append((seq, "state", 1, "HOT", utc(2024, 1, 1 + i % 2, i % 24, i % 60), float(i % 3 == 0)))
        if i % 500 == 0:
            rows.append(rows[-1])  # a redelivered copy
    for i in range(300):
        seq += 1
        rows.append((seq, "temp", 2, "COLD", utc(2024, 1, 1, i % 24), 20.0 + i % 7))
    df = spark.createDataFrame(rows, "seq bigint, sensor_type string, sensor_number int, board_uuid string, "
                                     "timestamp timestamp, sensor_value double")
    got = {(r.sensor_type, r.date.day): r for r in st.daily_statistics(df, distinct_by="seq").collect()}
    distinct = {r[0]: r for r in rows}.values()
    want = model.daily_stats([dict(seq=r[0], sensor_type=r[1], sensor_number=r[2], board_uuid=r[3],
                                   timestamp=r[4], sensor_value=r[5]) for r in distinct])
    assert len(got) == len(want)
    for (t, n, b, d), w in want.items():
        g = got[(t, d.day)]
        assert (g.min_value, g.max_value, g.median_value) == (f32(w[0]), f32(w[1]), f32(w[3]))
        assert abs(g.mean_value - w[2]) < 1e-6


def test_approximate_median_nan_and_infinity_regions(spark):
    from sensorlake.operators.approx import approx_daily_median
    inf, nan = math.inf, math.nan
    groups = {
        1: [float(i) for i in range(1, 101)] + [nan] * 60,   # middle rank 80 is a number
        2: [float(i) for i in range(1, 11)] + [nan] * 20,    # middle rank 15 is NaN
        3: [1.0, 2.0, 3.0, 4.0, 5.0] + [inf] * 10 + [nan] * 3,  # middle rank 9 is +Infinity
        4: [nan],
    }
    rows = [("t", k, "B", utc(2024, 1, 1, 12), v) for k, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "sensor_type string, sensor_number int, board_uuid string, "
                                     "timestamp timestamp, sensor_value double")
    got = {r.sensor_number: r for r in approx_daily_median(df).collect()}
    assert got[1].readings == 160 and abs(got[1].approx_median - 80) <= 0.01 * 160 + 1
    assert math.isnan(got[2].approx_median)
    assert got[3].approx_median == inf
    assert math.isnan(got[4].approx_median)
