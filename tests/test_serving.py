"""Dashboard and monitoring jobs against brute-force answers over the stored tables."""

import datetime as dt
import math

from sensorlake.plans import dashboard as plans
from tests.conftest import ODD, SMALL, rows_of

SERIES = ("sensor_type", "sensor_number", "board_uuid")


def key(r):
    return tuple(r[c] for c in SERIES)


def nan_eq(a, b):
    return (a is None and b is None) or (a is not None and b is not None and
                                         ((math.isnan(a) and math.isnan(b)) or a == b))


def test_current_value_and_status(spark):
    rows = rows_of(ODD, "sensor_readings")
    want = {}
    for r in rows:
        if math.isnan(r["sensor_value"]):
            continue
        if key(r) not in want or r["timestamp"] > want[key(r)]["timestamp"]:
            want[key(r)] = r
    got = {key(r.asDict()): r for r in plans.current_value(spark, ODD).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k].sensor_value == w["sensor_value"]
    status = {key(r.asDict()): r.status for r in plans.threshold_status(spark, ODD).collect()}
    assert status == {k: ("red" if w["sensor_value"] >= 90 else "green") for k, w in want.items()}


def _ranges(req):
    lo, hi = req["range_from"], req["range_to"]
    if lo is None:
        lo = req["requested_at"] - dt.timedelta(hours=6)
    if hi is None:
        hi = req["requested_at"]
    return lo, hi


def test_dashboard_panels(spark):
    for folder in (SMALL, ODD):
        readings = rows_of(folder, "sensor_readings")
        stats = rows_of(folder, "sensor_statistics")
        reqs = rows_of(folder, "panel_requests")
        by_sensor = {}
        for r in readings:
            by_sensor.setdefault(key(r), []).append(r)
        cur = {r.request_id: r for r in plans.dashboard_current_value(spark, folder).collect()}
        hist = {}
        for r in plans.dashboard_history_panel(spark, folder).collect():
            hist.setdefault(r.request_id, []).append(r)
        panel = {}
        for r in plans.dashboard_statistics_panel(spark, folder).collect():
            panel.setdefault(r.request_id, []).append(r)
        assert len(cur) == len(reqs)
        for q in reqs:
            rows = by_sensor.get(key(q), [])
            cands = [r for r in rows if r["timestamp"] <= q["requested_at"] and not math.isnan(r["sensor_value"])]
            best = max(cands, key=lambda r: r["timestamp"]) if cands else None
            g = cur[q["request_id"]]
            assert nan_eq(g.value, best and best["sensor_value"]), q
            assert g.status == (None if best is None else ("red" if best["sensor_value"] >= 90 else "green"))
            lo, hi = _ranges(q)
            inside = sorted((r for r in rows if lo <= r["timestamp"] <= hi), key=lambda r: r["timestamp"], reverse=True)
            got = sorted(hist.get(q["request_id"], []), key=lambda r: r.position)
            assert [r.position for r in got] == list(range(1, len(inside) + 1))
            assert [r.timestamp for r in got] == [r["timestamp"].replace(tzinfo=None) for r in inside]
            days = [s for s in stats if key(s) == key(q) and
                    lo <= dt.datetime.combine(s["date"], dt.time(), dt.timezone.utc) <= hi]
            assert len(panel.get(q["request_id"], [])) == 4 * len(days)


def test_reading_history_positions(spark):
    got = plans.reading_history(spark, ODD).collect()
    want = sorted((r for r in rows_of(ODD, "sensor_readings")
                   if key(r) == ("temperature", 1, "LOADGEN-5E21-C09B")),
                  key=lambda r: r["timestamp"], reverse=True)
    assert [r.position for r in got] == list(range(1, len(want) + 1))
    assert [r.timestamp for r in got] == [r["timestamp"].replace(tzinfo=None) for r in want]


def test_red_episodes_match_scan(spark):
    for folder in (SMALL, ODD):
        by_sensor = {}
        for r in rows_of(folder, "sensor_readings"):
            if not math.isnan(r["sensor_value"]):
                by_sensor.setdefault(key(r), []).append(r)
        want = set()
        for k, rows in by_sensor.items():
            run = []
            for r in sorted(rows, key=lambda r: r["timestamp"]) + [None]:
                if r is not None and r["sensor_value"] >= 90:
                    run.append(r)
                    continue
                if run:
                    want.add((*k, run[0]["timestamp"].replace(tzinfo=None), run[-1]["timestamp"].replace(tzinfo=None),
                              len(run), max(x["sensor_value"] for x in run)))
                run = []
        got = {(r.sensor_type, r.sensor_number, r.board_uuid, r.started_at, r.ended_at, r.readings, r.peak)
               for r in plans.red_episodes(spark, folder).collect()}
        assert got == want


def test_stale_series_and_inventory(spark):
    as_of = dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc)
    rows = rows_of(ODD, "sensor_readings")
    last = {}
    for r in rows:
        if r["timestamp"] <= as_of:
            last[key(r)] = max(last.get(key(r), r["timestamp"]), r["timestamp"])
    want = {k: int((as_of - t).total_seconds()) for k, t in last.items() if t <= as_of - dt.timedelta(hours=6)}
    got = {key(r.asDict()): r.silent_seconds for r in plans.stale_series(spark, ODD).collect()}
    assert got == want
    inv = {key(r.asDict()): (r.readings, r.nan_readings) for r in plans.series_inventory(spark, ODD).collect()}
    counts = {}
    for r in rows:
        c = counts.setdefault(key(r), [0, 0])
        c[0] += 1
        c[1] += math.isnan(r["sensor_value"])
    assert inv == {k: tuple(v) for k, v in counts.items()}


def test_lookups_prune_the_scan(spark):
    import contextlib
    import io
    df = plans.readings_lookup(spark, SMALL)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert "PushedFilters" in plan and "EqualTo(board_uuid" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_salted_as_of_split_matches_unsplit(spark):
    """Hot buckets split into many salted parts give the same answers."""
    from sensorlake.operators.serving import as_of_current_value
    from sensorlake.sources import read_panel_requests, read_sensor_readings
    req, rd = read_panel_requests(spark, ODD), read_sensor_readings(spark, ODD)
    one = sorted(tuple(r) for r in as_of_current_value(req, rd).collect())
    many = sorted(tuple(r) for r in as_of_current_value(req, rd, requests_per_task=1).collect())
    assert one == many


def test_salted_history_panel_matches_unsplit(spark):
    """Splitting busy buckets into many salted parts gives the same rows."""
    from sensorlake.operators.serving import history_panel
    from sensorlake.sources import read_panel_requests, read_sensor_readings
    req, rd = read_panel_requests(spark, ODD), read_sensor_readings(spark, ODD)
    def rows(df):
        return sorted(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                      for r in df.collect())
    one = rows(history_panel(req, rd))
    many = rows(history_panel(req, rd, requests_per_task=1))
    assert one == many and len(one) > 0


def test_rows_of_history_panels_are_neither_shuffled_nor_sorted(spark):
    """They may far outnumber the stored readings; only readings and requests are dealt out."""
    from sensorlake.operators.serving import history_panel
    from sensorlake.sources import read_sensor_readings
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    req = spark.createDataFrame([(1, at, "B", "t", 1, None, None)],
                                "request_id long, requested_at timestamp, board_uuid string, sensor_type string, "
                                "sensor_number int, range_from timestamp, range_to timestamp")
    plan = history_panel(req, read_sensor_readings(spark, SMALL))._jdf.queryExecution().sparkPlan().toString()
    above = plan[:plan.index("Union")]
    assert "Window" not in above and "Join" not in above
