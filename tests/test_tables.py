"""Upserts on the stored tables: last write wins, touched folders only, reruns change nothing."""

import math

import pyspark.sql.functions as F

from sensorlake.operators.reports import board_blind_history
from sensorlake.plans import tables as plans
from sensorlake.sinks.tables import HistoryTable, StatisticsTable
from tests import model
from tests.conftest import SMALL, rows_of, utc

# Five made-up readings of one sensor: two writes to one second, then later ones.
SCHEMA = "seq bigint, sensor_type string, sensor_number int, board_uuid string, timestamp timestamp, sensor_value double"
FIVE = [(1, "humidity", 1, "B1", utc(2024, 1, 1, 10), 10.0), (2, "humidity", 1, "B1", utc(2024, 1, 1, 10), 20.0),
        (3, "humidity", 1, "B2", utc(2024, 1, 1, 10), 30.0), (4, "humidity", 1, "B1", utc(2024, 1, 1, 11), 90.0),
        (5, "humidity", 1, "B2", utc(2024, 1, 1, 12), float("nan"))]


def snapshot(df):
    return sorted(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def test_history_keeps_last_write_and_reruns_change_nothing(spark, tmp_path):
    readings = spark.createDataFrame(FIVE, SCHEMA)
    table = HistoryTable(spark, str(tmp_path / "h")).ensure()
    table.upsert_by_seq(readings)
    first = snapshot(table.read())
    assert sorted(r[-1] for r in first) == [2, 3, 4, 5]
    table.upsert_by_seq(readings)
    assert snapshot(table.read()) == first
    blind = board_blind_history(readings).collect()
    assert sorted(r.seq for r in blind) == [3, 4, 5]
    assert {r.timestamp.hour: r.writes for r in blind} == {10: 3, 11: 1, 12: 1}


def test_history_upsert_touches_only_its_folders(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path / "h")).ensure()
    table.upsert_by_seq(spark.createDataFrame(FIVE[:1], SCHEMA))
    other = spark.createDataFrame([(9, "rain", 2, "B9", utc(2024, 2, 1), 1.0)], SCHEMA)
    table.upsert_by_seq(other)
    assert sorted(r.seq for r in table.read().collect()) == [1, 9]
    folders = {p.parent.parent.name for p in (tmp_path / "h").rglob("*.parquet")}
    assert folders == {"sensor_type=humidity", "sensor_type=rain", "sensor_type=none"}


def test_readings_upsert_matches_model(spark):
    stored = {(r["sensor_type"], r["sensor_number"], r["board_uuid"], r["timestamp"]): (r["seq"], r["sensor_value"])
              for r in rows_of(SMALL, "sensor_readings")}
    for r in model.message_readings(rows_of(SMALL, "device_messages")).values():
        k = (r["sensor_type"], r["sensor_number"], r["board_uuid"], r["timestamp"])
        if k not in stored or stored[k][0] < r["seq"]:
            stored[k] = (r["seq"], r["sensor_value"])
    got = plans.readings_upsert(spark, SMALL).collect()
    assert len(got) == len(stored)
    for r in got:
        seq, v = stored[(r.sensor_type, r.sensor_number, r.board_uuid, r.timestamp.replace(tzinfo=utc(2024, 1, 1).tzinfo))]
        assert r.seq == seq and ((math.isnan(v) and math.isnan(r.sensor_value)) or v == r.sensor_value)
        assert r.date == r.timestamp.date()


def test_history_merge_incoming_wins(spark):
    merged = plans.history_merge(spark, SMALL)
    incoming = model.envelope_readings(rows_of(SMALL, "envelope_records"))
    winners = {}
    for r in sorted(incoming, key=lambda r: (r["record_ts"], r["partition"], r["offset"])):
        winners[(r["sensor_type"], r["sensor_number"], r["board_uuid"], r["timestamp"].replace(tzinfo=None))] = r
    got = {(r.sensor_type, r.sensor_number, r.board_uuid, r.timestamp): r for r in merged.collect()}
    stored = rows_of(SMALL, "sensor_readings")
    assert len(got) == len(set(winners) | {(r["sensor_type"], r["sensor_number"], r["board_uuid"],
                                             r["timestamp"].replace(tzinfo=None)) for r in stored})
    for k, w in winners.items():
        v = got[k].sensor_value
        assert (math.isnan(v) and math.isnan(w["sensor_value"])) or v == w["sensor_value"]


def test_statistics_replace_and_backfill(spark, tmp_path):
    path = str(tmp_path / "s")
    table = StatisticsTable(spark, path).ensure()
    stored = spark.read.parquet(f"{SMALL}/sensor_statistics.parquet")
    table.load(stored)
    before = snapshot(table.read())
    new = stored.limit(3).withColumn("min_value", F.lit(-1.0).cast("float"))
    table.replace_rows(new)
    after = snapshot(table.read())
    assert len(after) == len(before)
    assert sum(1 for r in after if r[4] == -1.0) == 3
    table.replace_rows(new)
    assert snapshot(table.read()) == after
    days = sorted({r[3] for r in before})
    others = {p: p.stat().st_mtime_ns for p in (tmp_path / "s").rglob("*.parquet") if f"date={days[0]}" not in str(p)}
    for mode, day in (("dynamic", days[0]), ("static", days[0])):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        try:
            table.load(stored.where(F.col("date") == F.lit(day)))
            table.replace_days(new.limit(0), day, day)
        finally:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        assert snapshot(table.read()) == [r for r in after if r[3] != day]
    assert {p: p.stat().st_mtime_ns for p in others} == others


def test_new_tables_have_their_schemas(spark, tmp_path):
    from sensorlake import schemas
    from sensorlake.sinks.tables import ensure_tables, table_columns
    h, s = str(tmp_path / "h"), str(tmp_path / "s")
    for _ in range(2):
        ensure_tables(spark, h, s)
        for path, schema, layout in ((h, schemas.SENSOR_READINGS, schemas.HISTORY_LAYOUT),
                                     (s, schemas.SENSOR_STATISTICS, schemas.STATISTICS_LAYOUT)):
            assert sorted(table_columns(spark, path, layout)) == sorted(
                (f.name, f.dataType.simpleString(), f.name in layout) for f in schema.fields)
            assert spark.read.parquet(path).count() == 0


def test_backfill_job_replaces_only_the_span(spark):
    got = plans.statistics_backfill(spark, SMALL).collect()
    stored = rows_of(SMALL, "sensor_statistics")
    outside = [r for r in stored if not (plans.BACKFILL_FIRST_DAY <= r["date"] <= plans.BACKFILL_LAST_DAY)]
    want_new = {k for k in model.daily_stats(model.envelope_readings(rows_of(SMALL, "envelope_records")))
                if plans.BACKFILL_FIRST_DAY <= k[3] <= plans.BACKFILL_LAST_DAY}
    assert len(got) == len(outside) + len(want_new)


def test_ensure_tables_lists_layout(spark):
    rows = {(r.table_name, r.column_name): (r.data_type, r.layout_key) for r in plans.ensure_tables(spark, SMALL).collect()}
    assert rows[("sensor_readings", "sensor_type")] == ("string", True)
    assert rows[("sensor_readings", "date")] == ("date", True)
    assert rows[("sensor_statistics", "median_value")] == ("float", False)
    assert len(rows) == 15
