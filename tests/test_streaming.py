"""Streams: resumed runs, replays and batch cuts give the batch answer."""

import math
import os
import time

import pyarrow.parquet as pq
from sensorlake.plans.tables import readings_upsert
from tests import model
from tests.conftest import SMALL, utc


def land_in_order(src_folder, table, dest_folder, order, parts):
    """Copy a table as ``parts`` files in arrival order, with rising file times."""
    tbl = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    tbl = tbl.sort_by([(c, "ascending") for c in order])
    out = os.path.join(dest_folder, f"{table}.parquet")
    os.makedirs(out, exist_ok=True)
    step = math.ceil(tbl.num_rows / parts)
    files = []
    for i in range(parts):
        f = os.path.join(out, f"part-{i:04d}.parquet")
        pq.write_table(tbl.slice(i * step, step), f)
        t = time.time() - 1000 + i
        os.utime(f, (t, t))
        files.append(f)
    return files


def stats_key(r):
    return (r.sensor_type, r.sensor_number, r.board_uuid, r.date)


def test_watermarked_statistics_equal_batch_when_nothing_is_late(spark, tmp_path):
    from sensorlake.operators.ingest import envelope_readings
    from sensorlake.plans.statistics import daily_stats
    from sensorlake.sinks.tables import StatisticsTable
    from sensorlake.sources import read_envelope_records
    from sensorlake.streaming.watermark import run_windowed_statistics
    land = tmp_path / "land"
    land_in_order(SMALL, "envelope_records", str(land), ["timestamp", "partition", "offset"], 1)
    table = StatisticsTable(spark, str(tmp_path / "stats"))
    run_windowed_statistics(envelope_readings(read_envelope_records(spark, str(land), stream=True)),
                            table, str(tmp_path / "ck"))

    def rows(df):
        return sorted(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                      for r in df.collect())
    assert rows(table.read()) == rows(daily_stats(spark, SMALL))


def split_by_partition(folder, partitions):
    """Write the envelope log as one file for each log partition, read in the given order."""
    land = folder / "envelope_records.parquet"
    os.makedirs(land)
    rows = pq.read_table(os.path.join(SMALL, "envelope_records.parquet"))
    for i, partition in enumerate(partitions):
        part = land / f"part-{i}.parquet"
        pq.write_table(rows.filter([p == partition for p in rows["partition"].to_pylist()]), str(part))
        os.utime(part, (time.time() - 100 + i,) * 2)
    return str(folder)
