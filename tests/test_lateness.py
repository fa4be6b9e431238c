"""Grace-period lateness: the batch decision equals a record-by-record walk."""

import pyspark.sql.functions as F
from sensorlake.plans import statistics as plans
from tests import model
from tests.conftest import ODD, SMALL, rows_of, utc

SCHEMA = "seq bigint, sensor_type string, sensor_number int, board_uuid string, timestamp timestamp, sensor_value double"


def test_late_report_equals_walk_and_left_out_readings(spark):
    for folder in (SMALL, ODD):
        readings = list(model.message_readings(rows_of(folder, "device_messages")).values())
        flags = model.late_flags(readings, lambda r: r["seq"])
        want = {r["seq"] for r in readings if flags[id(r)]}
        report = plans.late_readings_report(spark, folder).collect()
        assert {r.seq for r in report} == want
        counted = [r for r in readings if not flags[id(r)]]
        want_stats = model.daily_stats(counted)
        got = plans.late_message_statistics(spark, folder).collect()
        assert len(got) == len(want_stats)
