"""Every batch job plans without Python UDFs and with its filters at the scan."""

import contextlib
import io

import pytest

from sensorlake.plans import dashboard, ingest, statistics
from tests.conftest import SMALL

JOBS = [
    getattr(mod, name)
    for mod in (ingest, statistics, dashboard)
    for name in dir(mod)
    if not name.startswith("_") and callable(getattr(mod, name))
    and getattr(getattr(mod, name), "__module__", "") == mod.__name__
    and name not in {"reject_malformed", "message_ingest", "envelope_ingest", "bridge_publish", "all_rejects"}
]


def plan_of(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, job):
    plan = plan_of(job(spark, SMALL))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_type_and_range_prune_the_history_scan(spark):
    plan = plan_of(dashboard.readings_scan(spark, SMALL))
    assert "PushedFilters: [IsNotNull(sensor_type), EqualTo(sensor_type,humidity)]" in plan
    plan = plan_of(dashboard.time_range(spark, SMALL))
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThanOrEqual(date" in plan


def test_projection_reaches_the_scan(spark):
    plan = plan_of(dashboard.current_value(spark, SMALL))
    assert "ReadSchema: struct<sensor_type:string,sensor_number:int,board_uuid:string,timestamp:timestamp,sensor_value:double>" in plan
