"""Defaults of the original dataflow and the shared-folder convention.

Every default here is also a parameter of the job that uses it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Topic roots whose messages become readings; all other roots are ignored.
ACCEPTED_ROOTS = ("sensor", "state")
# Statistics window and the grace period for late readings.
WINDOW = "1 day"
GRACE = dt.timedelta(hours=1)
# Current-value threshold (red at or above) and the statistics panel's one.
CURRENT_VALUE_THRESHOLD = 90.0
STATISTICS_THRESHOLD = 80.0
# Dashboard time range when the user picked none: the six hours before now.
DEFAULT_RANGE = dt.timedelta(hours=6)
# Labels of the statistics chart series, in drawing order.
STAT_LABELS = ("Mean", "Min", "Max", "Median")
# The dashboard's default sensor choice.
DEFAULT_SENSOR = ("temperature", 1, "LOADGEN-5E21-C09B")

UTC = dt.timezone.utc


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job-owned tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    a job never falls back to a machine-local folder, because executors on
    other hosts could not see it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that write tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder, owned by one run of ``job``, under the shared folder."""
    return f"{shared_dir(spark)}/sensorlake-runs/{job}-{uuid.uuid4().hex[:12]}"
