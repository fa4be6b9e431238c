"""Keyed upserts: last write wins per key, as a key-value store would do it.

All merges are one partial aggregation on the key (``max_by`` over a
priority), so a key written many times collapses map-side and no key's rows
are gathered before they are reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import utc_date
from sensorlake.schemas import SERIES, STAT_VALUES

HISTORY_KEY = [*SERIES, "timestamp"]
STATISTICS_KEY = [*SERIES, "date"]
HISTORY_COLUMNS = [*HISTORY_KEY, "sensor_value", "date", "seq"]
# Where the log record behind a history row stands, beside its offset in ``seq``.
LOG_POSITION = ["record_ts", "partition"]
STATISTICS_COLUMNS = [*STATISTICS_KEY, *STAT_VALUES]


def last_write_wins(rows: DataFrame, key: list[str], order: list[str],
                    keep: list[str]) -> DataFrame:
    """One row per ``key``: the ``keep`` columns of the row with the greatest ``order``."""
    winner = F.max_by(F.struct(*[F.col(c) for c in keep]),
                      F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*key).agg(winner.alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in keep])


def upsert_history_by_seq(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """History after adding ``readings`` (seq-bearing); the greatest seq wins per key."""
    incoming = readings.select(*HISTORY_KEY, "sensor_value", utc_date(F.col("timestamp")).alias("date"), "seq")
    both = stored.select(*HISTORY_COLUMNS).unionByName(incoming)
    return last_write_wins(both, HISTORY_KEY, ["seq"], ["sensor_value", "date", "seq"]).select(*HISTORY_COLUMNS)


def upsert_history_from_log(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """History after adding envelope-log ``readings``.

    A reading from the log beats a row that came from elsewhere; among rows from the log
    the greatest position (record_ts, partition, offset) wins.  Rows from the log carry
    their offset as ``seq`` and the rest of their position in LOG_POSITION, so readings
    that arrive later, but stand earlier in the log, cannot overwrite them.
    """
    if LOG_POSITION[0] not in stored.columns:
        stored = stored.withColumns({"record_ts": F.lit(None).cast("timestamp"), "partition": F.lit(None).cast("int")})
    incoming = readings.select(*HISTORY_KEY, "sensor_value", utc_date(F.col("timestamp")).alias("date"),
                               F.col("offset").alias("seq"), *LOG_POSITION)
    both = stored.select(*HISTORY_COLUMNS, *LOG_POSITION).unionByName(incoming)
    return last_write_wins(both.withColumn("_logged", F.col("partition").isNotNull()), HISTORY_KEY,
                           ["_logged", *LOG_POSITION, "seq"], ["sensor_value", "date", "seq", *LOG_POSITION])


def replace_statistics(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Stored statistics with each computed row replacing its key's row entirely."""
    s = stored.select(*STATISTICS_COLUMNS, F.lit(0).alias("_src"))
    c = computed.select(*STATISTICS_COLUMNS, F.lit(1).alias("_src"))
    return last_write_wins(s.unionByName(c), STATISTICS_KEY, ["_src"], list(STAT_VALUES)).select(*STATISTICS_COLUMNS)
