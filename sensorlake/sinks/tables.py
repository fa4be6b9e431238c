"""Stored tables on Parquet, laid out for the dashboard's reads.

* history: one folder per ``sensor_type`` and ``date``; a new sensor type is
  a new folder value, never a new table, and the type is never an identifier.
* statistics: one folder per ``date``.

Parquet has no upsert, so an upsert rewrites only the folders it touches:
read the touched folders, merge with the incoming rows (last write wins),
materialise the result in the shared checkpoint folder (cutting the lineage
back to the files about to be replaced), then overwrite just those folders
with ``partitionOverwriteMode=dynamic``.  Running an upsert again with the
same input reproduces the same folders.  One writer per table at a time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from sensorlake import schemas
from sensorlake.functions.times import utc_date
from sensorlake.operators.merge import (
    HISTORY_COLUMNS,
    STATISTICS_COLUMNS,
    STATISTICS_KEY,
    replace_statistics,
    upsert_history_by_seq,
    upsert_history_from_log,
)

# Folder values that hold a new table's schema in a file without rows.
_SCHEMA_FOLDER = {"sensor_type": "none", "date": "1970-01-01"}


def _write_without_rows(spark: SparkSession, folder: str, schema, layout: list[str]) -> None:
    """Make ``folder``, one layout folder of a table, hold the schema and no rows."""
    fields = [f for f in schema.fields if f.name not in layout]
    spark.createDataFrame([], StructType(fields)).coalesce(1).write.mode("overwrite").parquet(folder)


def _ensure(spark: SparkSession, path: str, schema, layout: list[str]) -> None:
    """Create an empty table at ``path`` unless one already exists there."""
    try:
        spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        folder = "/".join(f"{c}={_SCHEMA_FOLDER[c]}" for c in layout)
        _write_without_rows(spark, f"{path}/{folder}", schema, layout)


def ensure_tables(spark: SparkSession, history_path: str, statistics_path: str) -> None:
    """Create the history and statistics tables when missing; never touch data."""
    _ensure(spark, history_path, schemas.SENSOR_READINGS, schemas.HISTORY_LAYOUT)
    _ensure(spark, statistics_path, schemas.SENSOR_STATISTICS, schemas.STATISTICS_LAYOUT)


def table_columns(spark: SparkSession, path: str, layout: list[str]) -> list[tuple[str, str, bool]]:
    """(column, type, is_layout_key) of the table stored at ``path``."""
    fields = spark.read.parquet(path).schema.fields
    return [(f.name, f.dataType.simpleString(), f.name in layout) for f in fields]


def _touched(stored: DataFrame, incoming: DataFrame, layout: list[str], known=None) -> DataFrame:
    """Stored rows in the folders that ``incoming`` writes to.

    ``known`` lists those folders' layout values when the caller already has
    them, which saves a pass over ``incoming``.
    """
    parts = incoming.select(*layout).distinct()
    # One value per folder to be written, which the dynamic overwrite lists on
    # the driver as well.  Per-column IN lists prune the scan to a rectangle of
    # folders; the semi join trims it to the exact set.
    values = known if known is not None else parts.collect()
    for col in layout:
        stored = stored.where(F.col(col).isin(sorted({r[col] for r in values if r[col] is not None})))
    return stored.join(parts, layout, "left_semi")


def rebalanced(df: DataFrame, layout: list[str]) -> DataFrame:
    """Group rows by folder before a partitioned write.

    The rebalance hint lets adaptive execution give each folder few, evenly
    sized files: small folders share a task and a hot folder is split over
    several, instead of every task writing a sliver of every folder.
    """
    return df.hint("rebalance", *layout)


def _overwrite_partitions(df: DataFrame, path: str, layout: list[str]) -> None:
    (rebalanced(df, layout).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*layout).parquet(path))


class _Table:
    schema = None
    layout: list[str] = []
    columns: list[str] = []

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._ensured = False

    def ensure(self) -> "_Table":
        """Create the table when missing (checked once per instance)."""
        if not self._ensured:
            _ensure(self.spark, self.path, self.schema, self.layout)
            self._ensured = True
        return self

    def read(self) -> DataFrame:
        """The table's rows in table column order."""
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)

    def _stored(self) -> DataFrame:
        """The rows that a merge starts from."""
        return self.read()

    def load(self, rows: DataFrame) -> "_Table":
        """Replace the folders present in ``rows`` with exactly ``rows``."""
        _overwrite_partitions(rows.select(*self.columns), self.path, self.layout)
        return self

    def _merge(self, incoming: DataFrame, merge, known=None) -> "_Table":
        """Merge ``incoming`` into the folders it touches.

        The incoming rows are used twice (to list folders, then to merge),
        so they are persisted for the duration of the merge; a lost block is
        recomputed from its lineage.
        """
        self.ensure()
        incoming = incoming.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = _touched(self._stored(), incoming, self.layout, known)
            merged = merge(touched, incoming).checkpoint(eager=True)
            _overwrite_partitions(merged, self.path, self.layout)
        finally:
            incoming.unpersist()
        return self


class HistoryTable(_Table):
    """Per-second sensor history laid out by sensor type and date."""
    schema = schemas.SENSOR_READINGS
    layout = schemas.HISTORY_LAYOUT
    columns = HISTORY_COLUMNS

    def upsert_by_seq(self, readings: DataFrame) -> "HistoryTable":
        """Add seq-bearing readings; the greatest seq wins per key."""
        return self._merge(readings.withColumn("date", _date(readings)), upsert_history_by_seq)

    def upsert_from_log(self, readings: DataFrame) -> "HistoryTable":
        """Add envelope-log readings; incoming beats stored, later log position wins."""
        return self._merge(readings.withColumn("date", _date(readings)), lambda stored, incoming:
                           upsert_history_from_log(stored, incoming).select(*self.columns))


class LogHistoryTable(HistoryTable):
    """A history fed from the envelope log in any order.

    Its files keep each row's place in the log beside the history's own columns.
    """

    def _stored(self) -> DataFrame:
        fields = [*self.schema.fields, StructField("record_ts", TimestampType()), StructField("partition", IntegerType())]
        return self.spark.read.schema(StructType(fields)).parquet(self.path)

    def upsert_from_log(self, readings: DataFrame) -> "LogHistoryTable":
        """Add envelope-log readings; the latest in the log wins, whenever it arrives."""
        return self._merge(readings.withColumn("date", _date(readings)), upsert_history_from_log)


class StatisticsTable(_Table):
    """Daily statistics laid out by date."""
    schema = schemas.SENSOR_STATISTICS
    layout = schemas.STATISTICS_LAYOUT
    columns = STATISTICS_COLUMNS

    def replace_rows(self, computed: DataFrame, days=None) -> "StatisticsTable":
        """Each computed row replaces its key's stored row; other rows stay.

        ``days`` may list the dates ``computed`` covers, when known.
        """
        known = None if days is None else [{"date": d} for d in days]
        return self._merge(computed, replace_statistics, known)

    def revise(self, keys: DataFrame, computed: DataFrame, days: list) -> "StatisticsTable":
        """The rows of ``keys``, which lie in ``days``, become exactly those in ``computed``."""
        self.ensure()
        stored = self.read().where(F.col("date").isin(days)).join(keys, STATISTICS_KEY, "left_anti")
        merged = stored.unionByName(computed.select(*self.columns)).checkpoint(eager=True)
        _overwrite_partitions(merged, self.path, self.layout)
        left = {row["date"] for row in merged.select("date").distinct().collect()}
        for day in set(days) - left:
            _write_without_rows(self.spark, f"{self.path}/date={day}", self.schema, self.layout)
        return self

    def replace_days(self, computed: DataFrame, first_day, last_day) -> "StatisticsTable":
        """Drop every stored row dated in [first_day, last_day]; add ``computed``.

        The recomputed rows replace the span's date folders by a dynamic
        overwrite, so a rerun gives the same table.  A stored day without any
        recomputed row has its own folder replaced by one without rows; no
        folder outside the span is written.
        """
        self.ensure()
        span = F.col("date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
        merged = computed.where(span).select(*self.columns).checkpoint(eager=True)
        stored_days = self.read().where(span).select("date").distinct()
        emptied = stored_days.join(merged.select("date").distinct(), "date", "left_anti").collect()
        _overwrite_partitions(merged, self.path, self.layout)
        for row in emptied:
            _write_without_rows(self.spark, f"{self.path}/date={row['date']}", self.schema, self.layout)
        return self


def _date(df: DataFrame):
    """UTC date of the rows' reading time (the history's date folder)."""
    return utc_date(df["timestamp"])


def append_rejects(rejects: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Write rejects beside the readings; with ``batch_id`` a rerun of the same
    batch replaces its own folder instead of appending twice."""
    out = rejects.select(*[f.name for f in schemas.REJECTS.fields])
    if batch_id is None:
        out.write.mode("append").parquet(path)
    else:
        (out.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
