"""Readers of the landed and stored tables.

Every reader takes the folder holding the tables and returns a DataFrame with
the declared schema; ``stream=True`` returns the same rows as a streaming
DataFrame (a file source that remembers which files it has read in the
query's checkpoint, so a restarted query resumes where it stopped).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _stream_folder(path: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a table stored as one local file is
    watched through its folder with a filter on its name."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return os.path.dirname(local) or ".", os.path.basename(local)
    return path, None


def _read(spark: SparkSession, path: str, schema, stream: bool,
          max_files_per_trigger: int | None = None) -> DataFrame:
    if stream:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        folder, only = _stream_folder(path)
        if only:
            reader = reader.option("pathGlobFilter", only)
        return reader.parquet(folder)
    return spark.read.schema(schema).parquet(path)


def read_device_messages(spark: SparkSession, tables_dir: str, stream: bool = False,
                         path: str | None = None, **options) -> DataFrame:
    """Landed device messages: seq, received_at, topic, payload, as landed."""
    return _read(spark, path or table_path(tables_dir, "device_messages"),
                 schemas.DEVICE_MESSAGES, stream, **options)


def read_envelope_records(spark: SparkSession, tables_dir: str, stream: bool = False,
                          path: str | None = None, **options) -> DataFrame:
    """The envelope log, from its earliest record."""
    return _read(spark, path or table_path(tables_dir, "envelope_records"),
                 schemas.ENVELOPE_RECORDS, stream, **options)


def read_sensor_readings(spark: SparkSession, tables_dir: str,
                         path: str | None = None) -> DataFrame:
    """The stored history, one row per sensor and second."""
    return spark.read.schema(schemas.SENSOR_READINGS).parquet(
        path or table_path(tables_dir, "sensor_readings"))


def read_sensor_statistics(spark: SparkSession, tables_dir: str,
                           path: str | None = None) -> DataFrame:
    """The stored daily statistics, one row per sensor and day."""
    return spark.read.schema(schemas.SENSOR_STATISTICS).parquet(
        path or table_path(tables_dir, "sensor_statistics"))


def read_panel_requests(spark: SparkSession, tables_dir: str,
                        path: str | None = None) -> DataFrame:
    """Dashboard loads: who looked at which sensor, when, over which range."""
    return spark.read.schema(schemas.PANEL_REQUESTS).parquet(
        path or table_path(tables_dir, "panel_requests"))
