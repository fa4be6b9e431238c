"""Declared schemas of every table the jobs read or write.

Sources are always read with these schemas: no inference, so a scan of a
hundred thousand files needs no listing pass to guess types.
"""

from pyspark.sql import types as T

DEVICE_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

ENVELOPE_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("sensor_type", T.StringType()),
    T.StructField("sensor_number", T.IntegerType()),
    T.StructField("board_uuid", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("sensor_value", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("seq", T.LongType()),
])

SENSOR_STATISTICS = T.StructType([
    T.StructField("sensor_type", T.StringType()),
    T.StructField("sensor_number", T.IntegerType()),
    T.StructField("board_uuid", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("min_value", T.FloatType()),
    T.StructField("max_value", T.FloatType()),
    T.StructField("mean_value", T.FloatType()),
    T.StructField("median_value", T.FloatType()),
])

PANEL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("board_uuid", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("sensor_number", T.IntegerType()),
    T.StructField("range_from", T.TimestampType()),
    T.StructField("range_to", T.TimestampType()),
])

# Columns that identify one time series (one physical sensor on one board).
SERIES = ["sensor_type", "sensor_number", "board_uuid"]
# Columns of the stored statistics, in table order.
STAT_VALUES = ["min_value", "max_value", "mean_value", "median_value"]

# A stream's saved counts: how many readings of a value the statistics hold and miss.
VALUE_COUNTS = T.StructType([
    T.StructField("sensor_type", T.StringType()),
    T.StructField("sensor_number", T.IntegerType()),
    T.StructField("board_uuid", T.StringType()),
    T.StructField("sensor_value", T.DoubleType()),
    T.StructField("_n_value", T.LongType()),
    T.StructField("_n_missed", T.LongType()),
    T.StructField("date", T.DateType()),
])

# Storage layout: the history is laid out by sensor type and UTC date, the
# statistics by UTC date, so a dashboard query for one type and time range
# reads only its own folders.
HISTORY_LAYOUT = ["sensor_type", "date"]
STATISTICS_LAYOUT = ["date"]

REJECTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
])
