"""sensorlake: sensor telemetry analytics on Apache Spark.

Device messages arrive on topics such as ``sensor/<site>/<type>_<number>/<board>``.
This package turns them into typed readings, keeps a per-sensor history and
daily statistics (minimum, maximum, mean and exact median) that tolerate late
data, and answers dashboard questions over the stored tables.  Every job is a
DataFrame transform, usable on batch and on streaming input alike.
"""

__version__ = "0.1.0"
