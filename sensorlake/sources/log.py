"""The envelope log on Kafka.

Spark's Kafka source yields exactly the ``envelope_records`` columns (key,
value, topic, partition, offset, timestamp, timestampType), so every job that
reads the landed log also reads the live one.  The connector jar
(``spark-sql-kafka-0-10``) must be on the classpath; it is not bundled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_envelope_log(spark: SparkSession, bootstrap_servers: str, topic: str,
                      stream: bool = True, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The log from its earliest offsets, in the ``envelope_records`` layout."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    df = reader.load()
    return df.select("key", "value", "topic", "partition", "offset", "timestamp",
                     F.col("timestampType").alias("timestamp_type"))


def publish_envelopes(envelopes: DataFrame, bootstrap_servers: str, topic: str,
                      checkpoint: str | None = None):
    """Append unkeyed envelopes (a ``value`` column) to the log topic.

    A streaming DataFrame starts a query (``checkpoint`` required); a batch
    DataFrame is written once.
    """
    out = envelopes.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"))
    if envelopes.isStreaming:
        return (out.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic)
                .option("checkpointLocation", checkpoint)
                .start())
    (out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
    return None
