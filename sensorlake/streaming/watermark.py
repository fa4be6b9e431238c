"""Daily statistics as Spark's own windowed streaming aggregation.

``withWatermark`` plus a one-day tumbling ``window`` keeps each open day's
aggregate in the state store and emits revised rows in update mode; the
statistics table is upserted from each micro-batch.  The watermark advances
between micro-batches, so which late readings are dropped depends on how the
input is cut into batches; ``SensorStream`` decides lateness per reading
instead.  This form suits live feeds where a per-batch grace is acceptable;
it keeps the exact median's values in state, one buffer per open sensor-day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import utc_date
from sensorlake.functions.values import stats_narrow
from sensorlake.schemas import SERIES, STAT_VALUES
from sensorlake.settings import GRACE, WINDOW
from sensorlake.sinks.tables import StatisticsTable


def windowed_statistics(readings: DataFrame, grace: dt.timedelta = GRACE) -> DataFrame:
    """Streaming daily statistics per sensor with a watermark of ``grace``."""
    delay = f"{int(grace.total_seconds())} seconds"
    return (
        readings.withWatermark("timestamp", delay)
        .groupBy(*SERIES, F.window("timestamp", WINDOW).alias("w"))
        .agg(F.min("sensor_value").alias("min_value"), F.max("sensor_value").alias("max_value"),
             F.avg("sensor_value").alias("mean_value"), F.median("sensor_value").alias("median_value"))
        .select(*SERIES, utc_date(F.col("w.start")).alias("date"),
                *[stats_narrow(F.col(c)).alias(c) for c in STAT_VALUES])
    )


def run_windowed_statistics(readings: DataFrame, table: StatisticsTable, checkpoint: str,
                            grace: dt.timedelta = GRACE, available_now: bool = True):
    """Keep ``table`` current from ``windowed_statistics`` in update mode."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.ensure().replace_rows(batch)

    writer = (windowed_statistics(readings, grace).writeStream.outputMode("update")
              .foreachBatch(upsert).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
