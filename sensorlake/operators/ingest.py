"""Ingest: landed device messages and the envelope log become typed readings.

Every input is accounted for exactly once: a message is ``filtered`` (its
topic root is not a reading root), rejected with a reason, or accepted.  The
per-row rules live in ``sensorlake.functions``; these operators only wire
them together, keeping the parse map-side so that the rows shuffled later are
the compact typed ones, never raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.envelopes import decode_envelopes
from sensorlake.functions.times import reading_time, whole_second
from sensorlake.functions.topics import is_accepted_root, parse_topic
from sensorlake.functions.values import payload_text, value_normalize
from sensorlake.settings import ACCEPTED_ROOTS

FILTERED = "filtered"
ACCEPTED = "accepted"

READING_COLUMNS = ["sensor_type", "sensor_number", "board_uuid", "timestamp", "sensor_value"]


def keep_rows(df: DataFrame, condition, columns: list[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``.

    Written as a generator (each row yields an array of zero or one
    elements) instead of a filter: the optimizer pushes filters down through
    projections by copying the expressions they test, which would run the
    topic or JSON decoding once per reference.  Predicates cannot pass a
    generator, so each row is decoded exactly once.
    """
    one = F.array(F.struct(*[F.col(c) for c in columns]))
    return df.select(F.inline(F.when(condition, one)))


def one_per_seq(rows: DataFrame) -> DataFrame:
    """One row of each seq, whose rows are copies of a message.

    Rows are dealt by seq first.  Otherwise each task would sort all rows that it reads to
    find the few copies among them, in memory that grows with the files' rows.
    """
    return rows.repartition("seq").dropDuplicates(["seq"])


def classify_messages(messages: DataFrame, roots=ACCEPTED_ROOTS) -> DataFrame:
    """Every message row with its ``outcome`` and parsed sensor fields.

    outcome is ``filtered``, ``bad_topic``, ``missing_field`` or ``accepted``.
    Copies (rows with equal seq) are kept; they classify identically.
    """
    parsed = parse_topic(F.col("topic"))
    accepted_root = is_accepted_root(F.col("topic"), roots)
    return (
        messages
        .withColumn("_p", parsed)
        .withColumn(
            "outcome",
            F.when(~accepted_root, F.lit(FILTERED))
            .otherwise(F.coalesce(F.col("_p.reason"), F.lit(ACCEPTED))))
        .select(
            "seq", "received_at", "topic", "payload", "outcome",
            F.col("_p.sensor_type").alias("sensor_type"),
            F.col("_p.number_text").alias("number_text"),
            F.col("_p.sensor_number").alias("sensor_number"),
            F.col("_p.board_uuid").alias("board_uuid"),
        )
    )


def message_readings(messages: DataFrame, roots=ACCEPTED_ROOTS, distinct: bool = True) -> DataFrame:
    """Accepted messages as readings: seq, sensor key, timestamp, sensor_value.

    timestamp is the receipt time cut to the whole second (the bridge's
    stamp); sensor_value follows ``value_normalize``.  With ``distinct`` the
    copies of a message collapse to one row (a shuffle on seq of the compact
    typed columns only).
    """
    return readings_of_classified(typed_messages(messages, roots), distinct)


def typed_messages(messages: DataFrame, roots=ACCEPTED_ROOTS) -> DataFrame:
    """Every message row with its outcome, typed reading columns and raw topic."""
    return classify_messages(messages, roots).select(
        "seq", "topic", "outcome", "sensor_type", "sensor_number", "board_uuid",
        whole_second(F.col("received_at")).alias("timestamp"),
        value_normalize(payload_text(F.col("payload"))).alias("sensor_value"),
    )


def readings_of_classified(typed: DataFrame, distinct: bool = True) -> DataFrame:
    """Accepted rows of ``typed_messages`` as readings."""
    readings = keep_rows(typed, F.col("outcome") == ACCEPTED,
                         ["seq", "sensor_type", "sensor_number", "board_uuid", "timestamp", "sensor_value"])
    return one_per_seq(readings) if distinct else readings


def rejects_of_classified(classified: DataFrame) -> DataFrame:
    """Rejected rows of ``classify_messages``/``typed_messages``, one per seq."""
    rows = classified.select(
        F.lit("message").alias("source"),
        "seq",
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.col("topic").alias("raw"),
        F.col("outcome").alias("reason"),
    )
    return one_per_seq(keep_rows(rows, F.col("reason").isin("bad_topic", "missing_field"),
                                 ["source", "seq", "partition", "offset", "raw", "reason"]))


def message_rejects(messages: DataFrame, roots=ACCEPTED_ROOTS) -> DataFrame:
    """Rejected messages in the rejects layout, one row per distinct seq."""
    return rejects_of_classified(classify_messages(messages, roots))


def decode_records(records: DataFrame) -> DataFrame:
    """Every envelope record with its decoded fields and ``reason``.

    Columns: partition, offset, record_ts, raw (value as UTF-8 text, invalid
    bytes replaced), sensor_type, sensor_number, board_uuid, epoch_ms,
    timestamp, sensor_value, reason.
    """
    raw = payload_text(F.col("value"))
    base = records.select("partition", "offset", F.col("timestamp").alias("record_ts"), raw.alias("raw"))
    return (
        decode_envelopes(base, "raw")
        .select("partition", "offset", "record_ts", "raw", "sensor_type", "sensor_number",
                "board_uuid", "epoch_ms", reading_time(F.col("epoch_ms")).alias("timestamp"),
                "sensor_value", "reason")
    )


def envelope_readings(records: DataFrame) -> DataFrame:
    """Accepted envelope records as readings; every record counts, retries too."""
    return keep_rows(decode_records(records), F.col("reason").isNull(),
                     ["partition", "offset", *READING_COLUMNS, "record_ts"])


def envelope_rejects(records: DataFrame) -> DataFrame:
    """Rejected envelope records in the rejects layout."""
    decoded = decode_records(records).select(
        F.lit("envelope").alias("source"),
        F.lit(None).cast("long").alias("seq"),
        "partition", "offset", "raw", "reason", "record_ts",
    )
    return keep_rows(decoded, F.col("reason").isNotNull(),
                     ["source", "seq", "partition", "offset", "raw", "reason"])
