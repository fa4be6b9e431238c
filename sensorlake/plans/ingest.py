"""Ingest jobs: from landed messages and the envelope log to typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.envelopes import encode_envelope
from sensorlake.functions.times import receipt_millis as receipt_millis_of
from sensorlake.functions.topics import BAD_TOPIC, is_accepted_root, parse_topic
from sensorlake.functions.topics import sensor_number_parse as sensor_number_of
from sensorlake.functions.values import payload_text as payload_text_of
from sensorlake.functions.values import value_normalize as value_normalize_of
from sensorlake.operators import ingest as ops
from sensorlake.operators import reports
from sensorlake.settings import new_run_dir
from sensorlake.sinks.tables import append_rejects
from sensorlake.sources import read_device_messages, read_envelope_records

ENVELOPE_LOG = "sensor-readings"


def message_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed device messages exactly as landed, copies included."""
    return read_device_messages(spark, tables_dir)


def topic_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose topic root is exactly 'sensor' or 'state'."""
    return read_device_messages(spark, tables_dir).where(is_accepted_root(F.col("topic")))


def topic_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted-root message's sensor type, number and board, or why not."""
    m = topic_filter(spark, tables_dir)
    p = parse_topic(F.col("topic"))
    return ops.one_per_seq(m.select("seq", p.alias("_p"))
                           .select("seq", "_p.sensor_type", "_p.sensor_number", "_p.board_uuid", "_p.reason"))


def sensor_number_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every number text found in well-formed topics, with its integer value."""
    p = parse_topic(F.col("topic"))
    parsed = topic_filter(spark, tables_dir).select(p.alias("_p")).select("_p.number_text", "_p.reason")
    return (ops.keep_rows(parsed, F.col("reason").isNull() | (F.col("reason") != BAD_TOPIC), ["number_text"])
            .distinct()
            .select("number_text", sensor_number_of(F.col("number_text")).alias("sensor_number")))


def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's payload decoded as UTF-8 with invalid bytes replaced."""
    return ops.one_per_seq(read_device_messages(spark, tables_dir)
                           .select("seq", payload_text_of(F.col("payload")).alias("payload_text")))


def value_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct payload with the number it reads as."""
    return (read_device_messages(spark, tables_dir).select("payload").distinct()
            .select("payload", value_normalize_of(payload_text_of(F.col("payload"))).alias("sensor_value")))


def receipt_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's receipt time cut to the second, in epoch milliseconds."""
    return (read_device_messages(spark, tables_dir)
            .select("seq", receipt_millis_of(F.col("received_at")).alias("timestamp_ms"))
            .dropDuplicates(["seq"]))


def reading_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each single-object envelope's integer timestamp as an instant."""
    d = ops.decode_records(read_envelope_records(spark, tables_dir))
    one_object = F.col("reason").isNull() | (F.col("reason") == "missing_field")
    return ops.keep_rows(d, one_object & F.col("epoch_ms").isNotNull(),
                         ["partition", "offset", "epoch_ms", "timestamp"])


def envelope_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The envelope log from its earliest record, value as text."""
    r = read_envelope_records(spark, tables_dir)
    return r.select("partition", "offset", F.col("timestamp").alias("record_ts"),
                    payload_text_of(F.col("value")).alias("value_text"))


def all_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages and envelope records, in one rejects layout."""
    return (ops.message_rejects(read_device_messages(spark, tables_dir))
            .unionByName(ops.envelope_rejects(read_envelope_records(spark, tables_dir))))


def reject_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejects table beside the readings and return it."""
    path = new_run_dir(spark, "rejects") + "/rejects"
    append_rejects(all_rejects(spark, tables_dir), path)
    return spark.read.parquet(path)


def message_ingest(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Readings of landed messages; rejected messages are written to ``rejects_path``."""
    messages = read_device_messages(spark, tables_dir)
    append_rejects(ops.message_rejects(messages),
                   rejects_path or new_run_dir(spark, "message_ingest") + "/rejects")
    return ops.message_readings(messages)


def envelope_ingest(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Readings of the envelope log; rejected records are written to ``rejects_path``."""
    records = read_envelope_records(spark, tables_dir)
    append_rejects(ops.envelope_rejects(records),
                   rejects_path or new_run_dir(spark, "envelope_ingest") + "/rejects")
    return ops.envelope_readings(records)


def bridge_publish(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Append accepted messages to an envelope log folder as JSON envelopes.

    Messages with a malformed topic are written to the rejects folder beside
    it; the others are published even when a field is null (the envelope
    carries the null and the decoder rejects it later).
    """
    run = new_run_dir(spark, "bridge_publish")
    log_path = log_path or run + "/envelopes"
    envelope = encode_envelope(F.col("sensor_type"), F.col("sensor_number"), F.col("board_uuid"),
                               receipt_millis_of(F.col("received_at")), payload_text_of(F.col("payload")))
    c = ops.classify_messages(read_device_messages(spark, tables_dir)).select(
        "seq", "outcome", F.lit("message").alias("source"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"), F.col("topic").alias("raw"), F.col("outcome").alias("reason"),
        F.lit(None).cast("binary").alias("key"), envelope.cast("binary").alias("value"),
        F.lit(ENVELOPE_LOG).alias("topic"))
    (ops.one_per_seq(ops.keep_rows(c, F.col("outcome") == BAD_TOPIC, ["source", "seq", "partition", "offset", "raw", "reason"]))
     .write.mode("append").parquet(run + "/rejects"))
    published = (F.col("outcome") != BAD_TOPIC) & (F.col("outcome") != ops.FILTERED)
    (ops.one_per_seq(ops.keep_rows(c, published, ["seq", "key", "value", "topic"]))
     .write.mode("append").parquet(log_path))
    return spark.read.parquet(log_path).select("seq", F.col("value").cast("string").alias("envelope"))


def envelope_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each publishable message's JSON envelope, without publishing it."""
    envelope = encode_envelope(F.col("sensor_type"), F.col("sensor_number"), F.col("board_uuid"),
                               receipt_millis_of(F.col("received_at")), payload_text_of(F.col("payload")))
    c = ops.classify_messages(read_device_messages(spark, tables_dir)).select(
        "seq", "outcome", envelope.alias("envelope"))
    published = (F.col("outcome") != BAD_TOPIC) & (F.col("outcome") != ops.FILTERED)
    return ops.one_per_seq(ops.keep_rows(c, published, ["seq", "envelope"]))


def envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log record decoded, with the reason it cannot become a reading (null if it can)."""
    return ops.decode_records(read_envelope_records(spark, tables_dir)).select(
        "partition", "offset", "record_ts", "sensor_type", "sensor_number", "board_uuid",
        "epoch_ms", "timestamp", "sensor_value", "reason")


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receipt day: messages filtered, rejected by reason and accepted."""
    return reports.ingest_reconciliation(ops.classify_messages(read_device_messages(spark, tables_dir)))


def message_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that landed more than once."""
    return reports.message_redeliveries(read_device_messages(spark, tables_dir))


def envelope_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records whose bytes repeat another record's."""
    return reports.envelope_retries(read_envelope_records(spark, tables_dir))


def envelope_rejects_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected log records per record day and reason."""
    return reports.envelope_rejects_by_day(ops.decode_records(read_envelope_records(spark, tables_dir)))


def envelope_backlog_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and day, envelopes that entered the log over an hour late."""
    return reports.envelope_backlog_lag(ops.envelope_readings(read_envelope_records(spark, tables_dir)))


# Reference SQL (DuckDB) for the jobs above that another engine can state
# exactly, over views named after the tables.

TOPIC_FILTER_SQL = """
SELECT seq, received_at, topic, payload FROM device_messages
WHERE split_part(topic, '/', 1) IN ('sensor', 'state')
"""

TOPIC_PARSE_SQL = """
WITH m AS (
  SELECT DISTINCT seq, topic FROM device_messages
  WHERE split_part(topic, '/', 1) IN ('sensor', 'state')
), s AS (
  SELECT seq, string_split(topic, '/') AS segs FROM m
), p AS (
  SELECT seq, segs, CASE WHEN len(segs) >= 4 THEN string_split(segs[3], '_') END AS parts FROM s
), f AS (
  SELECT seq,
         len(segs) >= 4 AND len(parts) = 2 AS ok,
         parts[1] AS t, parts[2] AS nt, segs[4] AS b
  FROM p
), n AS (
  SELECT seq, ok, t, b,
         CASE WHEN ok AND regexp_full_match(nt, '[0-9]+') AND TRY_CAST(nt AS HUGEINT) <= 2147483647
              THEN CAST(nt AS INTEGER) END AS num
  FROM f
)
SELECT seq,
       CASE WHEN ok THEN t END AS sensor_type,
       num AS sensor_number,
       CASE WHEN ok THEN b END AS board_uuid,
       CASE WHEN NOT ok THEN 'bad_topic'
            WHEN num IS NULL OR t = '' OR b = '' THEN 'missing_field' END AS reason
FROM n
"""

SENSOR_NUMBER_PARSE_SQL = """
WITH s AS (
  SELECT string_split(topic, '/') AS segs FROM device_messages
  WHERE split_part(topic, '/', 1) IN ('sensor', 'state')
), p AS (
  SELECT string_split(segs[3], '_') AS parts FROM s WHERE len(segs) >= 4
)
SELECT DISTINCT parts[2] AS number_text,
       CASE WHEN regexp_full_match(parts[2], '[0-9]+') AND TRY_CAST(parts[2] AS HUGEINT) <= 2147483647
            THEN CAST(parts[2] AS INTEGER) END AS sensor_number
FROM p WHERE len(parts) = 2
"""

RECEIPT_MILLIS_SQL = """
SELECT DISTINCT seq, CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) * 1000 AS timestamp_ms
FROM device_messages
"""

MESSAGE_REDELIVERIES_SQL = """
SELECT seq, count(*) AS copies, any_value(topic) AS topic, any_value(received_at) AS received_at
FROM device_messages GROUP BY seq HAVING count(*) >= 2
"""

INGEST_RECONCILIATION_SQL = """
WITH m AS (
  SELECT seq, any_value(topic) AS topic, any_value(received_at) AS received_at, count(*) AS copies
  FROM device_messages GROUP BY seq
), o AS (
  SELECT m.seq, m.copies, CAST(timezone('UTC', m.received_at) AS DATE) AS day,
         CASE WHEN split_part(m.topic, '/', 1) NOT IN ('sensor', 'state') THEN 'filtered'
              ELSE coalesce(t.reason, 'accepted') END AS outcome
  FROM m LEFT JOIN (""" + TOPIC_PARSE_SQL + """) t ON t.seq = m.seq
)
SELECT day, outcome, count(*) AS messages, sum(copies - 1) AS copy_rows FROM o GROUP BY day, outcome
"""

ENVELOPE_RETRIES_SQL = """
WITH g AS (
  SELECT value, partition, "offset", "timestamp",
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", partition, "offset") AS k,
         count(*) OVER (PARTITION BY value) AS copies,
         max("timestamp") OVER (PARTITION BY value) AS last_record_ts
  FROM envelope_records WHERE value IS NOT NULL
)
SELECT partition AS first_partition, "offset" AS first_offset, copies, last_record_ts
FROM g WHERE k = 1 AND copies >= 2
"""

MESSAGE_SCAN_SQL = """
SELECT seq, received_at, topic, payload FROM device_messages
"""


def _value_sql(text: str) -> str:
    """SQL for the number a reading text reads as (the rule of ``value_normalize``)."""
    low = f"lower({text})"
    trimmed = f"regexp_replace({low}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    dec = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[fd]?"
    hexf = r"([+-]?)0x([0-9a-f]*)\.?([0-9a-f]*)p([+-]?[0-9]+)[fd]?"
    hex_ok = r"[+-]?0x([0-9a-f]+\.?[0-9a-f]*|\.[0-9a-f]+)p[+-]?[0-9]+[fd]?"
    mant = (f"CAST(('0x' || coalesce(nullif(regexp_extract({trimmed}, '{hexf}', 2) || "
            f"regexp_extract({trimmed}, '{hexf}', 3), ''), '0')) AS HUGEINT)")
    scale = (f"CAST(regexp_extract({trimmed}, '{hexf}', 4) AS INTEGER) - "
             f"4 * length(regexp_extract({trimmed}, '{hexf}', 3))")
    sign = f"CASE WHEN regexp_extract({trimmed}, '{hexf}', 1) = '-' THEN -1.0 ELSE 1.0 END"
    return f"""(CASE
  WHEN {text} IS NULL THEN NULL
  WHEN contains({low}, 'on') THEN 1.0
  WHEN contains({low}, 'off') THEN 0.0
  WHEN regexp_full_match({trimmed}, '{dec}') THEN TRY_CAST(regexp_replace({trimmed}, '[fd]$', '') AS DOUBLE)
  WHEN regexp_full_match({trimmed}, '{hex_ok}') THEN
    CASE WHEN {mant} = 0 THEN {sign} * 0.0 ELSE {sign} * CAST({mant} AS DOUBLE) * pow(2.0, {scale}) END
  ELSE 'NaN'::DOUBLE END)"""


# UTF-8 decoding with replacement, in SQL: the hex form of the bytes is cut into
# tokens (a valid sequence, else the longest prefix of one, else one byte) and
# every token that is not a valid sequence becomes U+FFFD (hex EFBFBD).
_UTF8_VALID = ("[0-7][0-9A-F]|(C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
               "|(E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
               "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
               "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]")
_UTF8_PREFIX = ("E0[AB][0-9A-F]|(E[1-9A-C]|E[EF])[89AB][0-9A-F]|ED[89][0-9A-F]"
                "|F0[9AB][0-9A-F]([89AB][0-9A-F])?|F[1-3][89AB][0-9A-F]([89AB][0-9A-F])?"
                "|F48[0-9A-F]([89AB][0-9A-F])?")


def _utf8_sql(blob: str) -> str:
    """SQL for bytes decoded as UTF-8, each maximal invalid subsequence as U+FFFD."""
    token = f"{_UTF8_VALID}|{_UTF8_PREFIX}|[0-9A-F][0-9A-F]"
    repaired = (f"decode(unhex(array_to_string(list_transform(regexp_extract_all(hex({blob}), '{token}'), "
                f"lambda t: CASE WHEN regexp_full_match(t, '{_UTF8_VALID}') THEN t ELSE 'EFBFBD' END), '')))")
    return f"(CASE WHEN {blob} IS NULL THEN NULL WHEN try(decode({blob})) IS NOT NULL THEN decode({blob}) ELSE {repaired} END)"


PAYLOAD_TEXT_SQL = """
SELECT DISTINCT seq, """ + _utf8_sql("payload") + """ AS payload_text FROM device_messages
"""

ENVELOPE_SCAN_SQL = """
SELECT partition, "offset", "timestamp" AS record_ts, """ + _utf8_sql("value") + """ AS value_text
FROM envelope_records
"""


VALUE_NORMALIZE_SQL = """
SELECT payload, """ + _value_sql(_utf8_sql("payload")) + """ AS sensor_value
FROM (SELECT DISTINCT payload FROM device_messages)
"""

MESSAGE_INGEST_SQL = """
WITH m AS (SELECT DISTINCT seq, received_at, payload FROM device_messages)
SELECT t.seq, t.sensor_type, t.sensor_number, t.board_uuid,
       to_timestamp(CAST(floor(epoch_us(m.received_at) / 1000000) AS BIGINT)) AS "timestamp",
       """ + _value_sql(_utf8_sql("m.payload")) + """ AS sensor_value
FROM (""" + TOPIC_PARSE_SQL + """) t JOIN m ON m.seq = t.seq
WHERE t.reason IS NULL
"""




# Envelope decoding in SQL.  A record is one JSON object when it parses, is an
# object, repeats no top-level key, and holds no bare word but true, false and
# null outside its strings (the SQL reader would accept NaN and Infinity).
_RAW = "raw"
_STRINGS_OUT = r"""regexp_replace(regexp_replace(raw, '"(?:[^"\\]|\\.)*"', '', 'g'), 'true|false|null', '', 'g')"""

ENVELOPE_DECODE_SQL = """
WITH e AS (
  SELECT partition, "offset", "timestamp" AS record_ts, """ + _utf8_sql("value") + """ AS raw FROM envelope_records
), j AS (
  SELECT *, coalesce(try(json_valid(raw)) AND try(json_type(raw)) = 'OBJECT'
           AND len(try(json_keys(raw))) = len(list_distinct(try(json_keys(raw))))
           AND NOT regexp_matches(""" + _STRINGS_OUT + """, '[A-DF-Za-df-z]'), false) AS one_object
  FROM e
), f AS (
  SELECT *,
    CASE WHEN one_object THEN try(json_type(raw, '$.sensorType')) END AS t_type,
    CASE WHEN one_object THEN try(json_type(raw, '$.boardUuid')) END AS b_type,
    CASE WHEN one_object THEN try(json_type(raw, '$.sensorNumber')) END AS n_type,
    CASE WHEN one_object THEN try(json_type(raw, '$.timestamp')) END AS ts_type,
    CASE WHEN one_object THEN try(json_type(raw, '$.value')) END AS v_type
  FROM j
), g AS (
  SELECT partition, "offset", record_ts, raw, one_object,
    CASE WHEN t_type = 'VARCHAR' THEN nullif(json_extract_string(raw, '$.sensorType'), '') END AS sensor_type,
    CASE WHEN b_type = 'VARCHAR' THEN nullif(json_extract_string(raw, '$.boardUuid'), '') END AS board_uuid,
    CASE WHEN n_type IN ('BIGINT', 'UBIGINT')
              AND CAST(json_extract(raw, '$.sensorNumber') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract(raw, '$.sensorNumber') AS INTEGER)
         WHEN n_type = 'VARCHAR' AND regexp_full_match(json_extract_string(raw, '$.sensorNumber'), '[0-9]+')
              AND TRY_CAST(json_extract_string(raw, '$.sensorNumber') AS HUGEINT) <= 2147483647
              THEN CAST(json_extract_string(raw, '$.sensorNumber') AS INTEGER) END AS sensor_number,
    CASE WHEN ts_type IN ('BIGINT', 'UBIGINT') AND abs(CAST(json_extract(raw, '$.timestamp') AS HUGEINT)) <= 9223372036854775
              THEN CAST(json_extract(raw, '$.timestamp') AS BIGINT) END AS epoch_ms,
    CASE WHEN v_type = 'VARCHAR' THEN """ + _value_sql("json_extract_string(raw, '$.value')") + """
         WHEN v_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(CAST(json_extract(raw, '$.value') AS VARCHAR) AS DOUBLE)
         END AS sensor_value
  FROM f
)
SELECT partition, "offset", record_ts, raw, sensor_type, sensor_number, board_uuid, epoch_ms,
       timezone('UTC', epoch_ms(epoch_ms)) AS "timestamp", sensor_value,
       CASE WHEN raw IS NULL OR NOT one_object THEN 'bad_json'
            WHEN sensor_type IS NULL OR board_uuid IS NULL OR sensor_number IS NULL OR epoch_ms IS NULL
                 OR sensor_value IS NULL THEN 'missing_field' END AS reason
FROM g
"""

ENVELOPE_DECODE_COLUMNS_SQL = """
SELECT partition, "offset", record_ts, sensor_type, sensor_number, board_uuid, epoch_ms, "timestamp",
       sensor_value, reason
FROM (""" + ENVELOPE_DECODE_SQL + """)
"""

ENVELOPE_INGEST_SQL = """
SELECT partition, "offset", sensor_type, sensor_number, board_uuid, "timestamp", sensor_value, record_ts
FROM (""" + ENVELOPE_DECODE_SQL + """) WHERE reason IS NULL
"""

READING_TIME_SQL = """
SELECT partition, "offset", epoch_ms, "timestamp"
FROM (""" + ENVELOPE_DECODE_SQL + """)
WHERE (reason IS NULL OR reason = 'missing_field') AND epoch_ms IS NOT NULL
"""

STREAM_REJECTS_SQL = """
SELECT partition, "offset", record_ts, raw, reason
FROM (""" + ENVELOPE_DECODE_SQL + """) WHERE reason IS NOT NULL
"""

REJECT_MALFORMED_SQL = """
SELECT 'message' AS source, t.seq, CAST(NULL AS INTEGER) AS partition, CAST(NULL AS BIGINT) AS "offset",
       m.topic AS raw, t.reason
FROM (""" + TOPIC_PARSE_SQL + """) t JOIN (SELECT DISTINCT seq, topic FROM device_messages) m ON m.seq = t.seq
WHERE t.reason IS NOT NULL
UNION ALL
SELECT 'envelope', CAST(NULL AS BIGINT), partition, "offset", raw, reason
FROM (""" + ENVELOPE_DECODE_SQL + """) WHERE reason IS NOT NULL
"""

ENVELOPE_REJECTS_BY_DAY_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', record_ts) AS DATE) AS day, reason FROM (""" + ENVELOPE_DECODE_SQL + """)),
n AS (SELECT day, count(*) AS records FROM d GROUP BY day)
SELECT d.day, d.reason, count(*) AS rejected, any_value(n.records) AS records,
       count(*) / any_value(n.records) AS share
FROM d JOIN n ON n.day = d.day WHERE d.reason IS NOT NULL GROUP BY d.day, d.reason
"""

ENVELOPE_BACKLOG_LAG_SQL = """
WITH r AS (
  SELECT *, epoch_us(record_ts) - epoch_us("timestamp") AS lag FROM (""" + ENVELOPE_INGEST_SQL + """)
)
SELECT sensor_type, sensor_number, board_uuid, CAST(timezone('UTC', "timestamp") AS DATE) AS "date",
       count(*) FILTER (WHERE lag > 3600000000) AS delayed, count(*) AS readings,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM r GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (WHERE lag > 3600000000) > 0
"""
