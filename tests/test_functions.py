"""Per-row rules on hand-built rows, odd ones included."""

import math

from pyspark.sql import functions as F

from sensorlake.functions import (
    date_to_time,
    parse_topic,
    payload_text,
    receipt_millis,
    sensor_number_parse,
    stats_narrow,
    stats_widen,
    threshold_status,
    utc_date,
    value_normalize,
    window_start,
)
from sensorlake.functions.envelopes import decode_envelopes, encode_envelope
from tests import model
from tests.conftest import utc

TOPICS = [
    ("sensor/x/humidity_1/B1", ("humidity", 1, "B1", None)),
    ("state/x/rain_2/B1", ("rain", 2, "B1", None)),
    ("sensor//humidity_007/B1/extra", ("humidity", 7, "B1", None)),
    ("sensor/x/humidity_a/B1", ("humidity", None, "B1", "missing_field")),
    ("sensor/x/humidity_-1/B1", ("humidity", None, "B1", "missing_field")),
    ("sensor/x/humidity_99999999999/B1", ("humidity", None, "B1", "missing_field")),
    ("sensor/x/humidity_１/B1", ("humidity", None, "B1", "missing_field")),
    ("sensor/x/_1/B1", ("", 1, "B1", "missing_field")),
    ("sensor/x/humidity_1/", ("humidity", 1, "", "missing_field")),
    ("sensor/x/humidity/B1", (None, None, None, "bad_topic")),
    ("sensor/x/soil_moisture_1/B1", (None, None, None, "bad_topic")),
    ("sensor/x/humidity_1", (None, None, None, "bad_topic")),
    ("sensor/x/humidity_1/A_1", ("humidity", 1, "A_1", None)),
    ("sensor/x/humidity_1\n/B1", ("humidity", None, "B1", "missing_field")),
]


def test_topic_parse_golden(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOPICS], "topic string")
    got = df.select("topic", parse_topic(F.col("topic")).alias("p")).collect()
    for row, (_, want) in zip(got, TOPICS):
        p = row.p
        assert (p.sensor_type, p.sensor_number, p.board_uuid, p.reason) == want, row.topic


def test_number_parse(spark):
    texts = ["007", "7", "", "-1", "+1", "a", " 1", "١", "2147483647", "2147483648", "1\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(sensor_number_parse(F.col("t")).alias("n")).collect()]
    assert got == [7, 7, None, None, None, None, None, None, 2147483647, None, None]


VALUES = ["21.5", " 21.5 ", "-4", "1E3", ".5", "72F", "0x1p3", "ON", "pump on", "None",
          "connection lost", "on/off", "OFF", "offline", "", "true", "21,5", "1_000", "0x10",
          "NaN", "Infinity", "inf", "1e999", "-1e999", "21.5\n", "21.5\\n", "+7.25", "1d",
          "0x1.8p1", "２１", "21.5°C", "  ", "1.", "-0x1p-2"]


def test_value_normalize_matches_model(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "t string")
    got = [r.v for r in df.select(value_normalize(F.col("t")).alias("v")).collect()]
    for text, g in zip(VALUES, got):
        want = model.normalize(text)
        assert (math.isnan(g) and math.isnan(want)) or g == want, (text, g, want)


def test_payload_text_replaces_invalid_bytes(spark):
    payloads = [b"\xff\xfe21", b"21.5", b"", b"a\xe2\x82b", b"\xed\xa0\x80x", b"21\n"]
    df = spark.createDataFrame([(p,) for p in payloads], "p binary")
    got = [r.t for r in df.select(payload_text(F.col("p")).alias("t")).collect()]
    assert got == [p.decode("utf-8", errors="replace") for p in payloads]
    assert got[0] == "��21"


def test_times_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(utc(2024, 1, 1, 0, 0, 0, 900000),), (utc(2024, 1, 1, 23, 59, 59),)],
                                   "ts timestamp")
        got = df.select(utc_date("ts").alias("d"), receipt_millis(F.col("ts")).alias("ms"),
                        F.unix_micros(window_start(F.col("ts"))).alias("w"),
                        F.unix_micros(date_to_time(utc_date(F.col("ts")))).alias("m")).collect()
        assert [str(r.d) for r in got] == ["2024-01-01", "2024-01-01"]
        assert got[0].ms == 1704067200000
        assert got[0].w == got[1].w == got[0].m == 1704067200 * 10**6
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_narrow_widen_threshold(spark):
    df = spark.createDataFrame([(16777217.0,), (21.1,), (1e300,), (float("nan"),), (90.0,), (-math.inf,)], "v double")
    got = df.select(stats_narrow(F.col("v")).alias("f"),
                    stats_widen(stats_narrow(F.col("v"))).alias("w"),
                    threshold_status(F.col("v")).alias("s")).collect()
    assert got[0].f == 16777216.0
    assert got[1].w == 21.100000381469727
    assert got[2].f == math.inf
    assert [r.s for r in got] == ["red", "green", "red", None, "red", "green"]


ENVELOPES = [
    # Envelopes are made up for the test; they follow the five-field layout.
    ('{"sensorType": "humidity", "sensorNumber": 1, "boardUuid": "B1", "timestamp": 1704110400000, "value": "21.5"}', None),
    ('{"sensorType":"humidity","sensorNumber":"1","boardUuid":"B1","timestamp":1704110400000,"value":21.5}', None),
    ('{"value":"1","timestamp":1704110400000,"boardUuid":"B1","sensorNumber":1,"sensorType":"h","rssi":-7}', None),
    ('{"sensorType":"h","sensorNumber":null,"boardUuid":"B1","timestamp":1,"value":"1"}', "missing_field"),
    ('{"sensorType":"h","sensorNumber":1.5,"boardUuid":"B1","timestamp":1,"value":"1"}', "missing_field"),
    ('{"sensorType":"h","sensorNumber":99999999999,"boardUuid":"B1","timestamp":1,"value":"1"}', "missing_field"),
    ('{"sensorType":"","sensorNumber":1,"boardUuid":"B1","timestamp":1,"value":"1"}', "missing_field"),
    ('{"sensorType":"h","sensorNumber":1,"boardUuid":"B1","timestamp":"1","value":"1"}', "missing_field"),
    ('{"sensorType":"h","sensorNumber":1,"boardUuid":"B1","timestamp":1,"value":true}', "missing_field"),
    ('{"sensorType":"h","sensorNumber":1,"boardUuid":"B1","timestamp":1}', "missing_field"),
    ("{oops", "bad_json"), ("null", "bad_json"), ("", "bad_json"), ("[]", "bad_json"),
    ("{'sensorType':'h'}", "bad_json"), ('{"a":1}{"b":2}', "bad_json"), ('{"a":1}}', "bad_json"),
    ('{"a":1},{"b":2}', "bad_json"), ('{"a":"x\x01"}', "bad_json"), ('{"sensorType":"h"', "bad_json"),
    (None, "bad_json"),
]


def test_envelope_decode_golden(spark):
    df = spark.createDataFrame([(t,) for t, _ in ENVELOPES], "raw string")
    got = decode_envelopes(df, "raw").collect()
    for row, (text, want) in zip(got, ENVELOPES):
        assert row.reason == want, text
        model_reason = model.decode_envelope(None if text is None else text.encode())[0]
        assert model_reason == want, text
    first = got[0]
    assert (first.sensor_type, first.sensor_number, first.board_uuid, first.epoch_ms, first.sensor_value) == \
        ("humidity", 1, "B1", 1704110400000, 21.5)
    assert got[1].sensor_value == 21.5 and got[1].sensor_number == 1


def test_envelope_round_trip(spark):
    df = spark.createDataFrame([("humidity", 1, "B1", 1704110400000, "21.5"), ("rain", None, "B_2", 5, "on")],
                               "t string, n int, b string, ms bigint, v string")
    enc = df.select(encode_envelope(F.col("t"), F.col("n"), F.col("b"), F.col("ms"), F.col("v")).alias("raw"))
    texts = [r.raw for r in enc.collect()]
    assert '"sensorNumber":null' in texts[1]
    dec = decode_envelopes(enc, "raw").collect()
    assert dec[0].reason is None and dec[0].sensor_type == "humidity" and dec[0].epoch_ms == 1704110400000
    assert dec[1].reason == "missing_field"


def test_value_normalize_random_texts_match_model(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as hs
    alphabet = "0123456789.eExXpPfFdD+- _,\n\tnoONfia٣"
    texts = hs.lists(hs.text(alphabet=alphabet, max_size=12), min_size=1, max_size=300)

    @settings(max_examples=10, deadline=None)
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "t string")
        got = [r.v for r in df.select(value_normalize(F.col("t")).alias("v")).collect()]
        for text, g in zip(batch, got):
            want = model.normalize(text)
            assert (math.isnan(g) and math.isnan(want)) or g == want, (text, g, want)
    check()


def test_topic_parse_random_topics_match_model(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as hs
    topics = hs.lists(hs.text(alphabet="//__ab1 0é٣", max_size=16), min_size=1, max_size=300)

    @settings(max_examples=10, deadline=None)
    @given(topics)
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "topic string")
        got = df.select(parse_topic(F.col("topic")).alias("p")).collect()
        for topic, row in zip(batch, got):
            t, _, n, b, reason = model.parse_topic(topic)
            assert (row.p.sensor_type, row.p.sensor_number, row.p.board_uuid, row.p.reason) == (t, n, b, reason), topic
    check()


def test_text_after_an_envelope_is_never_accepted(spark):
    from sensorlake.functions.envelopes import decode_envelopes
    # Made-up records: a valid envelope, then the same with text that imitates an end.
    good = '{"sensorType": "t", "sensorNumber": 1, "boardUuid": "b", "timestamp": 1, "value": "1"}'
    texts = [good, good + ',"\\u0000"] trailing', good + '] [', good + ' ' + good]
    rows = decode_envelopes(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")).orderBy("i").collect()
    assert [r.reason for r in rows] == [None, "bad_json", "bad_json", "bad_json"]
