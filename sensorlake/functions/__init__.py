"""Column expressions: the per-row rules of the dataflow, all JVM-side.

Each function takes and returns ``pyspark.sql.Column`` objects, so the rules
compose into any DataFrame, batch or streaming, and stay inside whole-stage
code generation.
"""

from sensorlake.functions.envelopes import decode_envelopes, encode_envelope
from sensorlake.functions.times import (
    date_to_time,
    reading_time,
    receipt_millis,
    utc_date,
    whole_second,
    window_end,
    window_start,
)
from sensorlake.functions.topics import parse_topic, sensor_number_parse, topic_root
from sensorlake.functions.values import (
    payload_text,
    stats_narrow,
    stats_widen,
    threshold_status,
    value_normalize,
)

__all__ = [
    "date_to_time", "decode_envelopes", "encode_envelope", "parse_topic",
    "payload_text", "reading_time", "receipt_millis", "sensor_number_parse",
    "stats_narrow", "stats_widen", "threshold_status", "topic_root",
    "utc_date", "value_normalize", "whole_second", "window_end", "window_start",
]
