"""The five-field JSON envelope between the bridge and the stream processor.

``{"sensorType", "sensorNumber", "boardUuid", "timestamp", "value"}`` with the
timestamp in epoch milliseconds.  Decoding uses Spark's variant type, which
keeps each JSON token's type, so a quoted number, a fractional number and a
boolean can be told apart without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.topics import MISSING_FIELD
from sensorlake.functions.values import value_normalize

BAD_JSON = "bad_json"

# Appended after the record as a second array element.  A record is "exactly
# one JSON object" when "[" + record + "\n,<marker>]" parses as a two-element
# array whose first element is an object and whose second is the marker: a
# second object, trailing text or an unclosed string makes the array invalid
# or longer.  The marker is the record's own SHA-256, which no record can hold.

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# Largest epoch-millisecond magnitude whose microseconds still fit a timestamp.
MAX_EPOCH_MS = (2**63 - 1) // 1000


def encode_envelope(sensor_type: Column, sensor_number: Column, board_uuid: Column,
                    timestamp_ms: Column, value: Column) -> Column:
    """JSON text of the envelope; null fields are written as null, not left out."""
    return F.to_json(
        F.struct(
            sensor_type.alias("sensorType"),
            sensor_number.alias("sensorNumber"),
            board_uuid.alias("boardUuid"),
            timestamp_ms.alias("timestamp"),
            value.alias("value"),
        ),
        {"ignoreNullFields": "false"},
    )


def decode_envelopes(df: DataFrame, text_col: str = "raw") -> DataFrame:
    """Add the decoded envelope fields of ``text_col`` to ``df``.

    Added columns: sensor_type, sensor_number, board_uuid, epoch_ms,
    sensor_value and reason.  ``reason`` is ``bad_json`` when the text is
    null or not exactly one JSON object, ``missing_field`` when a required
    field is absent, null or invalid, and null for an accepted record.
    Fields are matched by exact name and unknown fields are ignored:

    * sensorType, boardUuid: non-empty JSON strings, kept as given;
    * sensorNumber: a JSON integer within int range, or a string of ASCII
      digits within int range;
    * timestamp: a JSON integer, epoch milliseconds;
    * value: a JSON string (read by ``value_normalize``) or a JSON number.

    The work is staged in separate projections so that the JSON is parsed
    once per record and each field's type is derived once.
    """
    text = F.col(text_col)
    staged = df.withColumn("_mark", F.sha2(text, 256))
    wrapped = F.concat(F.lit("["), text, F.lit("\n,\""), F.col("_mark"), F.lit("\"]"))
    staged = staged.withColumn("_env", F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>"))
    obj = F.get(F.col("_env"), 0)
    staged = staged.withColumn("_one", F.coalesce(
        (F.size("_env") == 2)
        & (F.try_variant_get(F.get(F.col("_env"), 1), "$", "string") == F.col("_mark"))
        & F.schema_of_variant(obj).startswith("OBJECT"), F.lit(False)))
    fields = {"sensorType": "_ft", "boardUuid": "_fb", "sensorNumber": "_fn",
              "timestamp": "_fts", "value": "_fv"}
    staged = staged.select("*", *[F.try_variant_get(obj, f"$.{k}", "variant").alias(v)
                                  for k, v in fields.items()])
    staged = staged.select("*", *[F.schema_of_variant(F.col(v)).alias(v + "_t") for v in fields.values()])

    def as_string(c):
        return F.try_variant_get(F.col(c), "$", "string")

    def non_empty_string(c):
        value = F.when(F.col(c + "_t") == "STRING", as_string(c))
        return F.when(value != "", value)

    number_long = F.try_variant_get(F.col("_fn"), "$", "bigint")
    number = (
        F.when((F.col("_fn_t") == "BIGINT") & number_long.between(INT_MIN, INT_MAX),
               number_long.cast("int"))
        .when((F.col("_fn_t") == "STRING") & as_string("_fn").rlike(r"^[0-9]+\z"),
              as_string("_fn").try_cast("int"))
    )
    ts_long = F.try_variant_get(F.col("_fts"), "$", "bigint")
    epoch_ms = F.when((F.col("_fts_t") == "BIGINT") & (F.abs(ts_long) <= F.lit(MAX_EPOCH_MS)), ts_long)
    value_t = F.col("_fv_t")
    is_number = (value_t == "BIGINT") | (value_t == "DOUBLE") | value_t.startswith("DECIMAL")
    sensor_value = (
        F.when(value_t == "STRING", value_normalize(as_string("_fv")))
        .when(is_number, F.try_variant_get(F.col("_fv"), "$", "double"))
    )
    staged = staged.select(
        "*",
        non_empty_string("_ft").alias("sensor_type"),
        number.alias("sensor_number"),
        non_empty_string("_fb").alias("board_uuid"),
        epoch_ms.alias("epoch_ms"),
        sensor_value.alias("sensor_value"),
    )
    complete = F.coalesce(
        F.col("sensor_type").isNotNull() & F.col("board_uuid").isNotNull()
        & F.col("sensor_number").isNotNull() & F.col("epoch_ms").isNotNull()
        & F.col("sensor_value").isNotNull(), F.lit(False))
    reason = (
        F.when(text.isNull() | ~F.col("_one"), F.lit(BAD_JSON))
        .when(~complete, F.lit(MISSING_FIELD))
    )
    helper = ["_mark", "_env", "_one", *fields.values(), *[v + "_t" for v in fields.values()]]
    return staged.withColumn("reason", reason).drop(*helper)
