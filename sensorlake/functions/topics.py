"""Topic rules: which messages are readings, and which sensor sent them.

A topic looks like ``<root>/<site>/<type>_<number>/<board>[/...]``.  Only the
roots ``sensor`` and ``state`` carry readings; both are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.settings import ACCEPTED_ROOTS

BAD_TOPIC = "bad_topic"
MISSING_FIELD = "missing_field"


def topic_root(topic: Column) -> Column:
    """Text before the first '/', or the whole topic when it has none."""
    return F.substring_index(topic, "/", 1)


def is_accepted_root(topic: Column, roots=ACCEPTED_ROOTS) -> Column:
    """True when the root equals one of ``roots`` exactly (case and spaces kept)."""
    return topic_root(topic).isin(list(roots))


def sensor_number_parse(text: Column) -> Column:
    """One or more ASCII digits within int range give the number, else null.

    Leading zeros are allowed ('007' is 7); signs, spaces and non-ASCII digits
    give null.  ``\\z`` anchors at the true end, so a trailing newline fails.
    """
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def parse_topic(topic: Column) -> Column:
    """Parse a topic into ``struct<sensor_type, number_text, sensor_number,
    board_uuid, reason>``.

    Fewer than four '/'-segments, or a third segment that does not split on
    '_' into exactly two parts, is ``bad_topic`` (and the parsed fields are
    null).  A null number, or an empty type or board, is ``missing_field``.
    Later segments are ignored.  Nothing is trimmed or case-folded.
    """
    segments = F.split(topic, "/")
    parts = F.split(F.get(segments, 2), "_")
    well_formed = (F.size(segments) >= 4) & (F.size(parts) == 2)
    sensor_type = F.when(well_formed, F.get(parts, 0))
    number_text = F.when(well_formed, F.get(parts, 1))
    board = F.when(well_formed, F.get(segments, 3))
    number = sensor_number_parse(number_text)
    reason = (
        F.when(~well_formed, F.lit(BAD_TOPIC))
        .when(number.isNull() | (sensor_type == "") | (board == ""), F.lit(MISSING_FIELD))
    )
    return F.struct(
        sensor_type.alias("sensor_type"),
        number_text.alias("number_text"),
        number.alias("sensor_number"),
        board.alias("board_uuid"),
        reason.alias("reason"),
    )
