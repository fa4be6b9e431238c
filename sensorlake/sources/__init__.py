"""Sources: the landed tables, read in batch or as streams with declared schemas."""

from sensorlake.sources.log import publish_envelopes, read_envelope_log
from sensorlake.sources.tables import (
    read_device_messages,
    read_envelope_records,
    read_panel_requests,
    read_sensor_readings,
    read_sensor_statistics,
    table_path,
)

__all__ = [
    "publish_envelopes", "read_envelope_log", "read_device_messages", "read_envelope_records", "read_panel_requests",
    "read_sensor_readings", "read_sensor_statistics", "table_path",
]
