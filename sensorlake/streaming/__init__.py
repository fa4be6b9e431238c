"""Structured Streaming jobs over landed messages and the envelope log."""
from sensorlake.streaming.watermark import run_windowed_statistics, windowed_statistics

__all__ = ["run_windowed_statistics", "windowed_statistics"]
