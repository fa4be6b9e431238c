"""A slow, obvious Python model of the job rules, row by row.

Tests run the Spark jobs and this model over the same small tables and
compare.  Nothing here is shared with the library: the rules are written out
again from their definitions.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from fractions import Fraction

UTC = dt.timezone.utc
ROOTS = ("sensor", "state")
INT_MAX = 2**31 - 1

_DEC = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?"
_HEX = r"0x(?:[0-9a-f]+\.?[0-9a-f]*|\.[0-9a-f]+)p[+-]?[0-9]+"
_JAVA_FLOAT = re.compile(rf"[+-]?(?:{_DEC}|{_HEX})[fd]?")


def parse_number(text: str):
    if re.fullmatch(r"[0-9]+", text) and int(text) <= INT_MAX:
        return int(text)
    return None


def parse_topic(topic: str):
    """(sensor_type, number_text, sensor_number, board, reason)."""
    segs = topic.split("/")
    if len(segs) < 4:
        return None, None, None, None, "bad_topic"
    parts = segs[2].split("_")
    if len(parts) != 2:
        return None, None, None, None, "bad_topic"
    t, nt, board = parts[0], parts[1], segs[3]
    n = parse_number(nt)
    reason = "missing_field" if (n is None or t == "" or board == "") else None
    return t, nt, n, board, reason


def root_ok(topic: str) -> bool:
    return topic.split("/", 1)[0] in ROOTS


def text_of(payload: bytes) -> str:
    return bytes(payload).decode("utf-8", errors="replace")


def normalize(text: str) -> float:
    low = text.lower()
    if "on" in low:
        return 1.0
    if "off" in low:
        return 0.0
    s = low.strip("".join(chr(c) for c in range(0x21)))
    if not _JAVA_FLOAT.fullmatch(s):
        return math.nan
    # The exponent of a hexadecimal literal is decimal, so a final f or d is
    # always the optional type suffix.
    body = s[:-1] if s[-1] in "fd" else s
    if "0x" in body:
        try:
            return float.fromhex(body)
        except OverflowError:
            return -math.inf if body.startswith("-") else math.inf
    return float(body)


def second_floor(ts: dt.datetime) -> dt.datetime:
    return ts.replace(microsecond=0)


def message_readings(rows):
    """rows: dicts of device_messages; returns {seq: reading dict}."""
    out = {}
    for r in rows:
        if not root_ok(r["topic"]):
            continue
        t, _, n, b, reason = parse_topic(r["topic"])
        if reason:
            continue
        out[r["seq"]] = dict(seq=r["seq"], sensor_type=t, sensor_number=n, board_uuid=b,
                             timestamp=second_floor(r["received_at"]),
                             sensor_value=normalize(text_of(r["payload"])))
    return out


def outcome(topic: str) -> str:
    if not root_ok(topic):
        return "filtered"
    return parse_topic(topic)[4] or "accepted"


def _reject_constant(name):
    raise ValueError(name)


def decode_envelope(value):
    """(reason, fields dict)."""
    if value is None:
        return "bad_json", None
    text = text_of(value)

    def pairs(kv):
        keys = [k for k, _ in kv]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(kv)
    try:
        obj = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=pairs,
                         parse_float=lambda s: ("num", s), parse_int=lambda s: ("int", s))
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None

    def string(key):
        v = obj.get(key)
        return v if isinstance(v, str) and v != "" else None
    t, b = string("sensorType"), string("boardUuid")
    n = obj.get("sensorNumber")
    if isinstance(n, tuple) and n[0] == "int" and -(2**31) <= int(n[1]) <= INT_MAX:
        n = int(n[1])
    elif isinstance(n, str):
        n = parse_number(n)
    else:
        n = None
    ts = obj.get("timestamp")
    ts = int(ts[1]) if isinstance(ts, tuple) and ts[0] == "int" and abs(int(ts[1])) < 2**63 // 1000 else None
    v = obj.get("value")
    if isinstance(v, str):
        v = normalize(v)
    elif isinstance(v, tuple):
        v = float(v[1])
    else:
        v = None
    if None in (t, b, n, ts, v):
        return "missing_field", dict(epoch_ms=ts)
    return None, dict(sensor_type=t, sensor_number=n, board_uuid=b, epoch_ms=ts, sensor_value=v)


def envelope_readings(rows):
    out = []
    for r in rows:
        reason, f = decode_envelope(r["value"])
        if reason is None:
            ts = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=f["epoch_ms"])
            out.append(dict(f, partition=r["partition"], offset=r["offset"], timestamp=ts,
                            record_ts=r["timestamp"]))
    return out


def nan_last_key(v: float):
    return (1, 0.0) if math.isnan(v) else (0, v)


def stats(values):
    vals = sorted(values, key=nan_last_key)
    n = len(vals)
    if any(math.isnan(v) for v in vals) or (math.inf in vals and -math.inf in vals):
        mean = math.nan
    else:
        try:
            mean = math.fsum(vals) / n
        except OverflowError:  # the exact sum leaves the double range
            mean = sum(vals) / n
    lo, hi = vals[(n + 1) // 2 - 1], vals[n // 2]
    if lo == hi or (math.isnan(lo) and math.isnan(hi)):
        median = lo
    elif math.isfinite(lo) and math.isfinite(hi):
        median = float((Fraction(lo) + Fraction(hi)) / 2)  # the exact mean, rounded once
    else:
        median = (lo + hi) / 2
    return vals[0], vals[-1], mean, median


def daily_stats(readings, time_key="timestamp"):
    groups = {}
    for r in readings:
        key = (r["sensor_type"], r["sensor_number"], r["board_uuid"], r[time_key].astimezone(UTC).date())
        groups.setdefault(key, []).append(r["sensor_value"])
    return {k: stats(v) for k, v in groups.items()}


def late_flags(readings, order_key):
    """{id: late} by walking the readings in arrival order."""
    ordered = sorted(readings, key=order_key)
    clock = None
    out = {}
    for r in ordered:
        day_end = dt.datetime.combine(r["timestamp"].astimezone(UTC).date() + dt.timedelta(days=1),
                                      dt.time(), UTC)
        out[id(r)] = clock is not None and day_end <= clock - dt.timedelta(hours=1)
        clock = r["timestamp"] if clock is None else max(clock, r["timestamp"])
    return out
