"""Plain-Python versions of the decoding rules, used as test oracles.

They follow the rules literally, row by row, with the standard ``json``
module, and run only on the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
TOPIC = re.compile(r"^plant1/([^/]*/)?(temp|vib)$")


def accepted_topic(topic):
    return topic is not None and "\n" not in topic and TOPIC.match(topic) is not None


def parse_payload(payload: bytes):
    """('not_utf8'|'not_json'|'ok', value)."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        return "ok", json.loads(text)
    except ValueError:
        return "not_json", None


def parse_ts(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    if not re.search(r"(Z|[+-]\d{2}:\d{2})$", text):
        text = text + "Z"
    text = text.replace("Z", "+00:00")
    m = re.match(r"^(.*?)(\.\d+)?([+-]\d{2}:\d{2})$", text)
    base, frac, zone = m.group(1), m.group(2), m.group(3)
    if frac:
        frac = (frac + "000000")[:7]
    try:
        t = dt.datetime.fromisoformat(base + (frac or "") + zone)
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def decode(payload: bytes):
    """(machine_id, value, ts, sensor_type) following the decoding rules."""
    status, obj = parse_payload(payload)
    if status != "ok" or not isinstance(obj, dict):
        return None, None, None, None
    mid = obj.get("machine_id")
    mid = mid if isinstance(mid, str) else None
    val = obj.get("valeur")
    val = float(val) if isinstance(val, (int, float)) and not isinstance(val, bool) else None
    ts = parse_ts(obj.get("timestamp"))
    st = obj.get("type_capteur")
    st = st if isinstance(st, str) else None
    return mid, val, ts, st


RANGES = {"temperature": (30.0, 150.0), "vibration": (0.0, 5.0)}


def valid(st, val):
    if st not in RANGES or val is None or math.isnan(val):
        return False
    lo, hi = RANGES[st]
    return lo <= val <= hi


def outcome(topic, payload):
    if not accepted_topic(topic):
        return "bad_topic"
    status, obj = parse_payload(payload)
    if status != "ok":
        return "malformed"
    if not isinstance(obj, dict):
        return "not_object"
    mid, val, ts, st = decode(payload)
    if st not in RANGES:
        return "unknown_type"
    if val is None or math.isnan(val):
        return "no_value"
    if not valid(st, val):
        return "out_of_range"
    return "accepted_no_time" if ts is None else "accepted"
