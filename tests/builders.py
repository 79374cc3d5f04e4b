"""Small envelope tables built inside tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from riverbed.sources.topics import ENVELOPE_SCHEMA

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def ts(ms: int, micros: int = 0) -> datetime:
    return EPOCH + timedelta(milliseconds=ms, microseconds=micros)


def envelopes(spark, values, topic="t", clocks=None, partition=0, keys=None):
    """One message per value (str, bytes, dict or None), offsets 0..n-1, clocks in ms."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v)
        if isinstance(v, str):
            v = v.encode("utf-8")
        clock = clocks[i] if clocks is not None else 1_000 * i
        key = None if keys is None else keys[i].encode("utf-8")
        rows.append((key, v, topic, partition, i, ts(clock)))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def activity(event_ms: int, user: int = 1, event_id: str = "e") -> dict:
    """An activity event whose event_time is the UTC text of ``event_ms``."""
    t = ts(event_ms)
    text = t.strftime("%Y-%m-%dT%H:%M:%S") + f".{t.microsecond // 1000:03d}Z"
    return {"event_id": event_id, "user_id": user, "event_type": "view_product", "event_time": text}


def value_event(user: int, value: float, payload: str = "p") -> dict:
    return {"userId": user, "eventType": "view_product", "value": value, "timestamp": payload}
