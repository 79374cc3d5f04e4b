"""Row-by-row models of the decoding, window and user-totals rules, used as test oracles.

They walk the messages one at a time in plain Python, the way a single-threaded stream processor
would, so they share no code or plan with the Spark operators they check.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone
from decimal import Decimal

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")
FLOAT_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
EPOCH_TS = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _no_constants(token):
    raise ValueError(token)


def load_object(text):
    """One JSON object with only white space after it, else None."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict) or not text.lstrip(" \t\n\r").startswith("{"):
        return None
    return obj


def to_int(v, allow_bool=True):
    if isinstance(v, bool):
        return int(v) if allow_bool else None
    if isinstance(v, int):
        out = v
    elif isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        out = int(v)
    elif isinstance(v, str):
        if not INT_TEXT.match(v):
            return None
        out = int(v)
    else:
        return None
    return out if -2**31 <= out < 2**31 else None


def to_float(v, allow_bool=True):
    if isinstance(v, bool):
        return float(v) if allow_bool else None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and FLOAT_TEXT.match(v):
        return float(v)
    return None


def to_text(v):
    if v is None:
        return "None"
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def iso_ms(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    t = text if text.endswith("Z") or re.search(r"[+-]\d{2}:\d{2}$", text) else text + "Z"
    t = t.replace("Z", "+00:00")
    try:
        dt = datetime.fromisoformat(t)
    except ValueError:
        return None
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return micros // 1000


def ms_iso(ms):
    day, rem = divmod(ms, 86_400_000)
    d = datetime.fromtimestamp(day * 86_400, tz=timezone.utc).date()
    hh, rem = divmod(rem, 3_600_000)
    mi, rem = divmod(rem, 60_000)
    ss, milli = divmod(rem, 1000)
    frac = "" if milli == 0 else f".{milli:03d}000"
    return f"{d.isoformat()}T{hh:02d}:{mi:02d}:{ss:02d}{frac}Z"


def micros(ts):
    """Epoch microseconds of a datetime (naive = UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def decode_activity(rows):
    """rows: dicts with partition, offset, timestamp, value (bytes)."""
    out = []
    for r in rows:
        text = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
        obj = load_object(text)
        if obj is None or any(k not in obj for k in ("event_id", "user_id", "event_type", "event_time")):
            continue
        uid = to_int(obj["user_id"])
        if uid is None:
            continue
        et = to_text(obj["event_time"])
        ms = iso_ms(et)
        if ms is None:
            continue
        out.append(dict(partition=r["partition"], offset=r["offset"], ts_us=micros(r["timestamp"]),
                        arrival_ms=micros(r["timestamp"]) // 1000, event_id=to_text(obj["event_id"]),
                        user_id=uid, event_type=to_text(obj["event_type"]), event_time=et, event_ms=ms))
    return out


def decode_values(rows):
    out = []
    for r in rows:
        text = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
        obj = load_object(text)
        if obj is None or any(k not in obj for k in ("userId", "eventType", "value", "timestamp")):
            continue
        uid, val = to_int(obj["userId"]), to_float(obj["value"])
        if uid is None or val is None:
            continue
        out.append(dict(partition=r["partition"], offset=r["offset"], clock_ms=micros(r["timestamp"]) // 1000,
                        user_id=uid, event_type=to_text(obj["eventType"]), value=val,
                        payload_time=to_text(obj["timestamp"])))
    return out


def decode_rules(rows):
    out = []
    for r in rows:
        text = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
        obj = load_object(text)
        if obj is None or "blockedUser" not in obj:
            continue
        uid = to_int(obj["blockedUser"])
        if uid is None:
            continue
        out.append(dict(partition=r["partition"], offset=r["offset"], clock_ms=micros(r["timestamp"]) // 1000,
                        blocked_user=uid))
    return out


def window_model(events, size=60_000, bound=10_000, lateness=120_000):
    """Walk decoded events in arrival order.  Returns (per-event facts, firings)."""
    order = sorted(events, key=lambda e: (e["ts_us"], e["partition"], e["offset"]))
    max_seen = None
    on_time = {}
    late = {}
    fired = set()
    firings = []
    facts = []
    for rank, e in enumerate(order, start=1):
        wm_before = None if max_seen is None else max_seen - bound - 1
        start = e["event_ms"] - (e["event_ms"] % size)
        end = start + size
        if wm_before is None or wm_before < end - 1:
            cls = "on_time"
            on_time[start] = on_time.get(start, 0) + 1
        elif wm_before < end - 1 + lateness:
            cls = "late"
        else:
            cls = "dropped"
        max_seen = e["event_ms"] if max_seen is None else max(max_seen, e["event_ms"])
        wm_after = max_seen - bound - 1
        if cls == "late":
            late[start] = late.get(start, 0) + 1
            firings.append((start, late[start], "late", on_time.get(start, 0) + late[start], wm_after))
        for s in sorted(on_time):
            if s not in fired and wm_after >= s + size - 1:
                fired.add(s)
                firings.append((s, 0, "on_time", on_time[s], wm_after))
        facts.append(dict(e, arrival_rank=rank, watermark_before=wm_before, watermark_after=wm_after,
                          window_start_ms=start, cls=cls))
    return facts, firings


def totals_model(events, rules, ttl=10_000, interval=5_000):
    """Walk each user's rules, ticks and events by clock (ties: rule, tick, events by
    partition and offset).  Returns log rows as tuples
    (kind, user_id, clock_ms, partition, offset, values_count, current_sum_cents)."""
    from collections import defaultdict
    per_user = defaultdict(list)
    for r in rules:
        per_user[r["blocked_user"]].append((r["clock_ms"], 0, r["partition"], r["offset"], r))
    for e in events:
        per_user[e["user_id"]].append((e["clock_ms"], 2, e["partition"], e["offset"], e))
    log = []
    for user, items in per_user.items():
        items.sort(key=lambda x: x[:4])
        blocked_at = None
        values = []
        tick = None
        i = 0

        def fire_until(limit, inclusive):
            nonlocal tick, values
            while tick is not None and (tick < limit or (inclusive and tick == limit)):
                t = tick
                if blocked_at is not None and blocked_at <= t:
                    tick = None
                    values = []
                    return
                live = [(w, v) for (w, v) in values if t - ttl < w < t]
                if not live:
                    tick = None
                    return
                log.append(("snapshot", user, t, None, None, len(live), sum(_cents(v) for _, v in live)))
                tick = t + interval

        while i < len(items):
            clock, kind, part, off, row = items[i]
            fire_until(clock, inclusive=(kind == 2))
            if kind == 0:
                if blocked_at is None:
                    blocked_at = clock
                log.append(("rule", user, clock, part, off, None, None))
            else:
                if blocked_at is not None and blocked_at <= clock:
                    log.append(("ignored", user, clock, part, off, None, None))
                else:
                    values.append((clock, row["value"]))
                    live = [(w, v) for (w, v) in values if clock - w < ttl]
                    log.append(("event", user, clock, part, off, len(live), sum(_cents(v) for _, v in live)))
                    if tick is None:
                        t = ((clock + interval) // 1000) * 1000
                        if t <= clock:
                            t += 1000
                        tick = t
            i += 1
        fire_until(float("inf"), inclusive=True)
    return log


def _cents(v):
    return int((Decimal(repr(v)) * 100).to_integral_value())


RETAIL_FIELDS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
                 "customer_id", "country"]
MISSING = {"NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>"}


def csv_scan(rows):
    """rows: dicts with file_name, line_no, raw (bytes)."""
    import csv
    out = []
    for r in rows:
        text = bytes(r["raw"]).decode("latin-1")
        if text.endswith("\r"):
            text = text[:-1]
        if r["line_no"] == 1 or text == "":
            continue
        fields = next(csv.reader([text], quotechar='"', doublequote=True))
        fields = (fields + [None] * 8)[:8]
        rec = {n: (None if f in ("", None) else f) for n, f in zip(RETAIL_FIELDS, fields)}
        out.append(dict(file_name=r["file_name"], line_no=r["line_no"], **rec))
    return out


def csv_typing(scanned):
    out = []
    for r in scanned:
        t = dict(r)
        t["description"] = None if r["description"] is None or r["description"] in MISSING else r["description"]
        t["quantity"] = int(r["quantity"].strip()) if r["quantity"] is not None else None
        t["unit_price"] = float(r["unit_price"]) if r["unit_price"] is not None else None
        c = r["customer_id"]
        t["customer_id"] = None if c is None or c in MISSING else int(Decimal(c.strip()))
        out.append(t)
    return out


def lenient_retail(rows):
    out = []
    for r in rows:
        if r["value"] is None:
            continue
        text = bytes(r["value"]).decode("utf-8", "replace")
        try:
            obj = json.JSONDecoder(parse_constant=_no_constants).raw_decode(text.lstrip(" \t\n\r"))[0]
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue

        def text_of(k):
            v = obj.get(k)
            if v is None:
                return None
            if isinstance(v, bool):
                return "true" if v else "false"
            return v if isinstance(v, str) else json.dumps(v)

        def int_of(k):
            v = obj.get(k)
            return None if v is None else to_int(v, allow_bool=False)

        def float_of(k):
            v = obj.get(k)
            return None if v is None else to_float(v, allow_bool=False)

        out.append(dict(partition=r["partition"], offset=r["offset"], invoice_no=text_of("invoice_no"),
                        stock_code=text_of("stock_code"), description=text_of("description"),
                        quantity=int_of("quantity"), invoice_date=text_of("invoice_date"),
                        unit_price=float_of("unit_price"), customer_id=int_of("customer_id"),
                        country=text_of("country")))
    return out
