"""Strict decoders of the JSON event topics, and the quarantine of what they drop.

Each decoder keeps a message only when its value is exactly one JSON object holding every
required key and every key converts; anything else yields no row.  ``rejects`` returns the
complement with the first failed check, so decoded rows and rejects together are all messages.
Decoding happens before any watermark or keyed state, so a bad message can neither move event
time nor reach a user's totals.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions import jsonfields as J
from riverbed.functions.timefmt import iso_to_epoch_ms
from riverbed.sources.topics import arrival_ms


@dataclass(frozen=True)
class _Field:
    out: str
    key: str
    convert: Callable[[Column, str, str], Column]


@dataclass(frozen=True)
class _Spec:
    fields: tuple[_Field, ...]
    clock_name: str
    extra: Callable[[dict[str, Column]], list[tuple[str, Column, Column]]] | None = None


def _text(parsed: Column, key: str, root: str) -> Column:
    return J.text_strict(parsed, key, root, F.col("__text"))


def _activity_extra(cols: dict[str, Column]) -> list[tuple[str, Column, Column]]:
    ms = iso_to_epoch_ms(cols["event_time"])
    return [("event_ms", ms, ms.isNotNull())]


ACTIVITY = _Spec(
    fields=(
        _Field("event_id", "event_id", _text),
        _Field("user_id", "user_id", J.int_strict),
        _Field("event_type", "event_type", _text),
        _Field("event_time", "event_time", _text),
    ),
    clock_name="arrival_ms",
    extra=_activity_extra,
)

VALUE_EVENT = _Spec(
    fields=(
        _Field("user_id", "userId", J.int_strict),
        _Field("event_type", "eventType", _text),
        _Field("value", "value", J.double_strict),
        _Field("payload_time", "timestamp", _text),
    ),
    clock_name="clock_ms",
)

RULE = _Spec(
    fields=(_Field("blocked_user", "blockedUser", J.int_strict),),
    clock_name="clock_ms",
)


def _checked(messages: DataFrame, spec: _Spec) -> tuple[DataFrame, list[str]]:
    """Messages with converted fields and a ``reason`` column (null when the message decodes)."""
    text = F.col("value").cast("string")
    staged = J.with_parsed(
        messages.select("topic", "partition", "offset", "timestamp", text.alias("__text")),
        F.col("__text"), "__json", whole_message=True)
    parsed, root = F.col("__json"), J.WRAPPED_ROOT
    staged = J.with_columns_once(staged, {f.out: f.convert(parsed, f.key, root) for f in spec.fields})
    cols: dict[str, Column] = {f.out: F.col(f.out) for f in spec.fields}
    if spec.extra is not None:
        extras = spec.extra(cols)
        staged = J.with_columns_once(staged, {name: col for name, col, _ in extras})
    checks: list[tuple[str, Column]] = [
        ("null value", F.col("__text").isNotNull()),
        ("not one JSON object", J.is_single_object(F.col("__text"), parsed)),
    ]
    for f in spec.fields:
        checks.append((f"missing {f.key}", J.has_field(parsed, f.key, root)))
    for f in spec.fields:
        checks.append((f"bad {f.key}", cols[f.out].isNotNull()))
    extra_cols: list[str] = []
    if spec.extra is not None:
        for name, _, _ in extras:
            cols[name] = F.col(name)
            checks.append((f"bad {name}", F.col(name).isNotNull()))
            extra_cols.append(name)
    reason = F.lit(None).cast("string")
    for label, ok in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(label)).otherwise(reason)
    out = staged.select(
        "topic", "partition", "offset", "timestamp", "__text", *cols.keys(), reason.alias("__reason"))
    return out, [f.out for f in spec.fields] + extra_cols


def _decode(messages: DataFrame, spec: _Spec, keep_timestamp: bool) -> DataFrame:
    checked, names = _checked(messages, spec)
    meta = ["partition", "offset", arrival_ms(F.col("timestamp")).alias(spec.clock_name)]
    if keep_timestamp:
        meta = ["timestamp", "topic"] + meta
    return checked.filter(F.col("__reason").isNull()).select(*meta, *names)


def activity_strict_decode(messages: DataFrame, keep_timestamp: bool = False) -> DataFrame:
    """Activity events: ``partition, offset, arrival_ms, event_id, user_id, event_type,
    event_time, event_ms``.  ``keep_timestamp`` also keeps the message ``timestamp`` and
    ``topic``, which arrival order needs at full precision."""
    return _decode(messages, ACTIVITY, keep_timestamp)


def value_event_strict_decode(messages: DataFrame, keep_timestamp: bool = False) -> DataFrame:
    """Value events: ``partition, offset, clock_ms, user_id, event_type, value, payload_time``.
    The payload ``timestamp`` is echoed as text and never validated."""
    return _decode(messages, VALUE_EVENT, keep_timestamp)


def rule_strict_decode(messages: DataFrame, keep_timestamp: bool = False) -> DataFrame:
    """Blocklist rules: ``partition, offset, clock_ms, blocked_user``."""
    return _decode(messages, RULE, keep_timestamp)


def rejects(messages: DataFrame, kind: str) -> DataFrame:
    """Messages a strict decoder drops: ``topic, partition, offset, value_text, reason``.

    ``kind`` is 'activity', 'value' or 'rule'.
    """
    spec = {"activity": ACTIVITY, "value": VALUE_EVENT, "rule": RULE}[kind]
    checked, _ = _checked(messages, spec)
    return checked.filter(F.col("__reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("__text").alias("value_text"), F.col("__reason").alias("reason"))
