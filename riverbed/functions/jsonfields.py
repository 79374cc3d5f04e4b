"""JSON message fields as Spark columns, on the built-in VARIANT type.

Every function returns a ``Column`` and stays inside whole-stage code generation; no Python runs
per row.  Two decoding styles are offered:

* **strict** (activity, value and rule messages): the value must be exactly one JSON object with
  only white space after it; a field that is missing or does not convert drops the message.
* **lenient** (retail lines): the value must be such an object too, but a missing or unconvertible field is null.

Conversions follow the usual dynamic-language rules for ``int(x)``, ``float(x)`` and ``str(x)``
on decoded JSON: fractions are cut toward zero, ``true``/``false`` count as 1/0 for the strict
numeric fields, numeric strings are parsed, and JSON ``null`` in a text field becomes ``'None'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Appended after the message text inside a JSON array to prove the parser consumed the whole
# message: "[<text>,<SENTINEL>]" parses as a two-element array ending in the sentinel only when
# <text> is a single JSON value followed by nothing but white space.
SENTINEL = "riverbed:end-of-message"

# A decimal number in a string; not NaN, Infinity, hexadecimal digits or type suffixes.
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# JSON white space before an object's opening brace.
_OBJECT_START = r"^[ \t\n\r]*\{"


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null when it is not valid JSON."""
    return F.call_function("try_parse_json", text)


def wrapped_parse(text: Column) -> Column:
    """Parse ``[<text>,<SENTINEL>]``: element 0 is the message's value, and the sentinel is
    element 1 only when nothing but white space follows that value."""
    return F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit(f',"{SENTINEL}"]')))


def with_parsed(df: DataFrame, text: Column, out: str, whole_message: bool) -> DataFrame:
    """Add VARIANT column ``out`` holding the parsed text, parsed exactly once per row.

    The parse sits in a one-row generator, so the optimizer cannot copy it into every filter
    and projection that reads a field.  With ``whole_message`` the value is parsed wrapped (see
    ``wrapped_parse``); read fields with ``root=WRAPPED_ROOT`` then.
    """
    parsed = wrapped_parse(text) if whole_message else parse(text)
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(out)))))


WRAPPED_ROOT = "$[0]"


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns computed once per row, behind the same one-row generator, so later filters
    and projections read them instead of re-evaluating the expressions."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def is_object_text(text: Column) -> Column:
    """True when the text starts (after white space) with a JSON object."""
    return text.rlike(_OBJECT_START)


def is_single_object(text: Column, wrapped: Column) -> Column:
    """True when ``text`` holds exactly one JSON object and nothing but white space after it;
    ``wrapped`` is ``wrapped_parse(text)``."""
    tail = F.call_function("try_variant_get", wrapped, F.lit("$[1]"), F.lit("string"))
    beyond = F.call_function("try_variant_get", wrapped, F.lit("$[2]"), F.lit("variant"))
    return wrapped.isNotNull() & is_object_text(text) & (tail == F.lit(SENTINEL)) & beyond.isNull()


def field(parsed: Column, name: str, root: str = "$") -> Column:
    """The raw VARIANT of a top-level key; SQL null when the key is missing."""
    return F.call_function("variant_get", parsed, F.lit(_path(name, root)), F.lit("variant"))


def has_field(parsed: Column, name: str, root: str = "$") -> Column:
    """True when the object has the key, whatever its value (JSON null included)."""
    return field(parsed, name, root).isNotNull()


def _path(name: str, root: str = "$") -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"{root}['{escaped}']"


def _type_of(value: Column) -> Column:
    return F.call_function("schema_of_variant", value)


def _is_json_null(value: Column) -> Column:
    return F.call_function("is_variant_null", value)


def int_strict(parsed: Column, name: str, root: str = "$") -> Column:
    """32-bit int: integer, fraction cut toward zero, true/false as 1/0, or an integer string."""
    return F.call_function("try_variant_get", parsed, F.lit(_path(name, root)), F.lit("int"))


def int_lenient(parsed: Column, name: str, root: str = "$") -> Column:
    """32-bit int from a JSON number (fraction cut) or an integer string; booleans give null."""
    value = field(parsed, name, root)
    return F.when(_type_of(value) == "BOOLEAN", F.lit(None).cast("int")).otherwise(
        int_strict(parsed, name, root))


def double_strict(parsed: Column, name: str, root: str = "$") -> Column:
    """Double from a JSON number, a string holding a decimal number, or true/false as 1.0/0.0."""
    number = F.call_function("try_variant_get", parsed, F.lit(_path(name, root)), F.lit("double"))
    text = F.call_function("try_variant_get", parsed, F.lit(_path(name, root)), F.lit("string"))
    return F.when((_type_of(field(parsed, name, root)) != "STRING") | text.rlike(_DECIMAL), number)


def double_lenient(parsed: Column, name: str, root: str = "$") -> Column:
    """Double from a JSON number or a numeric string; booleans and anything else give null."""
    value = field(parsed, name, root)
    return F.when(_type_of(value) == "BOOLEAN", F.lit(None).cast("double")).otherwise(
        double_strict(parsed, name, root))


# Raw control characters can't occur in JSON text, so they can stand for something else in it.
_ESCAPED_QUOTE, _ESCAPED_BACKSLASH, _OPEN, _CLOSE = "\x01", "\x02", "\x03", "\x04"


def numbers_as_text(text: Column) -> Column:
    """Valid JSON text with every number put in quotes, so that it keeps its digits when parsed."""
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit(_ESCAPED_BACKSLASH)), F.lit('\\"'), F.lit(_ESCAPED_QUOTE))
    marked = F.regexp_replace(plain, '("[^"]*+")|(-?[0-9][-+0-9.eE]*+)', f"$1{_OPEN}$2{_CLOSE}")
    quoted = F.translate(F.replace(marked, F.lit(_OPEN + _CLOSE), F.lit("")), _OPEN + _CLOSE, '""')
    return F.replace(F.replace(quoted, F.lit(_ESCAPED_QUOTE), F.lit('\\"')), F.lit(_ESCAPED_BACKSLASH), F.lit("\\\\"))


def _as_text(parsed: Column, name: str, root: str, raw: Column) -> Column:
    """Text of a key; a number as it is written in ``raw``, the text that ``parsed`` comes from.

    The parser keeps a number's value but not its digits, so ``raw`` is parsed once more for the
    few messages that have a number where text belongs.
    """
    path = F.lit(_path(name, root))
    kind = _type_of(field(parsed, name, root))
    is_number = ~kind.isin("STRING", "BOOLEAN", "VOID") & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")
    again = wrapped_parse(numbers_as_text(raw)) if root == WRAPPED_ROOT else parse(numbers_as_text(raw))
    get = lambda json: F.call_function("try_variant_get", json, path, F.lit("string"))
    return F.when(is_number, get(again)).otherwise(get(parsed))


def text_strict(parsed: Column, name: str, root: str, raw: Column) -> Column:
    """Text of a present key: a string unchanged, JSON null as 'None', true/false as 'True'/'False',
    a number as it is written in ``raw``, a nested value as its JSON text.  Null only when the key
    is missing."""
    value = field(parsed, name, root)
    as_text = _as_text(parsed, name, root, raw)
    # Most texts are strings, so these come first.
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(_type_of(value) == "STRING", F.call_function("try_variant_get", parsed, F.lit(_path(name, root)), F.lit("string")))
            .when(_is_json_null(value), F.lit("None"))
            .when(_type_of(value) == "BOOLEAN", F.when(as_text == "true", F.lit("True")).otherwise(F.lit("False")))
            .otherwise(as_text))


def text_lenient(parsed: Column, name: str, root: str, raw: Column) -> Column:
    """Text of a key: a string unchanged, a number as it is written in ``raw``, a boolean as its JSON
    text; null when the key is missing or JSON null."""
    value = field(parsed, name, root)
    return F.when(value.isNull() | _is_json_null(value), F.lit(None).cast("string")).otherwise(
        _as_text(parsed, name, root, raw))
