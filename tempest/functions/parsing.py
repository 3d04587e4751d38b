"""Parsing delimited reading text (``id,timestamp,temp``) with Column expressions.

The rule is shared by every job that reads raw lines or topic messages:

- the text is split on each comma; at least three fields are needed and any
  extra fields are ignored;
- field 2 is an optional sign followed by digits, fitting in a signed 64-bit
  integer; it is not rescaled, so millisecond values stay as they are;
- field 3, after dropping leading and trailing characters at or below the
  space character, is a finite decimal number: optional sign, digits with at
  most one point and at least one digit, optional exponent. NaN and Infinity
  are rejected;
- field 1 is the sensor id exactly as written.

Everything runs inside the JVM (regular expressions and ``try_cast``), so
parsing stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Field 2: optional sign, then digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
#: Field 3 after trimming: optional sign, digits with at most one point and at
#: least one digit, then an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
#: Leading or trailing characters at or below the space character.
CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"

REASON_FIELDS = "fields"
REASON_TIMESTAMP = "timestamp"
REASON_TEMPERATURE = "temperature"


def trim_control(c: Column) -> Column:
    """Drop leading and trailing characters at or below U+0020."""
    return F.regexp_replace(c, CONTROL_EDGES, "")


def parse_int64_text(text: Column) -> Column:
    """Signed 64-bit integer from ``[+-]digits``, else null (also on overflow)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_finite_decimal(text: Column) -> Column:
    """Finite double from trimmed decimal text, else null."""
    t = trim_control(text)
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_fields(fields: Column, trimmed_temp: Column) -> Column:
    """Struct ``(reason, id, ts, temp)`` from the comma-split fields of a line
    and its third field already trimmed (see :func:`trim_control`).

    ``reason`` is null for an accepted line, otherwise the first check that
    fails: ``fields``, ``timestamp`` or ``temperature``.
    """
    ts = parse_int64_text(F.get(fields, 1))
    v = F.when(trimmed_temp.rlike(DECIMAL_PATTERN), trimmed_temp.try_cast("double"))
    temp = F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
    reason = (F.when(fields.isNull() | (F.size(fields) < 3), F.lit(REASON_FIELDS))
              .when(ts.isNull(), F.lit(REASON_TIMESTAMP))
              .when(temp.isNull(), F.lit(REASON_TEMPERATURE)))
    return F.struct(reason.alias("reason"), F.get(fields, 0).alias("id"),
                    ts.alias("ts"), temp.alias("temp"))


def split_fields(text: Column) -> Column:
    """The fields of a line, split on each comma (empty fields kept)."""
    return F.split(text, ",", -1)


def parse_reading(text: Column) -> Column:
    """Struct ``(reason, id, ts, temp)`` for one line of reading text, as one
    expression. :func:`tempest.sources.lines.parse_lines` evaluates the same
    rule in stages so each step runs once per line."""
    fields = split_fields(text)
    return parse_fields(fields, trim_control(F.get(fields, 2)))


def utf8_text(value: Column) -> Column:
    """Bytes decoded as UTF-8, each bad byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(value.cast("string"))


def csv_payload_columns(text: Column, schema_ddl: str = "id STRING, timestamp BIGINT, temp DOUBLE") -> Column:
    """A CSV message parsed into a struct with a fixed schema (``from_csv``).

    Fields that do not parse become null; use :func:`parse_reading` where bad
    messages must be set aside with a reason.
    """
    return F.from_csv(text, schema_ddl, {"mode": "PERMISSIVE"})
