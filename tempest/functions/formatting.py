"""Text forms of values and records, as sinks write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(c: Column) -> Column:
    """A double as the JVM prints it: shortest round-trip digits, at least one
    digit after the point (``6.0``), exponent form from 10^7 and below 10^-3
    (``1.0E7``), and ``NaN``. Spark's string cast uses exactly this form."""
    value = c.cast("double")
    text = value.cast("string")
    # some JVMs print more digits than needed: look for fewer that read back
    shortest = text
    for digits in (15, 14):
        short = F.format_string(f"%.{digits}e", value)
        shortest = F.when(short.cast("double") == value, _java_text(short)).otherwise(shortest)
    return F.when(F.length(F.regexp_replace(text, "E.*|[^0-9]", "")) > 15, shortest).otherwise(text)


def _java_text(scientific: Column) -> Column:
    """``-1.2300e+05`` in the form of :func:`double_text`."""
    exponent = F.regexp_extract(scientific, "e(.*)", 1).cast("int")
    trimmed = F.regexp_replace(F.regexp_extract(scientific, "^[^e]*", 0), r"(\.[0-9]+?)0*$", "$1")
    plain = F.regexp_replace(scientific.cast("decimal(38,20)").cast("string"), r"(\.[0-9]+?)0*$", "$1")
    return F.when((exponent >= -3) & (exponent < 7), plain).otherwise(F.concat(trimmed, F.lit("E"), exponent.cast("string")))


def record_text(name: str, *fields: Column) -> Column:
    """``Name(f1,f2,...)``, the text form of a record. Not CSV: nothing is quoted."""
    parts = [F.lit(f"{name}(")]
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(f)
    parts.append(F.lit(")"))
    return F.concat(*parts)


def reading_text(sensor_id: Column, ts: Column, temp: Column) -> Column:
    """``Reading(id,timestamp,temp)`` with the timestamp in plain digits."""
    return record_text("Reading", sensor_id, ts.cast("bigint").cast("string"),
                       double_text(temp))


def json_string_document(**fields: Column) -> Column:
    """A JSON object whose values are all strings."""
    return F.to_json(F.struct(*[v.cast("string").alias(k) for k, v in fields.items()]))


def csv_payload(*fields: Column) -> Column:
    """Typed columns back to one CSV message (``to_csv``)."""
    return F.to_csv(F.struct(*fields))
