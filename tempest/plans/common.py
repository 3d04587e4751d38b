"""Shared pieces of the jobs: table loading, valid-row filters and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempest.operators.quality import usable_events, usable_temps
from tempest.session import apply_runtime_conf
from tempest.sources.tables import read_table


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_runtime_conf(spark)
    return read_table(spark, folder, name)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "readings")


def temp_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose temp is neither null nor NaN."""
    return usable_temps(readings(spark, folder))


def event_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings usable for event time: ts in seconds and a numeric temp."""
    return usable_events(readings(spark, folder))


#: SQL predicate for readings with a numeric temperature.
TEMP_OK_SQL = "temp IS NOT NULL AND NOT isnan(temp)"
#: SQL predicate for readings usable for event time.
EVENT_OK_SQL = f"ts IS NOT NULL AND ts < 100000000000 AND {TEMP_OK_SQL}"
#: SQL for the UTC calendar date of epoch seconds ``ts``.
UTC_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))"


def parsed_text_sql(source: str, text: str, keep: str) -> str:
    """SQL parsing ``text`` of ``source`` as ``id,timestamp,temp`` with the
    shared rule; gives ``keep`` columns plus ``reason``, ``id``, ``ts``, ``temp``."""
    return f"""
    SELECT {keep},
           CASE WHEN _f IS NULL OR len(_f) < 3 THEN 'fields'
                WHEN _ts IS NULL THEN 'timestamp'
                WHEN _temp IS NULL OR isinf(_temp) OR isnan(_temp) THEN 'temperature'
           END AS reason,
           _f[1] AS id, _ts AS ts,
           CASE WHEN NOT (isinf(_temp) OR isnan(_temp)) THEN _temp END AS temp
    FROM (
      SELECT *,
             CASE WHEN regexp_full_match(coalesce(_f[2], ''), '[+-]?[0-9]+')
                  THEN try_cast(_f[2] AS BIGINT) END AS _ts,
             CASE WHEN regexp_full_match(_t3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN try_cast(_t3 AS DOUBLE) END AS _temp
      FROM (
        SELECT *, regexp_replace(coalesce(_f[3], ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS _t3
        FROM (SELECT *, string_split({text}, ',') AS _f FROM {source})
      )
    )"""


#: Reading lines with the parse result of each line.
PARSED_LINES_SQL = parsed_text_sql("reading_lines", "line", "line_id, file_name, line, received_at")

#: Topic messages with the parse result of each value; bad UTF-8 fails as 'encoding'.
PARSED_MESSAGES_SQL = f"""
    SELECT kafka_partition, "offset",
           CASE WHEN _txt IS NULL THEN 'encoding' ELSE reason END AS reason, id, ts, temp
    FROM ({parsed_text_sql(
        '(SELECT *, try(decode(value)) AS _txt FROM sensor_messages)', '_txt',
        'kafka_partition, "offset", _txt')})"""

def java_double_text_sql(x: str) -> str:
    """SQL for Java's text form of a double: plain digits with at least one
    decimal between 10^-3 and 10^7, ``0.0``/``-0.0``, ``NaN``, otherwise
    ``d.dddE<exp>``."""
    return f"""replace(CASE WHEN {x} = 0 THEN (CASE WHEN signbit({x}) THEN '-0.0' ELSE '0.0' END)
        WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN CAST({x} AS VARCHAR)
        WHEN isnan({x}) THEN 'NaN'
        ELSE CAST(CAST({x} / pow(10, floor(log10(abs({x})))) AS DOUBLE) AS VARCHAR)
             || 'E' || CAST(CAST(floor(log10(abs({x}))) AS BIGINT) AS VARCHAR)
        END, 'nan', 'NaN')"""
