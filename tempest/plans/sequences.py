"""Jobs that follow each sensor's readings in arrival order: previous values,
running minimums, alerts, timers and count changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.operators import alerts, changelog, histories, running
from tempest.operators.keyed import Scan, keyed_scan
from tempest.operators.stats import reduce_per_key
from tempest.plans.common import EVENT_OK_SQL, TEMP_OK_SQL, event_readings, readings, temp_readings

_PREV_SQL = f"""
SELECT *, lag(temp) OVER (PARTITION BY sensor_id ORDER BY seq) AS prev_temp
FROM readings WHERE {TEMP_OK_SQL}
"""

JUMP_ALERT_SQL = f"""
SELECT seq, sensor_id, temp, prev_temp FROM ({_PREV_SQL}) WHERE abs(temp - prev_temp) > 10.0
"""


def jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose temp moved by more than 10 from the sensor's previous reading."""
    r = temp_readings(spark, folder).select("seq", "sensor_id", "temp")
    return alerts.jump_alerts(r, 10.0).select("seq", "sensor_id", "temp", "prev_temp")


JUMP_ALERT_ZERO_START_SQL = f"""
SELECT seq, sensor_id, temp, coalesce(prev_temp, 0.0) AS prev_temp FROM ({_PREV_SQL})
WHERE abs(temp - coalesce(prev_temp, 0.0)) > 10.0
"""


def jump_alert_zero_start(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`jump_alert`, but a sensor's first reading is compared with 0.0."""
    r = temp_readings(spark, folder).select("seq", "sensor_id", "temp")
    return alerts.jump_alerts(r, 10.0, initial=0.0).select("seq", "sensor_id", "temp", "prev_temp")


PREVIOUS_VALUE_SQL = f"SELECT seq, sensor_id, temp, prev_temp FROM ({_PREV_SQL})"


def previous_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the temp of the same sensor's previous reading."""
    r = temp_readings(spark, folder).select("seq", "sensor_id", "temp")
    return running.previous_value(r, "sensor_id", "seq", "temp", "prev_temp")


LAST_N_VALUES_SQL = f"""
SELECT seq, sensor_id,
       list(temp) OVER (PARTITION BY sensor_id ORDER BY seq
                        ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS temps
FROM readings WHERE {TEMP_OK_SQL}
"""


def last_n_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the sensor's last five temps, oldest first."""
    r = temp_readings(spark, folder).select("seq", "sensor_id", "temp")
    return running.last_n(r, n=5).select("seq", "sensor_id", "temps")


RUNNING_MIN_BY_SQL = f"""
SELECT seq, sensor_id, _b.s AS min_seq, _b.ts AS ts, _b.t AS temp FROM (
  SELECT seq, sensor_id,
         min({{'t': temp, 's': seq, 'ts': ts}}) OVER (PARTITION BY sensor_id ORDER BY seq
                                                  ROWS UNBOUNDED PRECEDING) AS _b
  FROM readings WHERE {TEMP_OK_SQL})
"""


def running_min_by(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the whole record of the sensor's lowest temp so far."""
    r = temp_readings(spark, folder).select("seq", "sensor_id", "ts", "temp")
    return running.running_min_by(r).select("seq", "sensor_id", "min_seq", "ts", "temp")


RUNNING_MIN_SQL = f"""
SELECT seq, sensor_id,
       first_value(ts) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS ts,
       min(temp) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS temp
FROM readings WHERE {TEMP_OK_SQL}
"""


def running_min(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest temp so far; ts stays that of the sensor's first reading."""
    r = temp_readings(spark, folder).select("seq", "sensor_id", "ts", "temp")
    return running.running_min(r).select("seq", "sensor_id", "ts", "temp")


RUNNING_REDUCE_SQL = f"""
SELECT seq, sensor_id, ts,
       min(temp) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS temp
FROM readings WHERE {TEMP_OK_SQL}
"""


def running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest temp so far with the current reading's own ts."""
    r = temp_readings(spark, folder).select("seq", "sensor_id", "ts", "temp")
    return running.running_reduce(r).select("seq", "sensor_id", "ts", "temp")


REDUCED_READING_SQL = f"""
SELECT sensor_id, min(temp) AS temp, arg_max_null(ts, seq) AS ts, count(*) AS rows
FROM readings WHERE {TEMP_OK_SQL} GROUP BY sensor_id
"""


def reduced_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor folded into one record: lowest temp, ts of the last arrival, rows."""
    r = temp_readings(spark, folder)
    return reduce_per_key(r).select("sensor_id", "temp", "ts", "rows")


OUT_OF_ORDER_READINGS_SQL = f"""
SELECT seq, sensor_id, ts, max_prev_ts FROM (
  SELECT seq, sensor_id, ts,
         max(ts) OVER (PARTITION BY sensor_id ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prev_ts
  FROM readings WHERE {EVENT_OK_SQL})
WHERE ts < max_prev_ts
"""


def out_of_order_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with an event time earlier than one already seen for the sensor."""
    r = event_readings(spark, folder).select("seq", "sensor_id", "ts")
    s = keyed_scan(r, ["sensor_id"], ["seq"], [Scan("max_prev_ts", "max", "ts", inclusive=False)])
    return s.filter(F.col("ts") < F.col("max_prev_ts")).select("seq", "sensor_id", "ts", "max_prev_ts")


EVENT_TIME_TIMERS_SQL = f"""
SELECT sensor_id, ts + 6 AS due_ts, count(*) AS rows FROM readings WHERE {EVENT_OK_SQL}
GROUP BY sensor_id, ts + 6
"""


def event_time_timers(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct per-sensor event-time timers due 6 s after each reading."""
    return alerts.event_time_timers(event_readings(spark, folder), 6)


RISING_ALERT_SQL = f"""
WITH a AS (
  SELECT seq, sensor_id, temp, arrived_at,
         row_number() OVER w AS n, lag(temp) OVER w AS prev
  FROM readings WHERE {TEMP_OK_SQL} WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)),
b AS (SELECT *, coalesce(temp < prev, false) AS fall FROM a),
c AS (SELECT *, fall AND (n - max(CASE WHEN NOT fall THEN n END) OVER (
        PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING)) % 2 = 1 AS clears FROM b),
d AS (SELECT *,
        n = 1 OR coalesce(lag(clears) OVER (PARTITION BY sensor_id ORDER BY seq), false) AS sets,
        first_value(CASE WHEN clears THEN arrived_at END IGNORE NULLS) OVER (
          PARTITION BY sensor_id ORDER BY seq
          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_clear
      FROM c)
SELECT seq AS set_seq, sensor_id, arrived_at + INTERVAL 10 SECOND AS alert_time FROM d
WHERE sets AND (next_clear IS NULL OR next_clear >= arrived_at + INTERVAL 10 SECOND)
"""


def rising_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Timer alerts when 10 s of processing time pass without a fall in temp."""
    r = temp_readings(spark, folder)
    return alerts.rising_alerts(r, 10.0).select("set_seq", "sensor_id", "alert_time")


COUNT_UPSERT_LOG_SQL = """
SELECT seq, sensor_id AS id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS cnt
FROM readings
"""


def count_upsert_log(spark: SparkSession, folder: str) -> DataFrame:
    """The running count per sensor as an upsert log keyed by id, one message per reading."""
    return changelog.upsert_count_log(readings(spark, folder))


COUNT_RETRACT_LOG_SQL = f"""
SELECT seq, true AS is_add, id, cnt FROM ({COUNT_UPSERT_LOG_SQL})
UNION ALL
SELECT seq, false AS is_add, id, cnt - 1 AS cnt FROM ({COUNT_UPSERT_LOG_SQL}) WHERE cnt > 1
"""


def count_retract_log(spark: SparkSession, folder: str) -> DataFrame:
    """The running count per sensor as a retract log: withdraw the old count, add the new one."""
    return changelog.retract_count_log(readings(spark, folder))


def temp_step_history(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Each sensor's history thinned to the readings that moved more than
    ``threshold`` from the last one kept, each with how long it stood."""
    return histories.temp_steps(readings(spark, folder).where(F.abs("temp") < F.lit(float("inf"))), threshold)
