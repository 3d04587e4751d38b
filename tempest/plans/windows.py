"""Jobs that reduce readings per sensor and window: time, session and count windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempest.operators import windows as W
from tempest.plans.common import EVENT_OK_SQL, TEMP_OK_SQL, event_readings, temp_readings

WINDOW_MIN_LAST_ARRIVAL_SQL = f"""
SELECT sensor_id, to_timestamp(_s) AS window_start, to_timestamp(_s + 15) AS window_end,
       min(temp) AS temp, arg_max_null(ts, seq) AS ts
FROM (SELECT *, CAST(floor(epoch(arrived_at) / 15) * 15 AS BIGINT) AS _s
      FROM readings WHERE {TEMP_OK_SQL})
GROUP BY sensor_id, _s
"""


def window_min_last_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 15 s processing-time window (clock ``arrived_at``):
    lowest temp and the ts of the last arrival."""
    return W.clock_window_min(temp_readings(spark, folder), "15 seconds")


SLIDING_WINDOW_MIN_SQL = f"""
SELECT sensor_id, to_timestamp(_s) AS window_start, to_timestamp(_s + 15) AS window_end,
       min(temp) AS temp, arg_max_null(ts, seq) AS ts
FROM (SELECT r.*, CAST(floor(epoch(arrived_at) / 3) * 3 AS BIGINT) - 3 * k AS _s
      FROM readings r, range(5) t(k) WHERE {TEMP_OK_SQL})
GROUP BY sensor_id, _s
"""


def sliding_window_min(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, 15 s processing-time windows sliding every 3 s."""
    return W.clock_window_min(temp_readings(spark, folder), "15 seconds", "3 seconds")


EVENT_WINDOW_MIN_SQL = f"""
SELECT sensor_id, ts - (ts % 15) AS window_start, ts - (ts % 15) + 15 AS window_end,
       min(temp) AS temp, arg_max_null(ts, seq) AS ts
FROM readings WHERE {EVENT_OK_SQL} GROUP BY sensor_id, ts - (ts % 15)
"""


def event_window_min(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 15 s event-time window, counting every row however late:
    lowest temp and the ts of the last arrival."""
    return W.event_window_min(event_readings(spark, folder), 15)


SESSION_WINDOW_MIN_SQL = f"""
SELECT sensor_id, min(ts) AS session_start, max(ts) + 15 AS session_end, min(temp) AS temp,
       arg_max_null(ts, seq) AS ts, count(*) AS rows
FROM (SELECT *, sum(_new) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS _sid
      FROM (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) <= 15
                           THEN 0 ELSE 1 END AS _new
            FROM readings WHERE {EVENT_OK_SQL}))
GROUP BY sensor_id, _sid
"""


def session_window_min(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, event-time sessions closed by a 15 s gap."""
    return W.session_window_min(event_readings(spark, folder), 15).select(
        "sensor_id", "session_start", "session_end", "temp", "ts", "rows")


COUNT_WINDOW_MIN_SQL = f"""
SELECT sensor_id, (n - 1) // 3 AS window_no, min(temp) AS temp, arg_max_null(ts, n) AS ts,
       max(seq) AS last_seq
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n
      FROM readings WHERE {TEMP_OK_SQL})
GROUP BY sensor_id, (n - 1) // 3 HAVING count(*) = 3
"""


def count_window_min(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, one result per three readings in arrival order."""
    return W.count_window_min(temp_readings(spark, folder), 3).select(
        "sensor_id", "window_no", "temp", "ts", "last_seq")


SLIDING_COUNT_WINDOW_MIN_SQL = f"""
SELECT sensor_id, n, seq, ts, temp FROM (
  SELECT sensor_id, seq, ts, row_number() OVER w AS n,
         min(temp) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS temp
  FROM readings WHERE {TEMP_OK_SQL} WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
WHERE n % 3 = 0
"""


def sliding_count_window_min(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, on every third reading, the lowest temp among its last ten."""
    return W.sliding_count_window_min(temp_readings(spark, folder), 10, 3)


WINDOW_MIN_FIRST_FIELDS_SQL = f"""
SELECT sensor_id, ts - (ts % 15) AS window_start, min(temp) AS temp, min(seq) AS first_seq,
       arg_min_null(ts, seq) AS ts
FROM readings WHERE {EVENT_OK_SQL} GROUP BY sensor_id, ts - (ts % 15)
"""


def window_min_first_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Window minimum with the other fields of the window's first arrival."""
    return W.window_min_first_fields(event_readings(spark, folder), 15).select(
        "sensor_id", "window_start", "temp", "first_seq", "ts")


WINDOW_MIN_RECORD_SQL = f"""
SELECT sensor_id, window_start, _b.s AS seq, _b.ts AS ts, _b.t AS temp FROM (
  SELECT sensor_id, ts - (ts % 15) AS window_start, min({{'t': temp, 's': seq, 'ts': ts}}) AS _b
  FROM readings WHERE {EVENT_OK_SQL} GROUP BY sensor_id, ts - (ts % 15))
"""


def window_min_record(spark: SparkSession, folder: str) -> DataFrame:
    """The whole reading holding each window's minimum; the earliest wins a tie."""
    return W.window_min_record(event_readings(spark, folder), 15)
