"""Jobs around the shared event-time watermark: classes, late rows, window
results with allowed lateness and the final upserted window table.

The settings follow the event-time job they reproduce: 15 s windows, a
watermark 3 s behind the highest event time seen over all sensors, and one
minute of allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.operators import watermark as WM
from tempest.plans.common import EVENT_OK_SQL, event_readings

SIZE_S, DELAY_S, LATENESS_S = 15, 3, 60

#: Valid readings with their window and the shared watermark before them.
_CLASSIFIED_SQL = f"""
SELECT *, CASE WHEN watermark IS NULL OR watermark < window_end THEN 'on_time'
               WHEN watermark < window_end + 60 THEN 'update' ELSE 'late' END AS class
FROM (SELECT *, ts - (ts % 15) AS window_start, ts - (ts % 15) + 15 AS window_end,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3
               AS watermark
      FROM readings WHERE {EVENT_OK_SQL})
"""


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    r = event_readings(spark, folder).select("seq", "sensor_id", "ts", "temp")
    return WM.classify_lateness(r, SIZE_S, DELAY_S, LATENESS_S)


ROW_WATERMARK_SQL = f"""
SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3
  AS watermark
FROM readings WHERE {EVENT_OK_SQL}
"""


def row_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the bounded-delay watermark in force when it arrived."""
    r = event_readings(spark, folder).select("seq", "ts")
    return WM.shared_watermark(r, DELAY_S).select("seq", "ts", "watermark")


ASCENDING_WATERMARK_SQL = f"""
SELECT seq, ts, watermark, coalesce(ts < watermark, false) AS out_of_order FROM (
  SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    AS watermark
  FROM readings WHERE {EVENT_OK_SQL})
"""


def ascending_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The zero-delay watermark for input assumed ordered, flagging rows that break the order."""
    r = event_readings(spark, folder).select("seq", "ts")
    w = WM.shared_watermark(r, 0)
    return w.select("seq", "ts", "watermark",
                    F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False)).alias("out_of_order"))


LATENESS_CLASS_SQL = f"SELECT seq, sensor_id, window_start, watermark, class FROM ({_CLASSIFIED_SQL})"


def lateness_class(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading classed on_time, update or late against the shared watermark."""
    return _classified(spark, folder).select("seq", "sensor_id", "window_start", "watermark", "class")


LATE_ROWS_SQL = f"SELECT seq, sensor_id, temp, ts FROM ({_CLASSIFIED_SQL}) WHERE class = 'late'"


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings too late for their window even with the allowed lateness, unaggregated."""
    return WM.late_rows(_classified(spark, folder)).select("seq", "sensor_id", "temp", "ts")


LATE_DATA_REPORT_SQL = f"""
SELECT (DATE '1970-01-01' + CAST(floor(window_start / 86400) AS INTEGER)) AS day,
       count(*) FILTER (WHERE class = 'on_time') AS on_time,
       count(*) FILTER (WHERE class = 'update') AS updated,
       count(*) FILTER (WHERE class = 'late') AS late
FROM ({_CLASSIFIED_SQL}) GROUP BY 1
"""


def late_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of window start: on-time, updating and late readings."""
    return WM.lateness_report(_classified(spark, folder)).select("day", "on_time", "updated", "late")


EVENT_WINDOW_WITH_LATENESS_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL}),
v AS (SELECT seq, ts FROM readings WHERE {EVENT_OK_SQL}),
fired AS (SELECT sensor_id, window_start, window_end, min(temp) AS temp, arg_max_null(ts, seq) AS ts
          FROM c WHERE class = 'on_time' GROUP BY ALL),
ends AS (SELECT DISTINCT window_end FROM fired),
trig AS (SELECT e.window_end, min(v.seq) AS trigger_seq
         FROM ends e LEFT JOIN v ON v.ts >= e.window_end + 3 GROUP BY e.window_end),
upd AS (SELECT sensor_id, window_start, window_end, seq AS trigger_seq, class, ts,
               min(temp) OVER (PARTITION BY sensor_id, window_start ORDER BY seq
                               ROWS UNBOUNDED PRECEDING) AS temp
        FROM c WHERE class <> 'late')
SELECT f.sensor_id, f.window_start, f.window_end, t.trigger_seq, f.temp, f.ts
FROM fired f JOIN trig t USING (window_end)
UNION ALL
SELECT sensor_id, window_start, window_end, trigger_seq, temp, ts FROM upd WHERE class = 'update'
"""


def event_window_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Every result of the 15 s event-time window minimum with a shared 3 s
    watermark and one minute of allowed lateness (late rows go to
    :func:`late_rows`)."""
    r = event_readings(spark, folder).select("seq", "sensor_id", "ts", "temp")
    return WM.window_emissions(r, SIZE_S, DELAY_S, LATENESS_S)


WINDOW_LATENESS_FINAL_SQL = f"""
SELECT sensor_id, window_start, min(temp) AS temp, arg_max_null(ts, seq) AS ts,
       count(*) FILTER (WHERE class = 'update') AS updates
FROM ({_CLASSIFIED_SQL}) WHERE class <> 'late' GROUP BY sensor_id, window_start
"""


def window_lateness_final(spark: SparkSession, folder: str) -> DataFrame:
    """The window table after all on-time and late updates, as an upsert sink holds it."""
    return WM.window_final(_classified(spark, folder)).select(
        "sensor_id", "window_start", "temp", "ts", "updates")
