"""Jobs that treat a sensor's readings as one line of temperature over time:
repaired readings, time above a limit, and the hottest sensors of each hour."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempest.functions.time import MILLIS_THRESHOLD, epoch_seconds, window_start
from tempest.operators.keyed import Scan, chunk_width, keyed_scan
from tempest.plans.common import readings
from tempest.plans.monitoring import MEASURED_SQL, finite, measured, unified_id

REPAIRED_READINGS_SQL = f"""
SELECT seq, id, ts,
       CASE WHEN isfinite(temp) THEN temp
            WHEN b IS NULL OR a IS NULL OR a.ts = b.ts THEN coalesce(b.temp, a.temp)
            ELSE b.temp + (a.temp - b.temp) * (ts - b.ts) / (a.ts - b.ts) END AS temp,
       ts_repaired, NOT coalesce(isfinite(temp), false) AS temp_repaired
FROM (SELECT *, last_value(good IGNORE NULLS) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b,
             first_value(good IGNORE NULLS) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS a
      FROM (SELECT *, CASE WHEN isfinite(temp) THEN {{'ts': ts, 'temp': temp}} END AS good
            FROM (SELECT seq, temp, coalesce(ts >= {MILLIS_THRESHOLD}, true) AS ts_repaired,
                         translate(trim(sensor_id, ' ' || chr(9) || chr(160)), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS id,
                         CASE WHEN ts IS NULL THEN CAST(floor(epoch(arrived_at)) AS BIGINT)
                              WHEN ts >= {MILLIS_THRESHOLD} THEN ts // 1000 ELSE ts END AS ts
                  FROM readings)))
"""


def repaired_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with a unified id, a time in seconds and, where its sensor has
    any finite temp, a temp.

    A missing time becomes that of arrival. A missing temp is taken from the straight
    line between the sensor's nearest finite readings before and after, or from the
    only one of them. A finite temp never changes.
    """
    ts, good = F.col("ts"), F.coalesce(finite(), F.lit(False))
    rows = readings(spark, folder).select(
        "seq", unified_id().alias("id"),
        F.when(ts.isNull(), epoch_seconds(F.col("arrived_at"))).when(ts >= MILLIS_THRESHOLD, F.expr("ts div 1000")).otherwise(ts).alias("ts"),
        "temp", F.coalesce(ts >= MILLIS_THRESHOLD, F.lit(True)).alias("ts_repaired"), (~good).alias("temp_repaired"))
    # the greatest struct among earlier rows is the latest finite reading
    known = F.when(~F.col("temp_repaired"), F.struct("ts", "seq", "temp"))
    rows = keyed_scan(rows, ["id"], ["ts", "seq"], [Scan("before", "max", known, inclusive=False), Scan("after", "next", known)])
    before, after = F.col("before"), F.col("after")
    slope = (after.temp - before.temp) * (ts - before.ts) / F.nullif(after.ts - before.ts, F.lit(0))
    temp = F.when(~F.col("temp_repaired"), F.col("temp")).otherwise(F.coalesce(before.temp + slope, before.temp, after.temp))
    return rows.select("seq", "id", "ts", temp.alias("temp"), "ts_repaired", "temp_repaired")


DAILY_HEAT_EXPOSURE_SQL = f"""
SELECT sensor_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, CAST(sum(s) AS BIGINT) AS known_s,
       CAST(coalesce(sum(s) FILTER (WHERE temp > 30.0), 0) AS BIGINT) AS hot_s, sum(temp * s) / sum(s) AS mean_temp
FROM (SELECT sensor_id, temp, d, least(until, (d + 1) * 86400) - greatest(ts, d * 86400) AS s
      FROM (SELECT *, unnest(range(ts // 86400, (until - 1) // 86400 + 1)) AS d
            FROM (SELECT sensor_id, ts, temp, least(ts + 3600, coalesce(lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts), ts + 3600)) AS until
                  FROM (SELECT sensor_id, ts, arg_max(temp, seq) AS temp FROM readings WHERE {MEASURED_SQL} GROUP BY 1, 2))))
GROUP BY 1, 2
"""


def daily_heat_exposure(spark: SparkSession, folder: str, limit: float = 30.0, hold_s: int = 3600) -> DataFrame:
    """Per sensor and UTC day, the seconds for which its temp is known, those above
    ``limit``, and the mean temp weighted by time.

    A temp holds until the sensor's next reading, but for ``hold_s`` seconds at most.
    Of readings at the same second the last to arrive counts. Stretches are divided
    at midnight.
    """
    rows = measured(spark, folder).select("sensor_id", "ts", "seq", "temp")
    # cut by the rows as read: there are never more seconds than rows
    split = chunk_width(rows, "ts")
    seconds = rows.groupBy("sensor_id", "ts").agg(F.max(F.struct("seq", "temp")).temp.alias("temp"))
    held = keyed_scan(seconds, ["sensor_id"], ["ts"], [Scan("next_ts", "next", "ts")], split=split)
    held = held.withColumn("until", F.least(F.col("ts") + hold_s, "next_ts"))
    parts = held.select("sensor_id", "ts", "until", "temp", F.explode(F.expr("sequence(ts div 86400, (until - 1) div 86400)")).alias("d"))
    parts = parts.select("sensor_id", F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "temp",
                         (F.least("until", (F.col("d") + 1) * 86400) - F.greatest("ts", F.col("d") * 86400)).alias("s"))
    return parts.groupBy("sensor_id", "day").agg(
        F.sum("s").alias("known_s"), F.sum(F.when(F.col("temp") > limit, F.col("s")).otherwise(0)).alias("hot_s"),
        (F.sum(F.col("temp") * F.col("s")) / F.sum("s")).alias("mean_temp"))


HOURLY_HOTTEST_SENSORS_SQL = f"""
SELECT hour_start, CAST(place AS INTEGER) AS place, sensor_id, peak_temp
FROM (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY peak_temp DESC, sensor_id) AS place
      FROM (SELECT ts - ts % 3600 AS hour_start, sensor_id, max(temp) AS peak_temp FROM readings WHERE {MEASURED_SQL} GROUP BY 1, 2))
WHERE place <= 10
"""


def hourly_hottest_sensors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each hour of event time, the ``k`` sensors with the highest temp; equal
    ones by id. Spark keeps ``k`` sensors an hour in every task before it shuffles them."""
    peaks = (measured(spark, folder).groupBy(window_start(F.col("ts"), 3600).alias("hour_start"), "sensor_id")
             .agg(F.max("temp").alias("peak_temp")))
    place = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("peak_temp"), "sensor_id"))
    return peaks.withColumn("place", place).where(F.col("place") <= k).select("hour_start", "place", "sensor_id", "peak_temp")
