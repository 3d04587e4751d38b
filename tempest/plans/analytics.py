"""Per-sensor analytics: daily summaries, delays, trends, anomalies,
profile clusters and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.operators import stats as S
from tempest.operators.clustering import profile_clusters
from tempest.operators.quality import arrival_delay_stats as _delays
from tempest.plans.common import EVENT_OK_SQL, UTC_DAY_SQL, event_readings, readings
from tempest.session import new_work_dir

DAILY_SENSOR_STATS_SQL = f"""
SELECT sensor_id, {UTC_DAY_SQL} AS day, count(*) AS rows, min(temp) AS min_temp,
       max(temp) AS max_temp, avg(temp) AS mean_temp
FROM readings WHERE {EVENT_OK_SQL} GROUP BY 1, 2
"""


def daily_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day of event time: rows and min, max and mean temp."""
    return S.daily_stats(event_readings(spark, folder))


ARRIVAL_DELAY_STATS_SQL = """
SELECT sensor_id, count(*) AS rows, min(d) AS min_delay, max(d) AS max_delay,
       avg(d) AS mean_delay, count(*) FILTER (WHERE d > 60) AS late_rows
FROM (SELECT sensor_id, CAST(floor(epoch(arrived_at)) AS BIGINT) - ts AS d FROM readings
      WHERE ts IS NOT NULL AND ts < 100000000000)
GROUP BY sensor_id
"""


def arrival_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: how far arrival lags event time, in whole seconds."""
    return _delays(readings(spark, folder))


LATEST_TEMP_PER_DAY_SQL = f"""
SELECT sensor_id, {UTC_DAY_SQL} AS day, arg_max_null(temp, seq) AS temp, max(seq) AS last_seq
FROM readings WHERE {EVENT_OK_SQL} GROUP BY 1, 2
"""


def latest_temp_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC event day, the temp of the last reading to arrive.

    One row per (sensor, day) entry of the map; :func:`latest_temp_map` folds
    them into one map per sensor.
    """
    return S.latest_per_day(event_readings(spark, folder)).select("sensor_id", "day", "temp", "last_seq")


def latest_temp_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, a map from UTC event day to that day's last-arrived temp."""
    return S.latest_day_map(latest_temp_per_day(spark, folder))


SENSOR_TEMP_TREND_SQL = f"""
SELECT sensor_id, count(*) AS rows, regr_slope(temp, x) AS slope, regr_intercept(temp, x) AS intercept
FROM (SELECT sensor_id, temp, (ts - 1709251200) / 86400.0 AS x FROM readings WHERE {EVENT_OK_SQL})
GROUP BY sensor_id HAVING min(x) < max(x)
"""


def sensor_temp_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the least-squares trend of temp in degrees per day."""
    return S.temp_trend(event_readings(spark, folder))


#: End of the training week for anomaly scores: 8 March 2024 00:00 UTC.
TRAIN_END = 1709856000

TEMP_ANOMALY_SCORE_SQL = f"""
WITH v AS (SELECT * FROM readings WHERE {EVENT_OK_SQL}),
m AS (SELECT sensor_id, avg(temp) AS mean, stddev_samp(temp) AS sd FROM v WHERE ts < {TRAIN_END}
      GROUP BY sensor_id HAVING count(*) >= 30 AND stddev_samp(temp) > 0)
SELECT seq, sensor_id, temp, mean, sd, (temp - mean) / sd AS z
FROM v JOIN m USING (sensor_id) WHERE ts >= {TRAIN_END} AND abs((temp - mean) / sd) > 3
"""


def fit_anomaly_model(spark: SparkSession, folder: str, out: str | None = None,
                      mode: str = "errorifexists") -> str:
    """Fit each sensor's normal temp on the first week and store the model as a table."""
    v = event_readings(spark, folder)
    path = out or new_work_dir(spark, "temp_model")
    S.fit_normal_model(v.filter(F.col("ts") < TRAIN_END)).write.mode(mode).parquet(path)
    return path


def temp_anomaly_score(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Later readings more than three deviations from their sensor's first-week mean,
    scored with the stored model."""
    path = model_path or fit_anomaly_model(spark, folder)
    model = spark.read.parquet(path)
    later = event_readings(spark, folder).filter(F.col("ts") >= TRAIN_END)
    return S.score_anomalies(later, model).select("seq", "sensor_id", "temp", "mean", "sd", "z")


def sensor_profile_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Sensors grouped by their daily temperature profile with k-means."""
    return profile_clusters(event_readings(spark, folder), k=k)


def approx_distinct_sensors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of arrival: estimated distinct sensors and the exact row count."""
    return S.distinct_sensors_hourly(readings(spark, folder))


def approx_temp_quantiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: approximate median and 95th percentile of temp."""
    return S.temp_quantiles_daily(event_readings(spark, folder))
