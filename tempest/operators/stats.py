"""Per-sensor statistics: daily summaries, trends, anomaly scores, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.functions.time import utc_day

#: Start of the time axis for trends: 1 March 2024 00:00 UTC.
TREND_ORIGIN = 1709251200


def daily_stats(df: DataFrame, key: str = "sensor_id", ts: str = "ts",
                temp: str = "temp") -> DataFrame:
    """Per key and UTC day: rows, min, max and mean temp."""
    return (df.groupBy(key, utc_day(F.col(ts)).alias("day"))
              .agg(F.count(F.lit(1)).alias("rows"), F.min(temp).alias("min_temp"),
                   F.max(temp).alias("max_temp"), F.avg(temp).alias("mean_temp")))


def latest_per_day(df: DataFrame, key: str = "sensor_id", ts: str = "ts",
                   temp: str = "temp", order: str = "seq") -> DataFrame:
    """Per key and UTC event day: the temp of the last row to arrive."""
    return (df.groupBy(key, utc_day(F.col(ts)).alias("day"))
              .agg(F.max_by(temp, order).alias(temp), F.max(order).alias(f"last_{order}")))


def latest_day_map(per_day: DataFrame, key: str = "sensor_id", temp: str = "temp") -> DataFrame:
    """One row per key with a map from day to the day's last temp."""
    return per_day.groupBy(key).agg(F.map_from_entries(
        F.collect_list(F.struct(F.col("day"), F.col(temp)))).alias("temp_by_day"))


def reduce_per_key(df: DataFrame, key: str = "sensor_id", order: str = "seq",
                   ts: str = "ts", temp: str = "temp") -> DataFrame:
    """Fold each key into one record: lowest temp, ts of the last arrival, rows."""
    return df.groupBy(key).agg(F.min(temp).alias(temp), F.max_by(ts, order).alias(ts),
                               F.count(F.lit(1)).alias("rows"))


def temp_trend(df: DataFrame, key: str = "sensor_id", ts: str = "ts", temp: str = "temp",
               origin: int = TREND_ORIGIN) -> DataFrame:
    """Least-squares line temp = intercept + slope * days since ``origin``.

    Uses Spark's streaming-stable covariance and variance aggregates. Keys
    with a single distinct time are left out.
    """
    x = (F.col(ts) - origin) / 86400.0
    g = (df.withColumn("_x", x).groupBy(key)
           .agg(F.count(F.lit(1)).alias("rows"), F.covar_pop("_x", temp).alias("_cxy"),
                F.var_pop("_x").alias("_vx"), F.avg("_x").alias("_mx"), F.avg(temp).alias("_my"),
                F.min("_x").alias("_lo"), F.max("_x").alias("_hi")))
    g = g.filter(F.col("_hi") > F.col("_lo"))
    slope = F.col("_cxy") / F.col("_vx")
    return g.select(key, "rows", slope.alias("slope"),
                    (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def fit_normal_model(train: DataFrame, key: str = "sensor_id", temp: str = "temp",
                     min_rows: int = 30) -> DataFrame:
    """Per key with at least ``min_rows`` rows: mean and sample deviation of temp.

    Keys with zero deviation cannot be scored and are left out.
    """
    return (train.groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(temp).alias("mean"),
                 F.stddev_samp(temp).alias("sd"))
            .filter((F.col("rows") >= min_rows) & (F.col("sd") > 0))
            .select(key, "mean", "sd"))


def score_anomalies(df: DataFrame, model: DataFrame, z_limit: float = 3.0,
                    key: str = "sensor_id", temp: str = "temp") -> DataFrame:
    """Rows more than ``z_limit`` deviations from their key's fitted mean.

    The model has one row per key; it is joined, not broadcast blindly, and
    adaptive execution broadcasts it when its measured size is small.
    """
    z = (F.col(temp) - F.col("mean")) / F.col("sd")
    return df.join(model, key).withColumn("z", z).filter(F.abs(F.col("z")) > z_limit)


def approx_distinct(col: str, lg_k: int = 14):
    """Distinct-count sketch estimate (HLL, mergeable across tasks).

    Small sets are counted exactly by the sketch's list mode; larger ones have
    a relative standard error near 1 / sqrt(2^lg_k). The sketch skips empty
    strings, so every value gets a letter in front.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(col)), lg_k))


def distinct_sensors_hourly(df: DataFrame, key: str = "sensor_id",
                            clock: str = "arrived_at") -> DataFrame:
    """Per hour of arrival: estimated distinct keys and exact row count."""
    return (df.groupBy(F.date_trunc("hour", F.col(clock)).alias("hour"))
              .agg(approx_distinct(key).alias("est_sensors"), F.count(F.lit(1)).alias("rows")))


def temp_quantiles_daily(df: DataFrame, key: str = "sensor_id", ts: str = "ts",
                         temp: str = "temp", accuracy: int = 10000) -> DataFrame:
    """Per key and UTC day: approximate median and 95th percentile of temp.

    ``percentile_approx`` returns values present in the group, within
    ``rows / accuracy`` positions of the exact rank.
    """
    q = F.percentile_approx(temp, [0.5, 0.95], accuracy)
    return (df.groupBy(key, utc_day(F.col(ts)).alias("day"))
              .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
              .select(key, "day", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))
