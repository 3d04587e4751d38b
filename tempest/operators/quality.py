"""Row validity, quarantine reasons and arrival-delay checks for readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.functions.time import MILLIS_THRESHOLD, epoch_seconds


def temp_ok(temp: str = "temp") -> Column:
    """Temperature present and a number (not NaN)."""
    return F.col(temp).isNotNull() & ~F.isnan(F.col(temp))


def event_time_ok(ts: str = "ts") -> Column:
    """Event time present and in seconds (not a millisecond value)."""
    return F.col(ts).isNotNull() & (F.col(ts) < F.lit(MILLIS_THRESHOLD))


def usable_temps(df: DataFrame, temp: str = "temp") -> DataFrame:
    """Rows whose temperature can be compared and aggregated."""
    return df.filter(temp_ok(temp))


def usable_events(df: DataFrame, ts: str = "ts", temp: str = "temp") -> DataFrame:
    """Rows usable for event-time work: valid time and temperature."""
    return df.filter(event_time_ok(ts) & temp_ok(temp))


def quarantine_reason(ts: str = "ts", temp: str = "temp") -> Column:
    """First problem of a reading, or ``ok``."""
    return (F.when(F.col(ts).isNull(), "null_ts")
            .when(F.col(ts) >= F.lit(MILLIS_THRESHOLD), "ms_ts")
            .when(F.col(temp).isNull(), "null_temp")
            .when(F.isnan(F.col(temp)), "nan_temp")
            .otherwise("ok"))


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: usable rows, and the rest with their reason."""
    r = df.withColumn("reason", quarantine_reason())
    return r.filter(F.col("reason") == "ok").drop("reason"), r.filter(F.col("reason") != "ok")


def arrival_delay_stats(df: DataFrame, key: str = "sensor_id", ts: str = "ts",
                        arrived: str = "arrived_at", late_after_s: int = 60) -> DataFrame:
    """Per key: how far arrival lags event time, in whole seconds."""
    d = df.filter(event_time_ok(ts)).withColumn(
        "_delay", epoch_seconds(F.col(arrived)) - F.col(ts))
    return (d.groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("_delay").alias("min_delay"),
                 F.max("_delay").alias("max_delay"),
                 F.avg("_delay").alias("mean_delay"),
                 F.count(F.when(F.col("_delay") > late_after_s, 1)).alias("late_rows")))


def daily_quality(df: DataFrame, key: str = "sensor_id", ts: str = "ts", temp: str = "temp",
                  arrived: str = "arrived_at", order: str = "seq", late_after_s: int = 60) -> DataFrame:
    """Per key and UTC day of arrival: rows, rows per quarantine reason, rows
    arriving more than ``late_after_s`` after their event time, and
    redeliveries (copies of an earlier row with equal key, ts and temp).

    Copies are found by joining each row to its copy group's first ``order``
    (a combining aggregation); adaptive execution splits a hot copy group.
    """
    rows = df.select(key, ts, temp, arrived, order).alias("r")
    first = (df.groupBy(key, ts, temp).agg(F.min(order).alias("_first"))
               .select(F.col(key).alias("_k"), F.col(ts).alias("_ts"), F.col(temp).alias("_temp"),
                       "_first").alias("f"))
    cond = (F.col(f"r.{key}").eqNullSafe(F.col("f._k")) & F.col(f"r.{ts}").eqNullSafe(F.col("f._ts"))
            & F.col(f"r.{temp}").eqNullSafe(F.col("f._temp")))
    d = rows.join(first, cond, "left").select(f"r.{key}", f"r.{ts}", f"r.{temp}", f"r.{arrived}",
                                              f"r.{order}", "f._first")
    reason = quarantine_reason(ts, temp)
    delay = epoch_seconds(F.col(arrived)) - F.col(ts)
    return (d.withColumn("_reason", reason)
             .groupBy(key, F.to_date(F.col(arrived)).alias("day"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count(F.when(F.col("_reason") == "null_ts", 1)).alias("null_ts"),
                  F.count(F.when(F.col("_reason") == "ms_ts", 1)).alias("ms_ts"),
                  F.count(F.when(F.col("_reason") == "null_temp", 1)).alias("null_temp"),
                  F.count(F.when(F.col("_reason") == "nan_temp", 1)).alias("nan_temp"),
                  F.count(F.when(event_time_ok(ts) & (delay > late_after_s), 1)).alias("late_arrivals"),
                  F.count(F.when(F.col(order) > F.col("_first"), 1)).alias("redelivered")))


def staleness(df: DataFrame, key: str = "sensor_id", ts: str = "ts", arrived: str = "arrived_at",
              silent_after_s: int = 3600) -> DataFrame:
    """Per key: rows, last arrival, last usable event time, and how many whole
    seconds its last arrival lies before the feed's latest arrival; ``silent``
    when that exceeds ``silent_after_s``.

    The feed's latest arrival is one value, read with a single aggregate and
    used as a literal.
    """
    latest = df.agg(F.max(arrived)).first()[0]
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.max(arrived).alias("last_arrival"),
        F.max(F.when(event_time_ok(ts), F.col(ts))).alias("last_event_ts"))
    lag = epoch_seconds(F.lit(latest)) - epoch_seconds(F.col("last_arrival"))
    return per_key.withColumn("lag_s", lag).withColumn("silent", F.col("lag_s") > silent_after_s)
