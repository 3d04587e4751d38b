"""Dropping redelivered readings and producer retries.

Copies are found with a grouped aggregation, never a window: partial
aggregation collapses copies before the shuffle, so even a group holding a
large share of all rows costs one small record per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KEPT_BY_GROUPING = (T.IntegralType, T.StringType, T.BinaryType, T.BooleanType, T.DateType, T.TimestampType)


def keep_first_copy(df: DataFrame, copy_keys: list[str], order: str) -> DataFrame:
    """Of each group of rows equal in ``copy_keys``, the row with the lowest ``order``.

    Nulls equal nulls and NaN equals NaN, as in Spark grouping. All columns of
    the kept row are returned unchanged.
    """
    # grouping turns -0.0 into 0.0, so only whole numbers, texts and times are taken from the keys
    exact = {c: f"_key{i}" for i, c in enumerate(copy_keys) if isinstance(df.schema[c].dataType, _KEPT_BY_GROUPING)}
    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(copy_keys)]
    first = [F.min(order).alias(order) if c == order else F.min_by(c, order).alias(c) for c in df.columns if c not in exact]
    return df.groupBy(*keys).agg(*first).withColumnsRenamed({k: c for c, k in exact.items()}).select(*df.columns)


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Readings without redeliveries: first arrival of each (sensor, ts, temp)."""
    return keep_first_copy(readings, ["sensor_id", "ts", "temp"], "seq")


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Topic messages without producer retries: lowest offset per (partition, key, value)."""
    m = messages.select("kafka_partition", "offset", "msg_key", "value")
    return (m.groupBy("kafka_partition", "msg_key", "value")
             .agg(F.min("offset").alias("offset"))
             .select("kafka_partition", "offset", "msg_key", "value"))
