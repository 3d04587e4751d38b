"""Synthetic readings: a keys x ticks table of random walks, built by Spark.

Each key starts uniform in [0, 100) and adds a standard normal step before
each row. The draws are hashed from (seed, key, tick), so the table is the
same however it is partitioned, and the walk is a running sum per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.operators.keyed import Scan, keyed_scan


def _uniform(seed: int, *cols) -> F.Column:
    """A uniform draw in [0, 1) from a 64-bit hash of the seed and columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def generate_readings(spark: SparkSession, keys: int = 10, ticks: int = 100,
                      start_ts: int = 1709251200, tick_s: int = 2, seed: int = 42,
                      id_prefix: str = "sensor") -> DataFrame:
    """``keys * ticks`` readings ``(seq, sensor_id, ts, temp)``."""
    grid = spark.range(keys * ticks).select((F.col("id") % keys).alias("k"),
                                            (F.col("id") / keys).cast("long").alias("t"))
    u1 = F.greatest(_uniform(seed, F.lit(1), F.col("k"), F.col("t")), F.lit(1e-12))
    u2 = _uniform(seed, F.lit(2), F.col("k"), F.col("t"))
    normal = F.sqrt(-2.0 * F.log(u1)) * F.cos(2 * 3.141592653589793 * u2)
    start = _uniform(seed, F.lit(0), F.col("k")) * 100.0
    steps = grid.select(
        (F.col("t") * keys + F.col("k") + 1).alias("seq"),
        F.concat(F.lit(id_prefix), (F.col("k") + 1).cast("string")).alias("sensor_id"),
        (F.lit(start_ts) + F.col("t") * tick_s).alias("ts"),
        start.alias("_start"), normal.alias("_step"))
    walked = keyed_scan(steps, ["sensor_id"], ["seq"], [Scan("_walk", "sum", "_step")])
    return walked.select("seq", "sensor_id", "ts",
                         F.round(F.col("_start") + F.col("_walk"), 1).alias("temp"))
