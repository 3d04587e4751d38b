"""Per-key running reductions in arrival order, one output per input row.

All of them rest on :func:`tempest.operators.keyed.keyed_scan`, so a hot key
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.operators.keyed import Scan, keyed_scan, last_values


def previous_value(df: DataFrame, key: str, order: str, value: str, name: str,
                   default=None, **kw) -> DataFrame:
    """The key's previous row's ``value``; ``default`` (or null) on its first row."""
    out = keyed_scan(df, [key], [order], [Scan(name, "last", value, inclusive=False)], **kw)
    if default is not None:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(default)))
    return out


def running_min(df: DataFrame, key: str = "sensor_id", order: str = "seq",
                value: str = "temp", keep_first: str = "ts", **kw) -> DataFrame:
    """Lowest ``value`` so far; ``keep_first`` is taken from the key's first row."""
    return keyed_scan(df, [key], [order],
                      [Scan(value, "min", value), Scan(keep_first, "first", keep_first)], **kw)


def running_reduce(df: DataFrame, key: str = "sensor_id", order: str = "seq",
                   value: str = "temp", **kw) -> DataFrame:
    """Lowest ``value`` so far; other fields stay the current row's."""
    return keyed_scan(df, [key], [order], [Scan(value, "min", value)], **kw)


def running_min_by(df: DataFrame, key: str = "sensor_id", order: str = "seq",
                   value: str = "temp", carry: tuple[str, ...] = ("ts",), **kw) -> DataFrame:
    """The whole record holding the lowest ``value`` so far; ties go to the
    earlier row. Adds ``min_seq`` and replaces ``value`` and ``carry``."""
    rec = F.struct(F.col(value).alias("v"), F.col(order).alias("o"),
                   *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
    out = keyed_scan(df, [key], [order], [Scan("_best", "min", rec)], **kw)
    out = out.withColumn("min_" + order, F.col("_best.o")).withColumn(value, F.col("_best.v"))
    for i, c in enumerate(carry):
        out = out.withColumn(c, F.col(f"_best.c{i}"))
    return out.drop("_best")


def last_n(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "temp",
           n: int = 5, name: str = "temps", **kw) -> DataFrame:
    """The key's last ``n`` values up to and including each row, oldest first."""
    return last_values(df, [key], [order], value, n, name, **kw)
