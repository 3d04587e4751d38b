"""Changelog encodings of a continuously updated per-key count.

A keyed count over a stream changes with every row. Sinks see those changes
either as a retract log (withdraw the old row, add the new one) or as an
upsert log (one keyed message per change). Both are built from the running
count per key in arrival order, without holding a key in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.operators.keyed import row_numbers


class UpdatingResultError(ValueError):
    """An append-only sink was given a result whose rows change over time."""


def require_append_only(mode: str) -> None:
    """File and topic sinks accept only insert-only results."""
    if mode != "append":
        raise UpdatingResultError(
            f"this sink only accepts append-only results, not {mode!r} results")


def upsert_count_log(df: DataFrame, key: str = "sensor_id", order: str = "seq",
                     key_name: str = "id", **kw) -> DataFrame:
    """One ``(order, id, cnt)`` message per row: the key's count so far.

    Keeping the message with the highest ``order`` per id gives the final count.
    """
    n = row_numbers(df.select(key, order), [key], [order], "cnt", **kw)
    return n.select(order, F.col(key).alias(key_name), "cnt")


def retract_count_log(df: DataFrame, key: str = "sensor_id", order: str = "seq",
                      key_name: str = "id", **kw) -> DataFrame:
    """Retract log of the running count: the k-th row of a key emits
    ``(false, id, k-1)`` (except for k = 1) and ``(true, id, k)``.

    N rows over K keys give 2N - K messages.
    """
    up = upsert_count_log(df, key, order, key_name, **kw)
    msgs = F.when(F.col("cnt") > 1,
                  F.array(F.struct(F.lit(False).alias("is_add"), (F.col("cnt") - 1).alias("c")),
                          F.struct(F.lit(True).alias("is_add"), F.col("cnt").alias("c")))
                  ).otherwise(F.array(F.struct(F.lit(True).alias("is_add"),
                                               F.col("cnt").alias("c"))))
    return (up.select(order, key_name, F.explode(msgs).alias("m"))
              .select(order, F.col("m.is_add").alias("is_add"), key_name,
                      F.col("m.c").alias("cnt")))


def apply_retract_log(log: DataFrame, key_name: str = "id") -> DataFrame:
    """The table a retract log describes: adds minus withdrawals, as a multiset."""
    signed = F.when(F.col("is_add"), 1).otherwise(-1)
    return (log.groupBy(key_name, "cnt").agg(F.sum(signed).alias("_m"))
               .filter(F.col("_m") > 0)
               .select(key_name, "cnt", F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("_i"))
               .drop("_i"))


def final_counts(df: DataFrame, key: str = "sensor_id", key_name: str = "id") -> DataFrame:
    """Rows per key: the state every count changelog converges to."""
    return df.groupBy(F.col(key).alias(key_name)).agg(F.count(F.lit(1)).alias("cnt"))
