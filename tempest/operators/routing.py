"""Labelling, routing and merging of reading streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_high_low(df: DataFrame, threshold: float = 30.0, temp: str = "temp",
                   name: str = "label") -> DataFrame:
    """``high`` when temp is at least ``threshold`` (inclusive), else ``low``."""
    return df.withColumn(name, F.when(F.col(temp) >= threshold, "high").otherwise("low"))


def select_labels(df: DataFrame, *labels: str, name: str = "label") -> DataFrame:
    """Rows carrying any of ``labels``."""
    return df.filter(F.col(name).isin(list(labels)))


def route_side_output(df: DataFrame, threshold: float = 30.0, temp: str = "temp",
                      side: str = "low", main: str = "main") -> DataFrame:
    """Route column: ``main`` when temp is strictly above ``threshold``, else ``side``."""
    return df.withColumn("route", F.when(F.col(temp) > threshold, main).otherwise(side))


def split_routes(df: DataFrame, routes: dict[str, list[str]]) -> dict[str, DataFrame]:
    """One projection per route, for writing each route to its own sink."""
    return {r: df.filter(F.col("route") == r).select(*cols) for r, cols in routes.items()}


def connect_co_map(high: DataFrame, low: DataFrame, high_cols: dict[str, Column],
                   low_cols: dict[str, Column]) -> DataFrame:
    """Merge two differently shaped streams, each mapped by its own projection.

    Columns missing on one side are null there.
    """
    h = high.select(*[c.alias(k) for k, c in high_cols.items()])
    lo = low.select(*[c.alias(k) for k, c in low_cols.items()])
    return h.unionByName(lo, allowMissingColumns=True)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose ``col`` begins with exactly ``prefix`` (case-sensitive, untrimmed)."""
    return df.filter(F.col(col).startswith(prefix))
