"""Exact search for the vectors with the greatest inner products.

All vectors are dealt evenly into stripes. A task holds one stripe at a time and
reads the queries past it in batches. Queries times stripe is a matrix product,
taken in tiles; of each tile only the best of each query are kept. The short lists
of all stripes are merged in a tree. Components are scaled to integers first, so
scores are exact and the same in any order of work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempest.llm.tables import stored
from tempest.llm.vectors import scaled

SCALE = 64
#: Queries and vectors of one matrix product.
TILE = 512, 8192
#: Components that a task holds at most, and vectors that are worth a stripe.
STRIPE_VALUES, LEAST_STRIPE = 1 << 22, 2048
#: Lists that are merged at a time.
FAN_IN = 32
NONE = np.iinfo(np.int64).min


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest type in which no inner product of rows of ``a`` and ``b`` is
    rounded: no sum of products exceeds the product of the lengths."""
    most = math.prod(np.linalg.norm(x.astype(np.float64), axis=1).max(initial=0) for x in (a, b))
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def leading(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores in each row; of equal ones, the first."""
    n = scores.shape[1]
    if n <= k:
        return np.broadcast_to(np.arange(n), scores.shape)
    if max(-int(scores.min(initial=0)), int(scores.max(initial=0))) < (1 << 62) // n:
        return np.argpartition(scores * n - np.arange(n), n - k, axis=1)[:, n - k:]
    return np.argsort(~scores, axis=1, kind="stable")[:, :k]


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best vectors for each query, in any order. ``ids``
    rise. Vectors with the query's own id are left out; missing places score ``NONE``."""
    exact = exact_type(queries, vectors)
    queries = queries.astype(exact)
    top, names = np.full((len(queries), k), NONE), np.zeros((len(queries), k), np.int64)
    for at in range(0, len(vectors), TILE[1]):
        scores = (queries @ vectors[at: at + TILE[1]].astype(exact).T).astype(np.int64)
        place = leading(scores, k + 1)  # one more, since the query itself may be among them
        found, found_names = np.take_along_axis(scores, place, 1), ids[at + place]
        found[found_names == query_ids[:, None]] = NONE
        top, names = np.hstack([top, found]), np.hstack([names, found_names])
        order = np.lexsort((names, ~top), axis=1)[:, :k]
        top, names = np.take_along_axis(top, order, 1), np.take_along_axis(names, order, 1)
    return top, names


class Stripe:
    """The vectors of one stripe, by length of vector, in order of their ids."""

    def __init__(self):
        self.parts: dict[int, tuple[list, list]] = {}
        self.whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        held = self.parts.setdefault(vectors.shape[1], ([], []))
        held[0].append(ids)
        held[1].append(vectors)

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray] | None:
        if length in self.parts:
            ids, vectors = self.parts.pop(length)
            self.whole[length] = np.concatenate(ids), np.concatenate(vectors)
        return self.whole.get(length)


def _search(k: int, scale: int):
    """Reads rows in the order of stripe, vectors before queries, and id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, stripe, last = None, Stripe(), None
        for batch in batches:
            numbers, asked, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("stripe", "asked", "id"))
            # rows that repeat an id are one row
            same = np.r_[last == (numbers[0], asked[0], ids[0]), (numbers[1:] == numbers[:-1]) & (asked[1:] == asked[:-1]) & (ids[1:] == ids[:-1])] \
                if len(ids) else np.zeros(0, bool)
            if len(ids):
                last = numbers[-1], asked[-1], ids[-1]
            vectors = [(rows[~same[rows]], matrix[~same[rows]]) for rows, matrix in scaled(batch, "vector", scale)]
            for number in np.unique(numbers):
                if number != now:
                    now, stripe = number, Stripe()
                for rows, matrix in vectors:
                    here = (numbers[rows] == number) & ~asked[rows]
                    if here.any():
                        stripe.add(ids[rows[here]], matrix[here])
                for rows, matrix in vectors:
                    here = np.flatnonzero((numbers[rows] == number) & asked[rows])
                    held = stripe.of_length(matrix.shape[1]) if len(here) else None
                    for at in range(0, len(here) if held else 0, TILE[0]):
                        part = here[at: at + TILE[0]]
                        query_ids = ids[rows[part]]
                        scores, names = best(query_ids, matrix[part], *held, k)
                        row, place = np.nonzero(scores != NONE)
                        yield pa.RecordBatch.from_pydict({
                            "query_id": query_ids[row], "id": names[row, place], "score": scores[row, place],
                            "stripe": np.full(len(row), number, np.int32)})
    return run


def _merged(lists: DataFrame, k: int, *by: str) -> DataFrame:
    """The ``k`` best of each group, ranked. Spark cuts the lists before it moves them, too."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def most_similar(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` vectors with
    the greatest inner product with each query; equal scores by rising id.

    Both inputs have columns ``id`` (long) and ``vector`` (array). Components count
    as ``floor(scale * component)``. A vector with the query's own id is no result
    for it. Null ids, null or empty vectors, and vectors with null or non-finite
    components take no part. Only vectors as long as the query are compared. Rows
    that repeat an id count once, with the least vector. Fewer than ``k`` rows stand
    where there are fewer vectors. Scores beyond a long wrap around.
    """
    spark = vectors.sparkSession
    queries, vectors = (x.where("id IS NOT NULL AND vector IS NOT NULL").select("id", "vector") for x in (queries, vectors))
    n, length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # few stripes repeat the queries less, but every core needs some
    stripes = max(1, math.ceil(n * (length or 1) / STRIPE_VALUES), min(2 * partitions, math.ceil(n / LEAST_STRIPE)))
    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(stripes)).cast("int").alias("stripe"), F.lit(False).alias("asked"), "id", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"), F.lit(True).alias("asked"), "id", "vector")
    rows = (dealt.union(asked).repartition(min(stripes, max(partitions, stripes // 4)), "stripe")
            .sortWithinPartitions("stripe", "asked", "id", "vector"))
    lists = stored(rows.mapInArrow(_search(k, scale), "query_id long, id long, score long, stripe int"), "best-of-stripes")
    while stripes > FAN_IN:
        stripes = math.ceil(stripes / FAN_IN)
        lists = _merged(lists.withColumn("stripe", F.col("stripe") % stripes), k, "query_id", "stripe").drop("rank")
    return _merged(lists, k, "query_id").select("query_id", "rank", "id", "score")
