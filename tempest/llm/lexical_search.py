"""Ranked lexical search: the best documents for each of many queries.

A document is a vector with an impact for each term: the term's weight times its
saturated count, all integers. A query asks for the greatest sums of the impacts of
its terms. Documents are ordered by the length of their vectors and searched in
buckets of similar length. By the Cauchy-Schwarz inequality a bucket of short
vectors cannot beat what a query has found already, and is skipped. Inside a bucket,
the greatest impact of each term tells which terms a better document must hold; the
documents with these terms are bounded again and the rest are scored exactly.

Queries are taken in blocks with a bounded number of terms. Only a block's terms,
their counts and the best scores so far are held in memory.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempest.llm.tables import stored

#: Terms (of all queries together) that are searched at a time, and documents of one bucket.
BLOCK_TERMS, BUCKET = 250_000, 4096
#: Part in a thousand of the count at which a term's impact is half its limit, for a
#: text of average length: fixed part and part that grows with the text's length.
FIXED, BY_LENGTH = 10, 90
#: Upper-case letters to lower case, other letters and digits as they are, all else to blanks.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters and digits. Only A to Z are lower-cased; every character
    outside ASCII counts as a letter."""
    return (text or b"").translate(_FOLD).split()


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id`` and ``term`` for each different term of each query. Rows that
    repeat an id are one query with the terms of all."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["term"] = [list(set(terms(text))) for text in rows.text]
            yield rows[["item_id", "term"]].explode("term").dropna()

    texts = queries.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(split, "item_id long, term binary").distinct()


def counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n`` and, for those in ``vocabulary``, their
    numbers and counts. Documents without terms are left out."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text in zip(rows.doc_id, rows.text):
                found = terms(text)
                if found:
                    held = Counter(map(vocabulary.get, found))
                    held.pop(None, None)
                    out.append((doc_id, len(found), list(held), list(held.values())))
            yield pd.DataFrame(out, columns=["doc_id", "n", "terms", "counts"])

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<long>")


def with_impacts(profiles: DataFrame, weights: np.ndarray, documents: int, all_terms: int) -> DataFrame:
    """Per document with a term of weight: ``terms``, their ``impacts`` and the ``length`` of that vector."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("terms")
            sizes = np.diff(held.offsets.to_numpy())
            found, counts = held.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
            half = FIXED + (BY_LENGTH * documents * batch.column("n").to_numpy()) // all_terms
            impacts = weights[found] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(half, sizes)))
            row = np.repeat(np.arange(len(sizes)), sizes)
            length = np.sqrt(np.bincount(row, impacts.astype(float) ** 2, len(sizes)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(length), held, pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(impacts))], ["doc_id", "length", "terms", "impacts"])

    return profiles.mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<long>").where("length > 0")


class Bucket:
    """Documents of similar vector length, with the places and impacts of each term."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch.column("doc_id").to_numpy()
        self.lengths = batch.column("length").to_numpy()
        sizes = np.diff(batch.column("terms").offsets.to_numpy())
        found, impacts = batch.column("terms").flatten().to_numpy(), batch.column("impacts").flatten().to_numpy()
        order = np.argsort(found, kind="stable")
        self.places, self.impacts = np.repeat(np.arange(len(sizes)), sizes)[order], impacts[order]
        self.terms, self.starts = np.unique(found[order], return_index=True)
        self.ends = np.r_[self.starts[1:], len(found)]
        self.most = np.maximum.reduceat(self.impacts, self.starts)
        self.longest = self.lengths.max()

    def search(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of all documents that score ``least`` or more."""
        nothing = self.ids[:0], self.ids[:0]
        # a little more, for rounding: no sum of impacts exceeds the vector's length times the root of their number
        if self.longest * math.sqrt(len(query)) * (1 + 1e-9) < least:
            return nothing
        at = np.flatnonzero(np.isin(self.terms, query, assume_unique=True))
        at = at[np.argsort(-self.most[at], kind="stable")]
        left = np.cumsum(self.most[at][::-1])[::-1]  # the most that this term and those after it can add
        needed = int(np.searchsorted(-left, -least, side="right"))
        if not needed:
            return nothing
        scores, squares = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids))
        for i in at[:needed]:
            places, impacts = self.places[self.starts[i]: self.ends[i]], self.impacts[self.starts[i]: self.ends[i]]
            scores[places] += impacts
            squares[places] += impacts.astype(float) ** 2
        alive = np.flatnonzero(scores)
        if needed < len(at):
            rest = np.sqrt(np.maximum(self.lengths[alive] ** 2 * (1 + 1e-9) - squares[alive], 0) * (len(at) - needed)) * (1 + 1e-9)
            alive = alive[scores[alive] + np.minimum(rest, left[needed]) >= least]
            for i in at[needed:]:
                places = self.places[self.starts[i]: self.ends[i]]
                here = np.minimum(np.searchsorted(places, alive), len(places) - 1)
                holds = places[here] == alive
                scores[alive[holds]] += self.impacts[self.starts[i] + here[holds]]
        alive = alive[scores[alive] >= least]
        return scores[alive], self.ids[alive]


def search_buckets(docs: DataFrame, queries: dict[int, np.ndarray], k: int, least: dict[int, int]) -> DataFrame:
    """The best ``k`` documents of each partition for each query, read in the given
    order, if they score as much as ``least`` says."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in batches:
            for start in range(0, len(batch), BUCKET):
                bucket = Bucket(batch.slice(start, BUCKET))
                for item, query in queries.items():
                    held = best.get(item)
                    floor = max(least.get(item, 1), int(held[0][-1]) if held and len(held[0]) == k else 1)
                    scores, ids = bucket.search(query, floor)
                    if len(ids):
                        if held:
                            scores, ids = np.r_[held[0], scores], np.r_[held[1], ids]
                        order = np.lexsort((ids, -scores))[:k]
                        best[item] = scores[order], ids[order]
        for item, (scores, ids) in best.items():
            yield pa.RecordBatch.from_pydict({"item_id": np.full(len(ids), item), "doc_id": ids, "score": scores})

    return docs.mapInArrow(run, "item_id long, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    held: dict[int, list[int]] = {}
    for item, term in asked.toLocalIterator():
        held.setdefault(item, []).append(vocabulary.setdefault(bytes(term), len(vocabulary)))
    queries = {item: np.sort(np.array(numbers, np.int32)) for item, numbers in held.items()}

    profiles = stored(counted(docs, vocabulary), "term-counts")
    documents, all_terms = profiles.agg(F.count("*"), F.sum("n")).first()
    holding = profiles.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[holding.term] = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding["count"]]

    weighed = stored(with_impacts(profiles, weights, documents, all_terms or 1), "term-impacts")
    order = [F.desc("length"), F.col("doc_id")]
    # the longest vectors first: what they score is the least that all others must
    head = _ranked(search_buckets(weighed.orderBy(*order).limit(BUCKET), queries, k, {}), k)
    least = {r.item_id: r.score for r in head.where(F.col("rank") == k).collect()}
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = weighed.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    return _ranked(search_buckets(ordered, queries, k, least), k)


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` documents
    with the highest scores for each query; equal scores by rising ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    Only scores above 0 are listed, so a query may have fewer rows or none. Null and
    empty texts hold no terms; rows with a null id take no part. Rows that repeat a
    query's id are one query; a repeated document is listed as often as it stands.
    """
    asked = stored(query_terms(queries), "query-terms")
    blocks = math.ceil(asked.count() / BLOCK_TERMS)
    if not blocks:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    parts = [_search_block(docs, asked.where(block == b), k) for b in range(blocks)]
    found = stored(parts[0], "best-documents") if blocks > 1 else parts[0]
    for part in parts[1:]:
        found = found.union(stored(part, "best-documents"))
    return found
