"""Bulk indexing of documents into a search index (for example Elasticsearch)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.functions.formatting import double_text


def reading_documents(df: DataFrame, with_doc_id: str | None = "seq") -> DataFrame:
    """One document per reading, all values as strings: ``id``, ``temp``, ``ts``.

    ``doc_id`` (from ``with_doc_id``) makes a replayed batch overwrite its
    own documents instead of adding copies.
    """
    cols = [F.col("sensor_id").alias("id"), double_text(F.col("temp")).alias("temp"),
            F.col("ts").cast("string").alias("ts")]
    if with_doc_id:
        cols.append(F.col(with_doc_id).cast("string").alias("doc_id"))
    return df.select(*cols)


def bulk_index(docs: DataFrame, index: str, client_factory: Callable,
               doc_id: str | Column | None = "doc_id", batch_size: int = 500, version: str | None = None) -> None:
    """Index every row as a JSON document, in bulk requests per task.

    ``client_factory()`` runs once per task and returns an object with
    ``bulk(index, actions)`` and ``close()``; each action is
    ``(doc_id or None, json_text)``.

    ``version`` names a column of whole numbers that rises with every update of a
    document. Actions then are ``(doc_id, json_text, version)``, and the index must
    leave out those that are not newer than what it holds (external versioning). So
    every row is one update, in any order and however often it is sent, and the
    newest one stays.
    """
    body = [c for c in docs.columns if c not in (doc_id, version)]
    idc = F.col(doc_id) if isinstance(doc_id, str) else (doc_id if doc_id is not None else F.lit(None))
    rows = docs.select(idc.cast("string").alias("_id"),
                       F.to_json(F.struct(*[F.col(c) for c in body])).alias("_doc"),
                       *([F.col(version).alias("_version")] if version else []))

    def send(it):
        client = client_factory()
        try:
            actions = []
            for r in it:
                actions.append(tuple(r))
                if len(actions) >= batch_size:
                    client.bulk(index, actions)
                    actions = []
            if actions:
                client.bulk(index, actions)
        finally:
            client.close()

    rows.foreachPartition(send)
