"""Keeping the latest value per key in a key-value hash (for example Redis ``HSET``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.functions.formatting import double_text


def latest_hash_fields(df: DataFrame, key: str = "sensor_id", value: str = "temp",
                       order: str = "seq") -> DataFrame:
    """One ``(field, value)`` per key: the text of the value of its last row.

    Reducing to one write per key per batch makes the write idempotent:
    replaying any suffix of the input writes the same values again.
    """
    return (df.groupBy(F.col(key).alias("field"))
              .agg(F.max_by(value, order).alias("_v"))
              .select("field", double_text(F.col("_v")).alias("value")))


def write_hash(fields: DataFrame, hash_name: str, client_factory: Callable,
               batch_size: int = 1000) -> None:
    """``HSET hash_name field value`` for every row, pipelined per task.

    ``client_factory()`` is called once per task on the executor and must
    return an object with ``hset(name, mapping=dict)`` and ``close()``.
    """
    def send(rows):
        client = client_factory()
        try:
            batch = {}
            for r in rows:
                batch[r["field"]] = r["value"]
                if len(batch) >= batch_size:
                    client.hset(hash_name, mapping=batch)
                    batch = {}
            if batch:
                client.hset(hash_name, mapping=batch)
        finally:
            client.close()

    fields.select("field", "value").foreachPartition(send)
