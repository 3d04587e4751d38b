"""Running a stream to the end of its available input, and batch-versioned upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def run_available(query_builder, timeout_s: float | None = None) -> None:
    """Start a ``DataStreamWriter`` with the ``availableNow`` trigger and wait
    until it has processed everything available.

    With ``timeout_s``, a run that takes longer is stopped and raises
    ``TimeoutError``: its sink holds only part of the result.
    """
    q = query_builder.trigger(availableNow=True).start()
    try:
        ended = q.awaitTermination(timeout_s) if timeout_s is not None else q.awaitTermination() or True
        if q.exception() is not None:
            raise q.exception()
        if not ended:
            raise TimeoutError(f"the stream had not processed all its input after {timeout_s} s")
    finally:
        if q.isActive:
            q.stop()


def versioned_upsert_writer(table_path: str, key_cols: list[str]):
    """A ``foreachBatch`` function that upserts each batch's rows by key.

    Each micro-batch is written to its own ``batch_id=<n>`` folder, replacing
    any earlier attempt of the same batch, so a replay after a restart cannot
    double-apply a batch. :func:`read_upserted` resolves the table to the row
    of the highest batch per key.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}"))
    write.key_cols = key_cols
    return write


def read_upserted(spark: SparkSession, table_path: str, key_cols: list[str],
                  schema=None) -> DataFrame:
    """The current table: per key, the row written by the latest batch."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    d = reader.parquet(table_path)
    value_cols = [c for c in d.columns if c not in key_cols and c != "batch_id"]
    latest = F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v")
    return d.groupBy(*key_cols).agg(latest).select(*key_cols, *[F.col(f"_v.{c}").alias(c)
                                                               for c in value_cols])
