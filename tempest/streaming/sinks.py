"""Streams into external stores: keyed upserts per micro-batch and topic to topic.

``foreachBatch`` hands each micro-batch to an ordinary batch writer. Keyed
upserts (JDBC ``MERGE``, search documents by id, hash fields) are idempotent,
so the at-least-once replay of a batch after a failure leaves the store
unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.sinks.topic import encode_messages, publish, sensor_csv_messages, subscribe
from tempest.streaming.runner import run_available


def upsert_counts_stream(readings: DataFrame, checkpoint: str,
                         write: Callable[[DataFrame, int], None], key: str = "sensor_id"):
    """Keep a count per key in an external store: each micro-batch's changed
    counts ``(id, cnt)`` go to ``write(batch, batch_id)``, an upsert by id."""
    counts = readings.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("cnt"))
    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(write))


def run_upsert_counts(spark: SparkSession, readings: DataFrame, checkpoint: str,
                      write: Callable[[DataFrame, int], None]) -> None:
    run_available(upsert_counts_stream(readings, checkpoint, write))


def topic_to_topic_stream(spark: SparkSession, bootstrap_servers: str, in_topic: str,
                          out_topic: str, checkpoint: str, sensor_id: str = "sensor_1"):
    """Read CSV readings from ``in_topic``, keep one sensor, publish
    ``id,temp`` CSV to ``out_topic``. Offsets are committed in the checkpoint,
    so a restart resumes after the last processed message."""
    msgs = subscribe(spark, bootstrap_servers, in_topic)
    out = encode_messages(sensor_csv_messages(msgs, sensor_id), F.col("value"))
    return publish(out, bootstrap_servers, out_topic, checkpoint=checkpoint)
