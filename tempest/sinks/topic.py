"""Publishing to and reading from a Kafka topic.

The encode step builds Kafka's ``key``/``value`` binary columns; the
transport is Spark's own Kafka source and sink (``format("kafka")``), which
needs the ``spark-sql-kafka`` package on the classpath. Kafka writes are
at-least-once: a replayed batch can publish a message twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions.formatting import double_text
from tempest.operators.changelog import require_append_only
from tempest.sources.lines import accepted, parse_topic


def encode_messages(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Kafka-shaped rows: ``key`` (binary, null when no key) and ``value`` (UTF-8 bytes)."""
    k = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    return df.select(k.alias("key"), value.cast("binary").alias("value"))


def publish(messages: DataFrame, bootstrap_servers: str, topic: str,
            changelog: str = "append", checkpoint: str | None = None, options: dict | None = None):
    """Write encoded messages to ``topic``. Streams need a checkpoint folder;
    updating results are refused."""
    require_append_only(changelog)
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **(options or {})}
    if messages.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming publish needs a checkpoint folder")
        return (messages.writeStream.format("kafka").options(**opts)
                .option("checkpointLocation", checkpoint).outputMode("append").start())
    messages.write.format("kafka").options(**opts).save()
    return None


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str,
              options: dict | None = None) -> DataFrame:
    """Stream a topic from the earliest offset; progress is committed in the
    query's checkpoint, so a restart resumes after the last processed offset."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": "earliest", **(options or {})}
    return (spark.readStream.format("kafka").options(**opts).load()
            .withColumnRenamed("partition", "kafka_partition"))


def sensor_csv_messages(messages: DataFrame, sensor_id: str = "sensor_1") -> DataFrame:
    """Messages of one sensor re-encoded as ``id,temp`` CSV text, with the
    position of the input message; values that do not parse are skipped."""
    kept = accepted(parse_topic(messages)).filter(F.col("sensor_id") == sensor_id)
    return kept.select("kafka_partition", "offset",
                       F.concat(F.lit(f"{sensor_id},"), double_text(F.col("temp"))).alias("value"))
