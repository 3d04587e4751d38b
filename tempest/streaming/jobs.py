"""Streaming jobs over the readings table read as a stream of Parquet files.

Each job runs to the end of the available input with a checkpoint under the
session's work folder, then returns what its sink holds. Running it again
with the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tempest.operators.keyed import rows_per_chunk_for
from tempest.operators.quality import usable_events, usable_temps
from tempest.plans import words as word_jobs
from tempest.session import apply_runtime_conf, new_work_dir, use_rocksdb_state
from tempest.sources.tables import read_table, stream_table
from tempest.streaming.alerts import JUMP_SCHEMA, jump_alert_stream, sensor_group
from tempest.streaming.runner import read_upserted, run_available, versioned_upsert_writer


def group_count_stream(readings: DataFrame) -> DataFrame:
    """The continuously updated count per sensor id (update mode)."""
    return readings.groupBy(F.col("sensor_id").alias("id")).agg(F.count(F.lit(1)).alias("cnt"))


def run_group_count(spark: SparkSession, source_folder: str, out: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the count stream from ``source_folder`` into ``out``.

    Counts live in the checkpointed state store; every batch's changed counts
    are upserted by id. Returns the table as it stands.
    """
    apply_runtime_conf(spark)
    src = stream_table(spark, source_folder, "readings", max_files_per_trigger)
    writer = (group_count_stream(src).writeStream.outputMode("update")
              .option("checkpointLocation", f"{out}/_checkpoint")
              .foreachBatch(versioned_upsert_writer(f"{out}/table", ["id"])))
    run_available(writer)
    return read_upserted(spark, f"{out}/table", ["id"])


def stream_group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count of readings per sensor id over the readings stream, kept in a
    checkpointed upsert table."""
    return run_group_count(spark, folder, new_work_dir(spark, "stream_group_count"))


#: Greater event times were sent in milliseconds.
MAX_SECONDS = 100_000_000_000


def window_min_drop_late_stream(readings: DataFrame, size: str = "15 seconds",
                                delay_plus_lateness: str = "63 seconds") -> DataFrame:
    """Event-time window minimum using Spark's watermark, set to the delay plus
    the allowed lateness. Rows behind the watermark are dropped; each window is
    emitted once, when the watermark passes its end (append mode)."""
    ev = usable_events(readings).withColumn("event_time", F.timestamp_seconds("ts"))
    return (ev.withWatermark("event_time", delay_plus_lateness)
              .groupBy("sensor_id", F.window("event_time", size).alias("w"))
              .agg(F.min("temp").alias("temp"), F.max_by("ts", "seq").alias("ts"))
              .select("sensor_id", F.unix_seconds(F.col("w.start")).alias("window_start"),
                      F.unix_seconds(F.col("w.end")).alias("window_end"), "temp", "ts"))


def arrival_parts(rows: DataFrame, parts: int) -> list[DataFrame]:
    """``rows`` cut into ranges of consecutive ``seq``; none for an empty table."""
    low, high = rows.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return []
    width = (high - low) // parts + 1
    return [rows.where(F.col("seq").between(low + i * width, low + (i + 1) * width - 1)) for i in range(parts)]


def replay(parts: list[DataFrame], out: str, stream: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``stream`` appends when ``parts`` arrive one after the other.

    Each part is one micro-batch. The query stops after it and restarts from its
    checkpoint for the next.
    """
    spark, schema = parts[0].sparkSession, parts[0].schema
    for part in parts:
        part.coalesce(8).write.mode("append").parquet(f"{out}/input")
        result = stream(spark.readStream.schema(schema).parquet(f"{out}/input"))
        run_available(result.writeStream.outputMode("append").option("checkpointLocation", f"{out}/_checkpoint")
                      .format("parquet").option("path", f"{out}/table"))
    return spark.read.schema(result.schema).parquet(f"{out}/table")


def window_min_drop_late(spark: SparkSession, folder: str, batches: int = 8) -> DataFrame:
    """Window minima from the engine's own watermark (3 s delay + 60 s lateness), late rows dropped.

    The watermark only moves between micro-batches, so the table is replayed in
    ``batches`` parts of consecutive arrivals. A last row far in the future closes
    the windows still open at the end of the input; its own window stays open and
    is never returned.
    """
    apply_runtime_conf(spark)
    rows = read_table(spark, folder, "readings")
    high, last = rows.agg(F.max("seq"), F.max(F.when(F.col("ts") < MAX_SECONDS, F.col("ts")))).first()
    end = spark.createDataFrame([((high or 0) + 1, "", (last or 0) + 10 ** 7, 0.0)], "seq long, sensor_id string, ts long, temp double")
    parts = [*arrival_parts(rows, batches), end.withColumn("arrived_at", F.current_timestamp())]
    return replay(parts, new_work_dir(spark, "window_min_drop_late"), window_min_drop_late_stream)


def stream_jump_alert(spark: SparkSession, folder: str, least_batches: int = 4) -> DataFrame:
    """Jump alerts on the readings stream, stopped and restarted between micro-batches.

    A worker sorts the rows that one group of sensors has in a micro-batch. Where the
    largest group has many, the table arrives in more parts, so that this is about
    ``spark.tempest.rowsPerChunk`` rows at most.
    """
    apply_runtime_conf(spark)
    rows = read_table(spark, folder, "readings")
    largest = rows.groupBy(sensor_group()).count().agg(F.max("count")).first()[0] or 0
    parts = arrival_parts(rows, max(least_batches, -(-largest // rows_per_chunk_for(rows))))
    if not parts:
        return spark.createDataFrame([], JUMP_SCHEMA)
    return replay(parts, new_work_dir(spark, "stream_jump_alert"), jump_alert_stream)


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per word, one output per token, over the text lines.

    Replayed over the whole table this is the chunked running count; on a live
    stream :class:`RunningWordCount` keeps the counts as keyed state.
    """
    return word_jobs.stream_word_count(spark, folder)


class RunningWordCount(StatefulProcessor):
    """Keyed state for the word-count stream: the count so far per word.

    Within a micro-batch a word's tokens are numbered in (line, position)
    order, continuing from the stored count.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(["line_id", "pos"])
        start = (self.count.get() or (0,))[0]
        pdf["cnt"] = range(start + 1, start + 1 + len(pdf))
        self.count.update((int(start + len(pdf)),))
        yield pdf[["line_id", "pos", "word", "cnt"]]

    def close(self) -> None:
        pass


WORD_COUNT_SCHEMA = "line_id long, pos int, word string, cnt long"


class JumpAlertProcessor(StatefulProcessor):
    """A caller-style keyed process function: value state plus event-time timers.

    For each sensor it keeps the last temp; a reading more than ``threshold``
    away from it emits a ``jump`` row. The sensor's event-time timer sits
    ``quiet_s`` after its latest event time (moved at most once per
    micro-batch); when the watermark passes it, a ``quiet`` row is emitted.
    """

    def __init__(self, threshold: float = 10.0, quiet_s: int = 60):
        self.threshold, self.quiet_s = threshold, quiet_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState(
            "last", T.StructType([T.StructField("seq", T.LongType()), T.StructField("temp", T.DoubleType()),
                                  T.StructField("due_ms", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq")
        prev = self.last.get()
        temps = pdf["temp"].astype("float64").reset_index(drop=True)
        before = temps.shift(1)
        if prev is not None and len(before):
            before.iloc[0] = prev[1]
        jump = (temps - before).abs() > self.threshold
        out = pd.DataFrame({"seq": pdf["seq"].reset_index(drop=True)[jump].astype("int64"),
                            "sensor_id": key[0], "kind": "jump",
                            "temp": temps[jump], "prev_temp": before[jump]})
        # only the latest due time matters: move the timer once per batch
        old_due = prev[2] if prev else None
        due = int(pdf["ts"].max() + self.quiet_s) * 1000
        if old_due is None or due > old_due:
            if old_due is not None:
                self.handle.deleteTimer(old_due)
            self.handle.registerTimer(due)
        else:
            due = old_due
        self.last.update((int(pdf["seq"].iloc[-1]), float(temps.iloc[-1]), due))
        yield out

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        prev = self.last.get()
        seq = prev[0] if prev else None
        yield pd.DataFrame([(seq, key[0], "quiet", prev[1] if prev else None, None)],
                           columns=["seq", "sensor_id", "kind", "temp", "prev_temp"])

    def close(self) -> None:
        pass


KEYED_PROCESS_SCHEMA = "seq long, sensor_id string, kind string, temp double, prev_temp double"


def keyed_process_stream(readings: DataFrame, processor: StatefulProcessor, schema: str,
                         key: str = "sensor_id", delay: str = "3 seconds") -> DataFrame:
    """Run a caller's :class:`StatefulProcessor` per key over a readings stream,
    with event-time timers driven by a watermark ``delay`` behind the highest
    event time."""
    ev = (usable_events(readings).withColumn("event_time", F.timestamp_seconds("ts"))
          .withWatermark("event_time", delay))
    return ev.groupBy(key).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append",
        timeMode="EventTime")


def run_keyed_process(spark: SparkSession, source_folder: str, out: str,
                      processor: StatefulProcessor | None = None,
                      max_files_per_trigger: int | None = None, schema: str = KEYED_PROCESS_SCHEMA) -> DataFrame:
    """Run ``processor`` to the end of the available readings; ``schema`` names
    the columns that it returns."""
    apply_runtime_conf(spark)
    use_rocksdb_state(spark)
    src = stream_table(spark, source_folder, "readings", max_files_per_trigger)
    stream = keyed_process_stream(src, processor or JumpAlertProcessor(), schema)
    writer = (stream.writeStream.outputMode("append")
              .option("checkpointLocation", f"{out}/_checkpoint")
              .format("parquet").option("path", f"{out}/table"))
    run_available(writer)
    return spark.read.schema(schema).parquet(f"{out}/table")


def user_keyed_process(spark: SparkSession, folder: str) -> DataFrame:
    """A keyed process function with value state and event-time timers over
    the readings stream (the example raises jump and quiet-sensor alerts)."""
    return run_keyed_process(spark, folder, new_work_dir(spark, "user_keyed_process"))


def clock_window_stream(readings: DataFrame, size: str = "15 seconds", slide: str | None = None,
                        clock: str = "arrived_at", delay: str = "0 seconds") -> DataFrame:
    """Per sensor and window of a clock column (the processing time): lowest
    temp and ts of the last arrival. Each window is emitted once, when the
    clock's watermark passes its end (append mode); counts survive restarts
    in the checkpointed state."""
    rows = usable_temps(readings).withWatermark(clock, delay)
    w = F.window(clock, size, slide) if slide else F.window(clock, size)
    return (rows.groupBy("sensor_id", w.alias("w"))
                .agg(F.min("temp").alias("temp"), F.max_by("ts", "seq").alias("ts"))
                .select("sensor_id", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "temp", "ts"))
