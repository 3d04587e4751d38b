"""Event-time windows with allowed lateness on a live stream, exactly as the
table replay in :mod:`tempest.operators.watermark` computes them.

Spark's own watermark drops late rows and lags a micro-batch, so this job
classifies rows itself in ``foreachBatch``. Between batches it keeps two
small state tables, versioned by batch id so that a replayed batch reads the
state its first attempt read and overwrites its own outputs:

- ``meta``: the highest event time seen so far;
- ``windows``: per sensor and window still within its lateness, the minimum
  temp, the ts and seq of the latest counted row, and whether it has fired.

A window leaves the state once the watermark passes its end plus the allowed
lateness, so the state holds only the last ``lateness`` of event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.operators.keyed import Scan, keyed_scan
from tempest.operators.quality import usable_events
from tempest.operators.watermark import LATE, ON_TIME, UPDATE, first_reaching
from tempest.functions.time import window_start
from tempest.sources.tables import stream_table
from tempest.session import work_root
from tempest.streaming.runner import run_available

WINDOW_STATE = T.StructType([
    T.StructField("sensor_id", T.StringType()), T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()), T.StructField("temp", T.DoubleType()),
    T.StructField("ts", T.LongType()), T.StructField("last_seq", T.LongType()),
    T.StructField("fired", T.BooleanType()),
])
META = T.StructType([T.StructField("max_ts", T.LongType())])
EMISSION_COLS = ["sensor_id", "window_start", "window_end", "trigger_seq", "temp", "ts"]


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Committed batch ids under ``folder`` (``batch_id=<n>`` sub-folders)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


class LatenessJob:
    """One event-time window job with its state folder ``out``."""

    def __init__(self, spark: SparkSession, out: str, size_s: int = 15, delay_s: int = 3,
                 lateness_s: int = 60):
        self.spark, self.out = spark, out.rstrip("/")
        work_root(spark)
        self.size_s, self.delay_s, self.lateness_s = size_s, delay_s, lateness_s

    def _state(self, before: int):
        ids = [i for i in _batches(self.spark, f"{self.out}/meta") if i < before]
        if not ids:
            return None, self.spark.createDataFrame([], WINDOW_STATE)
        b = ids[-1]
        max_ts = self.spark.read.schema(META).parquet(f"{self.out}/meta/batch_id={b}").first()["max_ts"]
        win = self.spark.read.schema(WINDOW_STATE).parquet(f"{self.out}/windows/batch_id={b}")
        return max_ts, win

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, size, delay, late_s = self.spark, self.size_s, self.delay_s, self.lateness_s
        prev_max, state = self._state(batch_id)
        rows = usable_events(batch).select("seq", "sensor_id", "ts", "temp").checkpoint(eager=True)
        s = keyed_scan(rows, [], ["seq"], [Scan("_mx", "max", "ts", inclusive=False)])
        prev = F.lit(prev_max).cast("long")
        wm = F.greatest(F.col("_mx"), prev) - delay
        c = (s.withColumn("watermark", wm)
              .withColumn("window_start", window_start(F.col("ts"), size))
              .withColumn("window_end", F.col("window_start") + size))
        w, end = F.col("watermark"), F.col("window_end")
        c = c.withColumn("class", F.when(w.isNull() | (w < end), ON_TIME)
                                   .when(w < end + late_s, UPDATE).otherwise(LATE)).checkpoint(eager=True)
        batch_max = rows.agg(F.max("ts")).first()[0]
        new_max = prev_max if batch_max is None else (batch_max if prev_max is None else max(prev_max, batch_max))
        wm_after = None if new_max is None else new_max - delay

        c.filter(F.col("class") == LATE).select("seq", "sensor_id", "temp", "ts") \
            .write.mode("overwrite").parquet(f"{self.out}/late/batch_id={batch_id}")

        key = ["sensor_id", "window_start"]
        counted = c.filter(F.col("class") != LATE)
        st = state.select(*key, F.col("temp").alias("_st_temp"), F.col("ts").alias("_st_ts"),
                          F.col("last_seq").alias("_st_seq"), F.col("fired").alias("_st_fired"))
        # (b) every update row re-emits its window with the minimum so far
        upd = keyed_scan(counted.select(*key, "window_end", "seq", "ts", "temp", "class"), key, ["seq"],
                         [Scan("_run", "min", "temp")])
        upd = (upd.filter(F.col("class") == UPDATE).join(st, key, "left")
                  .select("sensor_id", "window_start", "window_end", F.col("seq").alias("trigger_seq"),
                          F.least("_run", "_st_temp").alias("temp"), "ts"))
        # accumulators after this batch, per window
        on_agg = (counted.filter(F.col("class") == ON_TIME).groupBy(*key, "window_end")
                  .agg(F.min("temp").alias("_on_temp"), F.max_by("ts", "seq").alias("_on_ts"),
                       F.max("seq").alias("_on_seq")))
        all_agg = (counted.groupBy(*key, "window_end")
                   .agg(F.min("temp").alias("_b_temp"), F.max_by("ts", "seq").alias("_b_ts"),
                        F.max("seq").alias("_b_seq")))
        merged = (state.select(*key, "window_end", "temp", "ts", "last_seq", "fired")
                  .join(all_agg, key + ["window_end"], "full_outer")
                  .join(on_agg, key + ["window_end"], "left"))
        merged = merged.select(
            *key, "window_end",
            F.least("temp", "_b_temp").alias("temp"),
            F.when(F.col("_b_seq").isNotNull() & (F.col("last_seq").isNull() | (F.col("_b_seq") > F.col("last_seq"))),
                   F.col("_b_ts")).otherwise(F.col("ts")).alias("ts"),
            F.greatest("last_seq", "_b_seq").alias("last_seq"),
            F.coalesce("fired", F.lit(False)).alias("_was_fired"),
            # the first result of a window holds its on-time rows only
            F.least("temp", "_on_temp").alias("_fire_temp"),
            F.when(F.col("_on_seq").isNotNull() & (F.col("last_seq").isNull() | (F.col("_on_seq") > F.col("last_seq"))),
                   F.col("_on_ts")).otherwise(F.col("ts")).alias("_fire_ts"),
            F.col("temp").isNotNull().alias("_had_state"), F.col("_on_seq").isNotNull().alias("_has_on"))
        # (a) a window whose end the watermark reaches in this batch fires once
        # with its on-time rows; "fired" also marks windows the watermark has
        # passed without on-time rows, which never emit a first result
        passed = (F.lit(False) if wm_after is None
                  else F.col("window_end") <= F.lit(wm_after))
        can_fire = ~F.col("_was_fired") & passed & (F.col("_had_state") | F.col("_has_on"))
        to_fire = merged.filter(can_fire)
        trig = first_reaching(rows, to_fire.select("window_end"), delay, size)
        fired = (to_fire.join(trig, "window_end", "left")
                 .select("sensor_id", "window_start", "window_end", "trigger_seq",
                         F.col("_fire_temp").alias("temp"), F.col("_fire_ts").alias("ts")))
        fired.select(*EMISSION_COLS, F.lit("fire").alias("kind")) \
            .unionByName(upd.select(*EMISSION_COLS, F.lit("update").alias("kind"))) \
            .write.mode("overwrite").parquet(f"{self.out}/emissions/batch_id={batch_id}")

        keep = F.lit(True) if wm_after is None else (F.col("window_end") + late_s > F.lit(wm_after))
        new_state = merged.select(*key, "window_end", "temp", "ts", "last_seq",
                                  (F.col("_was_fired") | passed).alias("fired")).filter(keep)
        new_state.write.mode("overwrite").parquet(f"{self.out}/windows/batch_id={batch_id}")
        spark.createDataFrame([(new_max,)], META).write.mode("overwrite") \
            .parquet(f"{self.out}/meta/batch_id={batch_id}")

    def emissions(self) -> DataFrame:
        """Every result emitted so far (one row per emission)."""
        return self.spark.read.parquet(f"{self.out}/emissions").select(*EMISSION_COLS)

    def final_table(self) -> DataFrame:
        """The table an upsert sink keyed by (sensor, window) holds: each
        window's latest result (flushed windows included) and how many late
        updates it took."""
        every = self.spark.read.parquet(f"{self.out}/emissions").select(*EMISSION_COLS, "kind") \
            .unionByName(self.flush().withColumn("kind", F.lit("flush")))
        latest = F.max_by(F.struct("temp", "ts"), F.coalesce(F.col("trigger_seq"), F.lit(-1)))
        return (every.groupBy("sensor_id", "window_start")
                .agg(latest.alias("_l"), F.count(F.when(F.col("kind") == "update", 1)).alias("updates"))
                .select("sensor_id", "window_start", F.col("_l.temp").alias("temp"),
                        F.col("_l.ts").alias("ts"), "updates"))

    def late(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/late").select("seq", "sensor_id", "temp", "ts")

    def flush(self) -> DataFrame:
        """At the end of input: windows that never fired, with a null trigger."""
        ids = _batches(self.spark, f"{self.out}/windows")
        if not ids:
            return self.spark.createDataFrame([], "sensor_id string, window_start long, window_end long, "
                                                  "trigger_seq long, temp double, ts long")
        w = self.spark.read.schema(WINDOW_STATE).parquet(f"{self.out}/windows/batch_id={ids[-1]}")
        return w.filter(~F.col("fired")).select(
            "sensor_id", "window_start", "window_end", F.lit(None).cast("long").alias("trigger_seq"),
            "temp", "ts")


def run_lateness_stream(spark: SparkSession, source_folder: str, out: str,
                        max_files_per_trigger: int | None = None) -> LatenessJob:
    """Run (or resume) the window job over readings landing in ``source_folder``."""
    job = LatenessJob(spark, out)
    src = stream_table(spark, source_folder, "readings", max_files_per_trigger)
    run_available(src.writeStream.foreachBatch(job.process)
                  .option("checkpointLocation", f"{out}/_checkpoint"))
    return job
