"""Sliding windows against a walk over all rows."""

import random

from pyspark.sql import functions as F

from tempest.operators.keyed import ROWS_PER_CHUNK_CONF
from tempest.operators.windows import clock_window_min


def test_sliding_windows_are_made_without_shuffling_them(spark):
    rng = random.Random(5)
    # times around 1500 s and 3000 s, where blocks of slots meet
    rows = [(f"s{rng.randrange(3)}", seq, rng.choice([0, 1500, 3000]) + rng.randrange(-40, 40), rng.randrange(50) / 2) for seq in range(200)]
    frame = spark.createDataFrame(rows, "sensor_id string, seq long, ts long, temp double").withColumn("arrived_at", F.timestamp_seconds("ts"))
    found = clock_window_min(frame.withColumn("ts", F.col("seq") * 7), "15 seconds", "3 seconds")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
    want = {}
    for sensor, seq, at, temp in rows:
        for k in range(5):
            start = (at // 3 - k) * 3
            least, _ = want.get((sensor, start), (temp, None))
            want[sensor, start] = min(least, temp), seq * 7
    got = found.select("sensor_id", F.unix_seconds("window_start"), F.unix_seconds("window_end"), "temp", "ts").collect()
    assert len(got) == len(want) and all(r[2] == r[1] + 15 and want[r[0], r[1]] == (r[3], r[4]) for r in got)


def test_sliding_windows_shuffle_sparse_readings_once(spark):
    def shuffles(slot):
        frame = spark.range(1200).select(
            F.concat(F.lit("s"), F.col("id") % 2).alias("sensor_id"), F.col("id").alias("seq"), (F.col("id") * 7).alias("ts"),
            (F.col("id") * 37 % 101).cast("double").alias("temp"), F.timestamp_seconds(1400 + F.expr(slot) * 3).alias("arrived_at"))
        found = clock_window_min(frame, "15 seconds", "3 seconds")
        plan = found._jdf.queryExecution().executedPlan().toString()
        plain = (frame.groupBy("sensor_id", F.window("arrived_at", "15 seconds", "3 seconds").alias("w"))
                 .agg(F.min("temp").alias("temp"), F.max_by("ts", "seq").alias("ts")).select("sensor_id", "w.start", "w.end", "temp", "ts"))
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.collect()))
        return plan.count("Exchange")

    burst = "if(id % 10 = 0, 7, id div 2)"
    assert shuffles("id div 2") == 1
    assert shuffles("id div 20") == 2  # ten readings in a slot are reduced before they are shuffled
    assert shuffles(burst) == 1
    spark.conf.set(ROWS_PER_CHUNK_CONF, "100")
    try:
        assert shuffles(burst) == 2  # so is a burst of one sensor that is too much for a task
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_CONF)
