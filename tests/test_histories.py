"""Sequential logic over keys of any size, against plain Python."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tempest.operators.histories import fold_rows, temp_steps


def steps_by_hand(rows, threshold):
    out = []
    for sensor in {r[1] for r in rows}:
        kept = []
        for seq, _, temp in sorted(r for r in rows if r[1] == sensor):
            if not kept or abs(temp - kept[-1][1]) > threshold:
                kept.append([seq, temp, 0])
            kept[-1][2] += 1
        ends = [k[0] for k in kept[1:]] + [None]
        out += [(seq, sensor, temp, end, n) for (seq, temp, n), end in zip(kept, ends)]
    return sorted(out)


@pytest.mark.parametrize("chunk", [None, 25])
@pytest.mark.parametrize("drift", [0.4, 12.0])
def test_kept_readings_equal_a_walk_over_all(spark, chunk, drift):
    """Slow drift keeps few readings, so chunks depend on those before them."""
    rng, temp, rows = random.Random(3), 20.0, []
    for seq in range(600):
        temp += rng.uniform(-drift, drift)
        rows.append((seq * 3, "busy" if rng.random() < 0.8 else f"s{seq % 4}", round(temp, 1)))
    frame = spark.createDataFrame(rows, "seq long, sensor_id string, temp double").withColumn("arrived_at", F.timestamp_seconds("seq"))
    found = temp_steps(frame, 10.0, chunk).withColumns({c: F.unix_seconds(c) for c in ("valid_from", "valid_to")}).collect()
    assert sorted((r.seq, r.sensor_id, r.temp, r.valid_to, r.rows) for r in found) == steps_by_hand(rows, 10.0)
    assert all(r.seq == r.valid_from for r in found)


@pytest.mark.parametrize("chunk", [None, 100])
def test_pieces_are_bounded_and_in_order(spark, chunk):
    """A sum never forgets its start: every chunk has to wait for the one before it."""
    def step(state, rows):
        assert len(rows) <= 40 and rows.seq.is_monotonic_increasing
        total = (state or 0) + int(rows.seq.sum())
        return total, pd.DataFrame({"seq": rows.seq.tail(1), "total": total})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        frame = spark.range(500).select(F.lit("one").alias("k"), F.col("id").alias("seq"))
        found = fold_rows(frame, "k", "seq", step, "seq long, total long", lambda total: pd.DataFrame({"seq": [-1], "total": [total]}), chunk).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert all(r.total == (r.seq * (r.seq + 1) // 2 if r.seq >= 0 else 124_750) for r in found)
    assert len(found) >= 500 / 40 + 1 and sum(r.seq == -1 for r in found) == 1


def test_no_rows_give_no_history(spark):
    frame = spark.createDataFrame([], "seq long, sensor_id string, temp double, arrived_at timestamp")
    assert temp_steps(frame).collect() == []


def test_only_busy_keys_are_cut(spark):
    """A key with few rows comes whole, however many rows the table has."""
    def step(state, rows):
        assert rows.k.iloc[0] == 0 or (state is None and len(rows) == 10)
        return (state or 0) + len(rows), []

    frame = spark.range(1000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 100).alias("k"), F.col("id").alias("seq"))
    found = fold_rows(frame.withColumn("k", F.col("k").cast("int")), "k", "seq", step, "n long", lambda n: [(n,)], 50).collect()
    assert sorted(r.n for r in found) == [10] * 50 + [500]
