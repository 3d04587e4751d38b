"""Hand-made values at the edges of parsing, text forms, files, sketches and streams."""

import datetime

import pytest
from pyspark.sql import functions as F

from tempest.functions.formatting import double_text
from tempest.functions.parsing import parse_reading
from tempest.operators.dedupe import dedupe_readings
from tempest.operators.keyed import chunk_width
from tempest.operators.stats import approx_distinct
from tempest.operators.udfs import reduce_per_key
from tempest.sinks.files import CsvTable
from tempest.sinks.relational import merge_statement, mysql_upsert_statement
from tempest.streaming.jobs import window_min_drop_late
from tempest.streaming.runner import run_available


def test_integers_end_with_their_last_digit(spark):
    rows = spark.createDataFrame([("a,123\r,5",), ("a,123\n,5",), ("a,123,5\r",)], "line string")
    assert [r[0] for r in rows.select(parse_reading(F.col("line")).reason).collect()] == ["timestamp", "timestamp", None]


def test_doubles_have_their_shortest_text(spark):
    want = {2e23: "2.0E23", 21.4: "21.4", 6.0: "6.0", 1e7: "1.0E7", 0.1 + 0.2: "0.30000000000000004", -2e23: "-2.0E23",
            5e-324: "4.9E-324", float("nan"): "NaN", -0.0: "-0.0", 1.1e-5: "1.1E-5"}
    rows = spark.createDataFrame([(v,) for v in want], "v double").select(double_text(F.col("v"))).collect()
    assert [r[0] for r in rows] == list(want.values())


def test_csv_tables_return_every_id(spark, scratch):
    ids = ["\\N", "a\rb", "", None, " x ", 'q"u', "null", "a,b"]
    rows = spark.createDataFrame([(i,) for i in ids], "id string")
    table = CsvTable(spark, f"{scratch}/ids", rows.schema)
    table.insert(rows)
    assert sorted(map(repr, (r.id for r in table.read().collect()))) == sorted(map(repr, ids))


def test_distinct_counts_include_the_empty_string(spark):
    rows = spark.createDataFrame([("a",), ("",), ("b",), ("",), (None,)], "word string")
    assert rows.select(approx_distinct("word")).first()[0] == 3


def test_dedupe_keeps_the_sign_of_zero(spark):
    at = datetime.datetime(2024, 3, 1)
    rows = spark.createDataFrame([(1, "s", 5, -0.0, at), (2, "s", 5, 0.0, at)],
                                 "seq long, sensor_id string, ts long, temp double, arrived_at timestamp")
    kept = dedupe_readings(rows).collect()
    assert [(r.seq, str(r.temp)) for r in kept] == [(1, "-0.0")]


def test_a_stream_that_is_cut_raises(spark, scratch):
    spark.range(10).write.parquet(f"{scratch}/in")

    def slow(batch, number):
        import time
        time.sleep(5)

    stream = spark.readStream.schema("id long").parquet(f"{scratch}/in").writeStream.foreachBatch(slow)
    with pytest.raises(TimeoutError):
        run_available(stream.option("checkpointLocation", f"{scratch}/c"), timeout_s=0.5)


def test_chunks_are_balanced_in_a_burst(spark):
    burst = spark.range(5000).select((F.col("id") + 1_000_000).alias("seq"))
    rows = burst.union(spark.range(1000).select((F.col("id") * 10_000_000).alias("seq")))
    splits = chunk_width(rows, "seq", 500).splits
    seqs = [r.seq for r in rows.collect()]
    sizes = [sum(a <= s < b for s in seqs) for a, b in zip(splits, splits[1:])]
    assert max(sizes) <= 500 and sum(sizes) == 6000 and len(sizes) < 40
    assert chunk_width(rows, "seq", 6000) is None


def test_late_rows_are_dropped_and_the_last_window_is_returned(spark, scratch):
    at = datetime.datetime(2024, 3, 1)
    # the third reading arrives 500 s after its window
    rows = [(1, "s", 1000, 5.0, at), (2, "s", 1500, 6.0, at), (3, "s", 1000, 1.0, at), (4, "s", 1600, 7.0, at)]
    spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temp double, arrived_at timestamp") \
        .write.parquet(f"{scratch}/readings.parquet")
    found = window_min_drop_late(spark, scratch, batches=4).collect()
    assert sorted((r.window_start, r.temp) for r in found) == [(990, 5.0), (1500, 6.0), (1590, 7.0)]


def test_upsert_statements_quote_names():
    assert merge_statement("counts", "staged", ["id"], ["cnt"]) == (
        'MERGE INTO "counts" t USING "staged" s ON t."id" = s."id" WHEN MATCHED THEN UPDATE SET "cnt" = s."cnt" '
        'WHEN NOT MATCHED THEN INSERT ("id", "cnt") VALUES (s."id", s."cnt")')
    assert mysql_upsert_statement("db.counts", "staged", ["id"], ["cnt"]) == (
        "INSERT INTO `db`.`counts` (`id`, `cnt`) SELECT `id`, `cnt` FROM `staged` ON DUPLICATE KEY UPDATE `cnt` = VALUES(`cnt`)")


def test_a_counting_reducer_gives_one_answer_at_any_chunk_size(spark):
    rows = spark.range(10).select(F.lit("s").alias("id"), F.col("id").alias("seq"), F.lit(1).cast("long").alias("n"))
    for size in (3, 5, 100):
        found = reduce_per_key(rows, "id", "seq", lambda acc, row: {**acc, "n": acc["n"] + 1}, "id string, seq long, n long",
                               rows_per_chunk=size, merge=lambda a, b: {**a, "n": a["n"] + b["n"]}).collect()
        assert [(r.id, r.n) for r in found] == [("s", 10)]
