"""Sources and extension points: generated walks, collections, CSV tables,
payload codecs, a caller's reducer and a tagged process function."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.functions.formatting import csv_payload
from tempest.functions.parsing import csv_payload_columns
from tempest.operators.udfs import filter_rows, map_rows, process_rows, reduce_per_key
from tempest.sources.generator import generate_readings
from tempest.sources.lines import from_records, read_text_files, register_csv_table
from tempest.sources.tables import read_table


def test_generated_walks_are_stable(spark):
    a = generate_readings(spark, keys=4, ticks=50)
    b = generate_readings(spark, keys=4, ticks=50).repartition(7)
    assert a.count() == 200
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("sensor_id").distinct().count() == 4


def test_collection_keeps_list_order(spark):
    schema = T.StructType([T.StructField("sensor_id", T.StringType()), T.StructField("ts", T.LongType()),
                           T.StructField("temp", T.DoubleType())])
    df = from_records(spark, [("sensor_1", 1547718199, 35.8), ("sensor_6", 1547718201, 15.4)], schema)
    assert [(r.seq, r.sensor_id) for r in df.orderBy("seq").collect()] == [(1, "sensor_1"), (2, "sensor_6")]


def test_csv_table_and_sql(spark, scratch):
    path = os.path.join(scratch, "sensor.txt")
    with open(path, "w") as f:
        f.write("sensor_1,1547718199,35.8\nsensor_6,1547718201,15.4\nsensor_10,1547718205,38.1")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("timestamp", T.LongType()),
                           T.StructField("temp", T.DoubleType())])
    register_csv_table(spark, "sensor_csv_fixture", path, schema)
    hot = spark.sql("SELECT id, temp FROM sensor_csv_fixture WHERE temp > 30").collect()
    assert sorted((r.id, r.temp) for r in hot) == [("sensor_1", 35.8), ("sensor_10", 38.1)]
    lines = read_text_files(spark, path).orderBy("seq").collect()
    assert [r.line.split(",")[0] for r in lines] == ["sensor_1", "sensor_6", "sensor_10"]


def test_csv_payload_round_trip(spark):
    df = spark.createDataFrame([("sensor_1,1547718199,35.8",), ("bad,x,y",)], "v string")
    p = df.select(csv_payload_columns(F.col("v")).alias("p")).select("p.*")
    rows = p.collect()
    assert (rows[0].id, rows[0].timestamp, rows[0].temp) == ("sensor_1", 1547718199, 35.8)
    back = p.limit(1).select(csv_payload(F.col("id"), F.col("temp")).alias("m")).first().m
    assert back == "sensor_1,35.8"


def test_reduce_per_key_matches_single_fold(spark, small):
    r = read_table(spark, small, "readings").filter("temp IS NOT NULL AND NOT isnan(temp)").select(
        "sensor_id", "seq", "ts", "temp")

    def reducer(acc, row):
        return {"sensor_id": acc["sensor_id"], "seq": row["seq"], "ts": row["ts"],
                "temp": min(acc["temp"], row["temp"])}

    schema = "sensor_id string, seq long, ts long, temp double"
    chunked = {x.sensor_id: (x.seq, x.ts, x.temp)
               for x in reduce_per_key(r, "sensor_id", "seq", reducer, schema, rows_per_chunk=50).collect()}
    whole = {x.sensor_id: (x.seq, x.ts, x.temp)
             for x in reduce_per_key(r, "sensor_id", "seq", reducer, schema).collect()}
    assert chunked == whole
    exact = {x.sensor_id: (x.seq, x.ts, x.temp) for x in r.groupBy("sensor_id").agg(
        F.max("seq").alias("seq"), F.max_by("ts", "seq").alias("ts"), F.min("temp").alias("temp")).collect()}
    assert whole == exact


def test_map_filter_and_process(spark, small):
    r = read_table(spark, small, "readings")
    m = map_rows(r, lambda s: s.astype("string") + " temp", "sensor_id", "value", "string")
    assert m.filter(F.col("value") != F.concat("sensor_id", F.lit(" temp"))).count() == 0
    assert filter_rows(r, lambda s: s > 30, "temp").count() == r.filter("temp > 30").count()
    routed = process_rows(r)
    assert routed.count() == r.filter("temp IS NOT NULL AND NOT isnan(temp)").count()
    assert routed.filter("route = 'main' AND temp <= 30").count() == 0


def test_text_files_as_a_stream(spark, scratch):
    from tempest.sources.lines import stream_text_files
    from tempest.streaming.runner import run_available
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    with open(os.path.join(inbox, "a.txt"), "w") as f:
        f.write("hello world\nhello flink\n")
    with open(os.path.join(inbox, "b.txt"), "w") as f:
        f.write("how are you\n")
    out = os.path.join(scratch, "out")
    run_available(stream_text_files(spark, inbox, 1).writeStream.format("parquet")
                  .option("path", out).option("checkpointLocation", os.path.join(scratch, "c")))
    got = sorted(r.line for r in spark.read.parquet(out).collect())
    assert got == ["hello flink", "hello world", "how are you"]


def test_json_string_document(spark):
    import json
    from tempest.functions.formatting import json_string_document
    df = spark.createDataFrame([("sensor_1", 6.0, 1547718199)], "id string, temp double, ts long")
    doc = df.select(json_string_document(id=F.col("id"), temp=F.col("temp"), ts=F.col("ts")).alias("d")).first().d
    assert json.loads(doc) == {"id": "sensor_1", "temp": "6.0", "ts": "1547718199"}


def test_sql_over_a_streaming_csv_table(spark, scratch):
    from tempest.streaming.runner import run_available
    inbox = os.path.join(scratch, "csv_in")
    os.makedirs(inbox)
    with open(os.path.join(inbox, "part-0.csv"), "w") as f:
        f.write("sensor_1,1547718199,35.8\nsensor_6,1547718201,15.4\nsensor_10,1547718205,38.1\n")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("timestamp", T.LongType()),
                           T.StructField("temp", T.DoubleType())])
    register_csv_table(spark, "sensor_csv_stream_fixture", inbox, schema, streaming=True)
    hot = spark.sql("SELECT id, temp FROM sensor_csv_stream_fixture WHERE temp > 30")
    assert hot.isStreaming
    out = os.path.join(scratch, "hot")
    run_available(hot.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", os.path.join(scratch, "hot_c")))
    assert sorted((r.id, r.temp) for r in spark.read.parquet(out).collect()) == [
        ("sensor_1", 35.8), ("sensor_10", 38.1)]


def test_wall_clock_processing_time(spark, small):
    import datetime
    from tempest.plans.readings import readings_with_proctime
    before = datetime.datetime.now()
    rows = readings_with_proctime(spark, small, clock=None).select("pt").distinct().collect()
    assert len(rows) == 1
    assert abs((rows[0].pt - before).total_seconds()) < 600
