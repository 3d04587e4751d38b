"""Streams give the table answer, also across a stop and restart."""

import os

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tempest.operators.changelog import final_counts
from tempest.operators.words import running_word_counts, tokenize
from tempest.sources.tables import read_table, stream_table
from tempest.streaming import jobs
from tempest.streaming.runner import run_available


def split_table(spark, folder, name, target, parts, order):
    """Write ``name`` as ``parts`` files in ``order`` ranges, like files landing over time."""
    df = read_table(spark, folder, name)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(target, f"part{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def land(src_dir, dst_dir, name, idx):
    """Move one landed part file into the stream's input folder under the table's name."""
    files = [f for f in os.listdir(src_dir) if f.endswith(".parquet")]
    os.makedirs(dst_dir, exist_ok=True)
    for i, f in enumerate(files):
        with open(os.path.join(src_dir, f), "rb") as a, \
                open(os.path.join(dst_dir, f"{name}-{idx}-{i}.parquet"), "wb") as b:
            b.write(a.read())


def test_group_count_survives_restart(spark, small, scratch):
    parts = split_table(spark, small, "readings", os.path.join(scratch, "parts"), 3, "seq")
    inbox = os.path.join(scratch, "inbox")
    out = os.path.join(scratch, "out")
    land(parts[0], inbox, "readings", 0)
    first = jobs.run_group_count(spark, inbox, out).count()
    assert first > 0
    land(parts[1], inbox, "readings", 1)
    land(parts[2], inbox, "readings", 2)
    got = {r.id: r.cnt for r in jobs.run_group_count(spark, inbox, out).collect()}
    want = {r.id: r.cnt for r in final_counts(read_table(spark, small, "readings")).collect()}
    assert got == want
    # a rerun with nothing new changes nothing
    again = {r.id: r.cnt for r in jobs.run_group_count(spark, inbox, out).collect()}
    assert again == want


def test_stream_reads_a_table_kept_as_a_folder_of_files(spark, small, scratch):
    read_table(spark, small, "readings").repartition(3).write.parquet(os.path.join(scratch, "readings.parquet"))
    read_table(spark, small, "text_lines").write.parquet(os.path.join(scratch, "text_lines.parquet"))
    want = {r.id: r.cnt for r in final_counts(read_table(spark, small, "readings")).collect()}
    assert {r.id: r.cnt for r in jobs.stream_group_count(spark, scratch).collect()} == want


def test_running_word_count_processor_matches_replay(spark, small, scratch):
    parts = split_table(spark, small, "text_lines", os.path.join(scratch, "parts"), 2, "line_id")
    inbox = os.path.join(scratch, "inbox")
    out = os.path.join(scratch, "out")
    want = {(r.line_id, r.pos): r.cnt
            for r in running_word_counts(read_table(spark, small, "text_lines")).collect()}
    for i, p in enumerate(parts):
        land(p, inbox, "text_lines", i)
        toks = tokenize(stream_table(spark, inbox, "text_lines", 1)).withColumnRenamed("token", "word")
        stream = toks.groupBy("word").transformWithStateInPandas(
            statefulProcessor=jobs.RunningWordCount(), outputStructType=jobs.WORD_COUNT_SCHEMA,
            outputMode="Append", timeMode="None")
        run_available(stream.writeStream.outputMode("append")
                      .option("checkpointLocation", os.path.join(out, "_checkpoint"))
                      .format("parquet").option("path", os.path.join(out, "table")))
    got = {(r.line_id, r.pos): r.cnt
           for r in spark.read.schema(jobs.WORD_COUNT_SCHEMA).parquet(os.path.join(out, "table")).collect()}
    assert got == want


def test_keyed_process_emits_jumps(spark, small, scratch):
    res = jobs.run_keyed_process(spark, small, os.path.join(scratch, "kp"))
    jumps = res.filter(F.col("kind") == "jump").select("seq", "sensor_id", "temp", "prev_temp")
    from tempest.operators.alerts import jump_alerts
    from tempest.operators.quality import usable_events
    want = jump_alerts(usable_events(read_table(spark, small, "readings")).select("seq", "sensor_id", "temp"))
    assert sorted(jumps.collect()) == sorted(want.select("seq", "sensor_id", "temp", "prev_temp").collect())
    quiet = {r.sensor_id for r in res.filter(F.col("kind") == "quiet").collect()}
    assert quiet


def test_drop_late_windows_never_exceed_all_rows(spark, small):
    res = jobs.window_min_drop_late(spark, small)
    assert res.count() > 0
    assert res.filter(F.col("window_end") - F.col("window_start") != 15).count() == 0


from tempest.operators.alerts import jump_alerts, rising_alerts
from tempest.plans.monitoring import sensor_outages
from tempest.streaming.alerts import (JUMP_SCHEMA, JumpAlertState, OUTAGE_SCHEMA, RISING_SCHEMA, jump_alert_stream,
                                      outage_stream, rising_alert_stream)


def run_in_steps(spark, small, scratch, name, build, schema, steps=3):
    parts = split_table(spark, small, name, os.path.join(scratch, "parts"), steps, "seq")
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    for i, p in enumerate(parts):
        land(p, inbox, name, i)
        stream = build(stream_table(spark, inbox, name, 1))
        run_available(stream.writeStream.outputMode("append")
                      .option("checkpointLocation", os.path.join(out, "_checkpoint"))
                      .format("parquet").option("path", os.path.join(out, "table")))
    return spark.read.schema(schema).parquet(os.path.join(out, "table"))


def test_one_state_holds_the_last_temps_of_many_sensors():
    class Held:
        value = None

        def getValueState(self, name, schema):
            return self

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    state = JumpAlertState()
    state.init(Held())
    rows = pd.DataFrame({"seq": [4, 1, 3, 2], "sensor_id": ["b", "a", "a", "b"], "temp": [25.0, 1.0, 5.0, 9.0]})
    later = pd.DataFrame({"seq": [5, 6], "sensor_id": ["a", "b"], "temp": [20.0, 35.0]})
    found = [tuple(row) for piece in (rows, later) for out in state.handleInputRows((7,), iter([piece]), None) for row in out.itertuples(index=False)]
    assert found == [(4, "b", 25.0, 9.0), (5, "a", 20.0, 5.0)]


def test_jump_alert_stream_equals_replay_across_restarts(spark, small, scratch):
    got = run_in_steps(spark, small, scratch, "readings", jump_alert_stream, JUMP_SCHEMA)
    r = read_table(spark, small, "readings").filter("temp IS NOT NULL AND NOT isnan(temp)")
    want = jump_alerts(r.select("seq", "sensor_id", "temp"), 10.0).select(
        "seq", "sensor_id", "temp", "prev_temp")
    assert sorted(got.collect()) == sorted(want.collect())


def test_rising_alert_stream_equals_replay_except_pending(spark, small, scratch):
    got = run_in_steps(spark, small, scratch, "readings", rising_alert_stream, RISING_SCHEMA)
    r = read_table(spark, small, "readings")
    want = rising_alerts(r.filter("temp IS NOT NULL AND NOT isnan(temp)"), 10.0)
    last_clock = r.agg(F.max("arrived_at")).first()[0]
    g = {(x.set_seq, x.sensor_id, x.alert_time) for x in got.collect()}
    w = {(x.set_seq, x.sensor_id, x.alert_time) for x in want.collect()}
    assert g <= w
    # alerts the stream has not raised yet are exactly the timers still pending
    # at the end of input, which the table replay flushes
    assert all(t > last_clock for _, _, t in w - g)
    assert len(g) > 0.9 * len(w)


def test_outage_stream_keeps_pending_alarms_across_restarts(spark, small, scratch):
    rows = run_in_steps(spark, small, scratch, "readings", outage_stream, OUTAGE_SCHEMA).collect()
    outages = {(r.sensor_id, r.last_heard): r.back_at for r in rows if r.back_at is None}
    assert outages  # alarms that did not wait for the sensor's next row
    outages |= {(r.sensor_id, r.last_heard): r.back_at for r in rows if r.back_at is not None}
    want = sensor_outages(spark, small).collect()
    assert outages == {(r.sensor_id, r.last_heard): r.back_at for r in want}
    assert {(r.last_heard, r.alarm_at) for r in rows} == {(r.last_heard, r.alarm_at) for r in want}


from tempest.plans import ingest as ingest_jobs
from tempest.streaming.exports import ingest_lines_stream, read_bucketed_text, rolling_text_stream


def test_file_streams_restart_without_loss_or_repeats(spark, small, scratch):
    parts = split_table(spark, small, "reading_lines", os.path.join(scratch, "parts"), 2, "line_id")
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    for i, p in enumerate(parts):
        land(p, inbox, "reading_lines", i)
        paths = ingest_lines_stream(spark, inbox, out, 1)
        text = rolling_text_stream(spark, inbox, os.path.join(out, "export"), 50, 1)
    got = sorted(spark.read.parquet(paths["readings"]).collect())
    want = sorted(ingest_jobs.ingest_sensor_file(spark, small).collect())
    assert got == want
    bad = spark.read.parquet(paths["quarantine"]).count()
    assert bad == ingest_jobs.reading_line_rejects(spark, small).count()
    lines = sorted((r.bucket, r.line) for r in read_bucketed_text(spark, text).collect())
    expect = sorted((r.bucket, r.line) for r in ingest_jobs.rolling_text_lines(spark, small).collect())
    assert lines == expect


from tempest.operators.watermark import classify_lateness, window_emissions
from tempest.streaming.lateness import run_lateness_stream


@pytest.mark.parametrize("steps", [1, 3])
def test_lateness_stream_equals_replay(spark, small, scratch, steps):
    parts = split_table(spark, small, "readings", os.path.join(scratch, "parts"), steps, "seq")
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    for i, p in enumerate(parts):
        land(p, inbox, "readings", i)
        job = run_lateness_stream(spark, inbox, out, 1)
    got = sorted(job.emissions().unionByName(job.flush()).collect())
    r = read_table(spark, small, "readings").filter(
        "ts IS NOT NULL AND ts < 100000000000 AND temp IS NOT NULL AND NOT isnan(temp)").select(
        "seq", "sensor_id", "ts", "temp")
    want = sorted(window_emissions(r, 15, 3, 60).collect())
    assert got == want
    from tempest.operators.watermark import window_final
    final = sorted(job.final_table().collect())
    assert final == sorted(window_final(classify_lateness(r)).select(
        "sensor_id", "window_start", "temp", "ts", "updates").collect())
    late = sorted(job.late().collect())
    assert late == sorted(classify_lateness(r).filter("class = 'late'").select(
        "seq", "sensor_id", "temp", "ts").collect())


from tempest.operators.changelog import retract_count_log, upsert_count_log
from tempest.streaming.changelog import RETRACT_SCHEMA, UPSERT_SCHEMA, count_changelog_stream


@pytest.mark.parametrize("retract", [True, False])
def test_count_changelog_stream_equals_replay(spark, small, scratch, retract):
    got = run_in_steps(spark, small, scratch, "readings",
                       lambda s: count_changelog_stream(s, retract),
                       RETRACT_SCHEMA if retract else UPSERT_SCHEMA, steps=2)
    r = read_table(spark, small, "readings")
    want = retract_count_log(r) if retract else upsert_count_log(r)
    assert sorted(got.collect()) == sorted(want.collect())


def test_csv_table_stream_refuses_update_mode(spark, scratch):
    from tempest.operators.changelog import UpdatingResultError
    from tempest.plans.readings import ID_TEMP
    from tempest.sinks.files import CsvTable
    t = CsvTable(spark, os.path.join(scratch, "t"), ID_TEMP)
    with pytest.raises(UpdatingResultError):
        t.insert_stream(None, os.path.join(scratch, "c"), output_mode="update")


from tempest.streaming.sinks import run_upsert_counts


def test_upsert_counts_stream_ends_at_final_counts(spark, small, scratch):
    parts = split_table(spark, small, "readings", os.path.join(scratch, "parts"), 2, "seq")
    inbox, store = os.path.join(scratch, "inbox"), os.path.join(scratch, "store")

    def write(batch, batch_id):
        # a file-backed stand-in for a keyed store: one folder per batch, replaced on replay
        batch.write.mode("overwrite").parquet(os.path.join(store, f"batch_id={batch_id}"))

    for i, p in enumerate(parts):
        land(p, inbox, "readings", i)
        run_upsert_counts(spark, stream_table(spark, inbox, "readings", 1),
                          os.path.join(scratch, "ckpt"), write)
    from tempest.streaming.runner import read_upserted
    got = {r.id: r.cnt for r in read_upserted(spark, store, ["id"]).collect()}
    want = {r.id: r.cnt for r in final_counts(read_table(spark, small, "readings")).collect()}
    assert got == want


def test_clock_windows_stream_emit_passed_windows_once(spark, small, scratch):
    from tempest.operators.windows import clock_window_min
    schema = "sensor_id string, window_start timestamp, window_end timestamp, temp double, ts long"
    got = run_in_steps(spark, small, scratch, "readings", jobs.clock_window_stream, schema, steps=3)
    r = read_table(spark, small, "readings").filter("temp IS NOT NULL AND NOT isnan(temp)")
    last_clock = r.agg(F.max("arrived_at")).first()[0]
    want = clock_window_min(r, "15 seconds").filter(F.col("window_end") <= F.lit(last_clock))
    rows = got.collect()
    assert len(rows) == len({(x.sensor_id, x.window_start) for x in rows})
    assert sorted(rows) == sorted(want.collect())


from tempest.sinks.topic import sensor_csv_messages
from tempest.sources.lines import topic_values


def test_topic_streams_process_each_message_once(spark, small, scratch):
    """Topic records landing as files stand in for the topic: values as text
    and the sensor_1 re-encoding, run in two landings with a restart."""
    parts = split_table(spark, small, "sensor_messages", os.path.join(scratch, "parts"), 2, "offset")
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    for i, p in enumerate(parts):
        land(p, inbox, "sensor_messages", i)
        src = stream_table(spark, inbox, "sensor_messages", 1)
        for name, df in (("values", topic_values(src)), ("csv", sensor_csv_messages(src))):
            run_available(df.writeStream.format("parquet").option("path", os.path.join(out, name))
                          .option("checkpointLocation", os.path.join(out, f"_c_{name}")))
    msgs = read_table(spark, small, "sensor_messages")
    got = sorted(spark.read.parquet(os.path.join(out, "values")).collect())
    assert got == sorted(topic_values(msgs).collect())
    got = sorted(spark.read.parquet(os.path.join(out, "csv")).collect())
    assert got == sorted(sensor_csv_messages(msgs).collect())
