"""Jobs that write tables: what they write reads back as the job's result."""

import os

from pyspark.sql import functions as F

from tempest.plans import analytics, ingest, readings, sequences, words


def test_side_outputs_are_written_from_one_pass(spark, small, scratch):
    paths = readings.side_output_sinks(spark, small, scratch)
    routed = readings.side_output_low(spark, small)
    for route in ("main", "low"):
        got = sorted(spark.read.parquet(paths[route]).collect())
        want = sorted(routed.filter(F.col("route") == route).select("seq", "sensor_id", "ts", "temp").collect())
        assert got == want


def test_quarantine_tables(spark, small, scratch):
    paths = readings.write_quarantine(spark, small, scratch)
    reasons = readings.quarantine_bad_readings(spark, small)
    assert spark.read.parquet(paths["clean"]).count() == reasons.filter("reason = 'ok'").count()
    q = spark.read.parquet(paths["quarantine"])
    assert sorted((r.seq, r.reason) for r in q.select("seq", "reason").collect()) == sorted(
        (r.seq, r.reason) for r in reasons.filter("reason <> 'ok'").collect())


def test_ingest_tables(spark, small, scratch):
    paths = ingest.write_ingested(spark, small, scratch)
    assert sorted(spark.read.parquet(paths["readings"]).collect()) == sorted(
        ingest.ingest_sensor_file(spark, small).collect())
    q = spark.read.parquet(paths["quarantine"])
    assert sorted((r.line_id, r.reason) for r in q.collect()) == sorted(
        (r.line_id, r.reason) for r in ingest.reading_line_rejects(spark, small).collect())
    assert q.filter(F.col("line").isNull()).count() == 0


def test_deduped_and_word_count_tables(spark, small, scratch):
    d = readings.write_deduped(spark, small, os.path.join(scratch, "d"))
    assert sorted(spark.read.parquet(d).collect()) == sorted(readings.dedupe_readings(spark, small).collect())
    w = words.write_word_counts(spark, small, os.path.join(scratch, "w"))
    assert sorted(spark.read.parquet(w).collect()) == sorted(words.batch_word_count(spark, small).collect())


def test_stored_anomaly_model_scores_like_a_fresh_fit(spark, small, scratch):
    path = analytics.fit_anomaly_model(spark, small, os.path.join(scratch, "model"))
    assert sorted(analytics.temp_anomaly_score(spark, small, path).collect()) == sorted(
        analytics.temp_anomaly_score(spark, small).collect())


def test_command_line_runs_a_job(spark, small, scratch):
    from tempest.__main__ import main
    out = os.path.join(scratch, "cli")
    main(["sequences.jump_alert", small, out])
    assert sorted(spark.read.parquet(out).collect()) == sorted(sequences.jump_alert(spark, small).collect())


def test_command_line_lists_jobs():
    from tempest.__main__ import jobs
    names = jobs()
    assert "lateness.event_window_with_lateness" in names and "sequences.jump_alert" in names
