"""Physical plans: built-in jobs stay in the JVM, and filters and column
pruning reach the Parquet scan."""

import pytest

from tempest.operators.watermark import window_emissions
from tempest.plans import analytics, ingest, lateness, readings, sequences, windows, words

JVM_ONLY = [
    sequences.jump_alert, sequences.rising_alert, sequences.running_min_by, sequences.last_n_values,
    sequences.count_retract_log, lateness.event_window_with_lateness, lateness.lateness_class,
    lateness.window_lateness_final, windows.session_window_min, windows.sliding_window_min,
    windows.sliding_count_window_min, windows.window_min_record, readings.dedupe_readings,
    analytics.daily_sensor_stats, analytics.sensor_temp_trend, ingest.ingest_sensor_file,
    ingest.union_readings_sources, words.batch_word_count, words.stream_word_count,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, small, job):
    text = plan_text(job(spark, small))
    for marker in ("Python", "ArrowEval", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text, marker


def test_filter_and_pruning_reach_the_scan(spark, small):
    df = readings.sql_sensor_filter(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sensor_id), EqualTo(sensor_id,sensor_1)]" in text
    assert "ReadSchema: struct<seq:bigint,sensor_id:string,temp:double>" in text


def test_window_results_read_the_readings_once(spark):
    # one sensor holds most of a window, so that small chunks cut it
    rows = [(i, "busy" if i % 5 else f"s{i % 3}", 1000 + i // 3 - (i % 4) * 9, float(i * 7 % 31)) for i in range(400)]
    rows += [(400 + i, "busy", 1140 + i % 2, float(50 - i)) for i in range(200)]
    readings = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temp double")
    found = window_emissions(readings)
    assert plan_text(found).count("Scan ExistingRDD") == 1
    assert sorted(found.collect()) == sorted(window_emissions(readings, rows_per_chunk=60).collect())
    # no window of a sensor holds 150 readings: the watermark needs chunks, the minima do not
    spread = readings.where("seq < 400")
    cut = window_emissions(spread, rows_per_chunk=150)
    assert plan_text(cut).count("Scan ExistingRDD") == 2
    assert sorted(cut.collect()) == sorted(window_emissions(spread).collect())
