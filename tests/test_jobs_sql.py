"""Every job whose result is also stated in SQL gives the same rows as that SQL in DuckDB."""

import os

import pytest

from tempest.plans import analytics, deliveries, ingest, lateness, monitoring, outputs, readings, sequences, timelines, windows, words
from tests.compare import assert_same, duck

JOBS = [
    (sequences.jump_alert, sequences.JUMP_ALERT_SQL),
    (sequences.jump_alert_zero_start, sequences.JUMP_ALERT_ZERO_START_SQL),
    (sequences.rising_alert, sequences.RISING_ALERT_SQL),
    (sequences.previous_value, sequences.PREVIOUS_VALUE_SQL),
    (sequences.last_n_values, sequences.LAST_N_VALUES_SQL),
    (sequences.running_min_by, sequences.RUNNING_MIN_BY_SQL),
    (sequences.running_min, sequences.RUNNING_MIN_SQL),
    (sequences.running_reduce, sequences.RUNNING_REDUCE_SQL),
    (sequences.reduced_reading, sequences.REDUCED_READING_SQL),
    (sequences.out_of_order_readings, sequences.OUT_OF_ORDER_READINGS_SQL),
    (sequences.event_time_timers, sequences.EVENT_TIME_TIMERS_SQL),
    (sequences.count_upsert_log, sequences.COUNT_UPSERT_LOG_SQL),
    (sequences.count_retract_log, sequences.COUNT_RETRACT_LOG_SQL),
    (analytics.latest_temp_per_day, analytics.LATEST_TEMP_PER_DAY_SQL),
    (analytics.temp_anomaly_score, analytics.TEMP_ANOMALY_SCORE_SQL),
    (analytics.sensor_temp_trend, analytics.SENSOR_TEMP_TREND_SQL),
    (analytics.daily_sensor_stats, analytics.DAILY_SENSOR_STATS_SQL),
    (analytics.arrival_delay_stats, analytics.ARRIVAL_DELAY_STATS_SQL),
    (ingest.ingest_sensor_file, ingest.INGEST_SENSOR_FILE_SQL),
    (ingest.reading_line_rejects, ingest.READING_LINE_REJECTS_SQL),
    (ingest.topic_table_select, ingest.TOPIC_TABLE_SELECT_SQL),
    (ingest.union_readings_sources, ingest.UNION_READINGS_SOURCES_SQL),
    (ingest.sql_hot_readings, ingest.SQL_HOT_READINGS_SQL),
    (ingest.dedupe_topic_messages, ingest.DEDUPE_TOPIC_MESSAGES_SQL),
    (ingest.export_readings_files, ingest.EXPORT_READINGS_FILES_SQL),
    (ingest.rolling_text_export, ingest.ROLLING_TEXT_EXPORT_SQL),
    (ingest.publish_readings_topic, ingest.PUBLISH_READINGS_TOPIC_SQL),
    (ingest.topic_to_topic_filter, ingest.TOPIC_TO_TOPIC_FILTER_SQL),
    (readings.sql_sensor_filter, readings.SENSOR_1_SQL),
    (readings.sensor_filter_api, readings.SENSOR_1_SQL),
    (readings.readings_with_proctime, readings.READINGS_WITH_PROCTIME_SQL),
    (readings.filter_id_prefix, readings.FILTER_ID_PREFIX_SQL),
    (readings.split_high_low, readings.SPLIT_HIGH_LOW_SQL),
    (readings.side_output_low, readings.SIDE_OUTPUT_LOW_SQL),
    (readings.connect_warn_health, readings.CONNECT_WARN_HEALTH_SQL),
    (readings.rich_map_suffix, readings.RICH_MAP_SUFFIX_SQL),
    (readings.quarantine_bad_readings, readings.QUARANTINE_REASONS_SQL),
    (readings.dedupe_readings, readings.DEDUPE_READINGS_SQL),
    (readings.filtered_csv_table, readings.FILTERED_CSV_TABLE_SQL),
    (readings.sensor_quality_daily, readings.SENSOR_QUALITY_DAILY_SQL),
    (readings.sensor_staleness, readings.SENSOR_STALENESS_SQL),
    (lateness.row_watermark, lateness.ROW_WATERMARK_SQL),
    (lateness.ascending_watermark, lateness.ASCENDING_WATERMARK_SQL),
    (lateness.lateness_class, lateness.LATENESS_CLASS_SQL),
    (lateness.late_rows, lateness.LATE_ROWS_SQL),
    (lateness.late_data_report, lateness.LATE_DATA_REPORT_SQL),
    (lateness.event_window_with_lateness, lateness.EVENT_WINDOW_WITH_LATENESS_SQL),
    (lateness.window_lateness_final, lateness.WINDOW_LATENESS_FINAL_SQL),
    (windows.window_min_last_arrival, windows.WINDOW_MIN_LAST_ARRIVAL_SQL),
    (windows.sliding_window_min, windows.SLIDING_WINDOW_MIN_SQL),
    (windows.event_window_min, windows.EVENT_WINDOW_MIN_SQL),
    (windows.session_window_min, windows.SESSION_WINDOW_MIN_SQL),
    (windows.count_window_min, windows.COUNT_WINDOW_MIN_SQL),
    (windows.sliding_count_window_min, windows.SLIDING_COUNT_WINDOW_MIN_SQL),
    (windows.window_min_first_fields, windows.WINDOW_MIN_FIRST_FIELDS_SQL),
    (windows.window_min_record, windows.WINDOW_MIN_RECORD_SQL),
    (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    (words.batch_word_count, words.BATCH_WORD_COUNT_SQL),
    (words.stream_word_count, words.STREAM_WORD_COUNT_SQL),
    (outputs.latest_temp_hash, outputs.LATEST_TEMP_HASH_SQL),
    (outputs.index_reading_documents, outputs.INDEX_READING_DOCUMENTS_SQL),
    (outputs.count_upsert_index, outputs.SENSOR_COUNTS_SQL),
    (outputs.count_jdbc_table, outputs.SENSOR_COUNTS_SQL),
    (monitoring.hot_spells, monitoring.HOT_SPELLS_SQL),
    (monitoring.hourly_temp_bars, monitoring.HOURLY_TEMP_BARS_SQL),
    (monitoring.sensor_outages, monitoring.SENSOR_OUTAGES_SQL),
    (monitoring.restated_daily_stats, monitoring.RESTATED_DAILY_STATS_SQL),
    (monitoring.temp_store_changes, monitoring.TEMP_STORE_CHANGES_SQL),
    (monitoring.transform_sensor_file, monitoring.TRANSFORM_SENSOR_FILE_SQL),
    (deliveries.file_delivery_ledger, deliveries.FILE_DELIVERY_LEDGER_SQL),
    (monitoring.process_side_outputs, monitoring.PROCESS_SIDE_OUTPUTS_SQL),
    (timelines.repaired_readings, timelines.REPAIRED_READINGS_SQL),
    (timelines.daily_heat_exposure, timelines.DAILY_HEAT_EXPOSURE_SQL),
    (timelines.hourly_hottest_sensors, timelines.HOURLY_HOTTEST_SENSORS_SQL),
    (words.word_postings, words.WORD_POSTINGS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, folder_name, job, sql):
    folder = os.path.join(data_root, folder_name)
    assert_same(job(spark, folder), duck(folder), sql)


CHUNKED_JOBS = [(j, q) for j, q in JOBS if j.__module__.split(".")[-1] in ("sequences", "lateness", "windows", "words", "monitoring", "timelines")]


@pytest.fixture
def small_chunks(spark):
    spark.conf.set("spark.tempest.rowsPerChunk", "300")
    yield
    spark.conf.unset("spark.tempest.rowsPerChunk")


@pytest.mark.parametrize("job,sql", CHUNKED_JOBS, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CHUNKED_JOBS])
def test_job_matches_sql_in_small_chunks(spark, data_root, small_chunks, job, sql):
    folder = os.path.join(data_root, "sf0.001")
    assert_same(job(spark, folder), duck(folder), sql)
