"""Jobs that bring raw reading text in from files and topics, and send it out again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.functions.formatting import reading_text
from tempest.operators.dedupe import dedupe_messages
from tempest.operators.routing import union_all
from tempest.plans.common import PARSED_LINES_SQL, PARSED_MESSAGES_SQL, java_double_text_sql, load
from tempest.session import new_work_dir
from tempest.sinks.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, hour_bucket, write_bucketed_text
from tempest.sinks.topic import encode_messages, sensor_csv_messages
from tempest.sources.lines import accepted, parse_lines, parse_topic, rejected, topic_values

#: Schema of CSV reading files (headerless).
CSV_READING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temp", T.DoubleType()),
])


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = load(spark, folder, "reading_lines")
    return parse_lines(lines, "line", ("line_id", "file_name", "received_at"))


INGEST_SENSOR_FILE_SQL = f"""
SELECT line_id AS seq, id AS sensor_id, ts, temp FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""


def ingest_sensor_file(spark: SparkSession, folder: str) -> DataFrame:
    """Reading lines parsed into typed readings; bad lines are left out (see
    :func:`reading_line_rejects`)."""
    return accepted(parsed_lines(spark, folder)).select(
        F.col("line_id").alias("seq"), "sensor_id", "ts", "temp")


def write_ingested(spark: SparkSession, folder: str, out: str,
                   mode: str = "errorifexists") -> dict[str, str]:
    """Write accepted readings to a table and rejected lines, with reasons, to a
    quarantine folder (existing output is refused unless ``mode="overwrite"``)."""
    p = parsed_lines(spark, folder)
    paths = {"readings": f"{out}/readings", "quarantine": f"{out}/quarantine"}
    accepted(p).select(F.col("line_id").alias("seq"), "sensor_id", "ts", "temp") \
        .write.mode(mode).parquet(paths["readings"])
    rejected(p).select("line_id", "file_name", "line", "reason") \
        .write.mode(mode).parquet(paths["quarantine"])
    return paths


READING_LINE_REJECTS_SQL = f"""
SELECT line_id, file_name, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def reading_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot be parsed, each with the first reason it fails."""
    return rejected(parsed_lines(spark, folder)).select("line_id", "file_name", "reason")


def ingest_sensor_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every message value of the sensor topic as text, with its partition and offset."""
    return topic_values(load(spark, folder, "sensor_messages"))


TOPIC_TABLE_SELECT_SQL = f"""
SELECT kafka_partition, "offset", id, ts AS "timestamp", temp
FROM ({PARSED_MESSAGES_SQL}) WHERE reason IS NULL
"""


def topic_table_select(spark: SparkSession, folder: str, view: str = "sensor_topic") -> DataFrame:
    """The topic named as a typed table ``(id, timestamp, temp)`` and selected with SQL.

    Messages that do not parse are set aside, not failed on.
    """
    p = parse_topic(load(spark, folder, "sensor_messages"))
    accepted(p).select("kafka_partition", "offset", F.col("sensor_id").alias("id"),
                       F.col("ts").alias("timestamp"), "temp").createOrReplaceTempView(view)
    return spark.sql(f"SELECT kafka_partition, offset, id, timestamp, temp FROM {view}")


UNION_READINGS_SOURCES_SQL = f"""
SELECT 'file' AS source, id AS sensor_id, ts, temp FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
UNION ALL
SELECT 'topic' AS source, id AS sensor_id, ts, temp FROM ({PARSED_MESSAGES_SQL}) WHERE reason IS NULL
"""


def union_readings_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Readings parsed from files and from the topic, merged with duplicates kept."""
    files = accepted(parsed_lines(spark, folder)).select(
        F.lit("file").alias("source"), "sensor_id", "ts", "temp")
    topic = accepted(parse_topic(load(spark, folder, "sensor_messages"))).select(
        F.lit("topic").alias("source"), "sensor_id", "ts", "temp")
    return union_all(files, topic)


SQL_HOT_READINGS_SQL = f"""
SELECT line_id, id, ts AS "timestamp", temp FROM ({PARSED_LINES_SQL})
WHERE reason IS NULL AND temp > 30.0
"""


def sql_hot_readings(spark: SparkSession, folder: str, view: str = "sensor_csv") -> DataFrame:
    """The readings file registered as a table with a fixed schema, and readings
    hotter than 30 selected with SQL."""
    accepted(parsed_lines(spark, folder)).select(
        "line_id", F.col("sensor_id").alias("id"), F.col("ts").alias("timestamp"), "temp"
    ).createOrReplaceTempView(view)
    return spark.sql(f"SELECT line_id, id, timestamp, temp FROM {view} WHERE temp > 30.0")


DEDUPE_TOPIC_MESSAGES_SQL = """
SELECT kafka_partition, min("offset") AS "offset", msg_key, value FROM sensor_messages
GROUP BY kafka_partition, msg_key, value
"""


def dedupe_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The topic without producer retries: the first copy of each message."""
    return dedupe_messages(load(spark, folder, "sensor_messages"))


EXPORT_READINGS_FILES_SQL = f"""
SELECT id, ts AS "timestamp", temp FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""


def export_readings_files(spark: SparkSession, folder: str, out: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Parse reading lines; write them as headerless CSV and as hourly-bucketed
    record text; quarantine bad lines; return the CSV read back."""
    out = out or new_work_dir(spark, "export_readings")
    p = parsed_lines(spark, folder).checkpoint()
    ok = accepted(p)
    ok.select(F.col("sensor_id").alias("id"), F.col("ts").alias("timestamp"), "temp") \
        .write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(f"{out}/csv")
    write_bucketed_text(ok.select(hour_bucket("received_at").alias("bucket"),
                                  reading_text(F.col("sensor_id"), F.col("ts"), F.col("temp")).alias("line")),
                        f"{out}/text", mode=mode)
    rejected(p).select("line_id", "file_name", "line", "reason") \
        .write.mode(mode).parquet(f"{out}/quarantine")
    return spark.read.schema(CSV_READING).options(**CSV_READ_OPTIONS).csv(f"{out}/csv")


ROLLING_TEXT_EXPORT_SQL = f"""
SELECT line_id, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket,
       'Reading(' || id || ',' || CAST(ts AS VARCHAR) || ',' || {java_double_text_sql('temp')} || ')' AS line
FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""


def rolling_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    ok = accepted(parsed_lines(spark, folder))
    return ok.select("line_id", hour_bucket("received_at").alias("bucket"),
                     reading_text(F.col("sensor_id"), F.col("ts"), F.col("temp")).alias("line"))


def rolling_text_export(spark: SparkSession, folder: str, out: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """Each accepted reading's record text appended to files bucketed by hour of
    receipt; returns bucket and line per reading."""
    rows = rolling_text_lines(spark, folder)
    write_bucketed_text(rows, out or new_work_dir(spark, "rolling_text"), mode=mode)
    return rows


PUBLISH_READINGS_TOPIC_SQL = f"""
SELECT NULL::BLOB AS msg_key,
       'Reading(' || sensor_id || ',' || CAST(ts AS VARCHAR) || ',' || {java_double_text_sql('temp')} || ')'
         AS value
FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL
"""


def publish_readings_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The messages publishing each reading's record text, without a key."""
    r = load(spark, folder, "readings").filter(F.col("ts").isNotNull() & F.col("temp").isNotNull())
    m = encode_messages(r, reading_text(F.col("sensor_id"), F.col("ts"), F.col("temp")))
    return m.select(F.col("key").alias("msg_key"), F.col("value").cast("string").alias("value"))


TOPIC_TO_TOPIC_FILTER_SQL = f"""
SELECT kafka_partition, "offset", 'sensor_1,' || {java_double_text_sql('temp')} AS value
FROM ({PARSED_MESSAGES_SQL}) WHERE reason IS NULL AND id = 'sensor_1'
"""


def topic_to_topic_filter(spark: SparkSession, folder: str) -> DataFrame:
    """sensor_1 readings from the topic, projected to ``id,temp`` CSV for a second topic."""
    return sensor_csv_messages(load(spark, folder, "sensor_messages"), "sensor_1")
