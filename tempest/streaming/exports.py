"""File-to-file streams: ingest reading lines, export record text by hour.

Spark's file sink commits each micro-batch's files atomically in its log and
the file source records which input files each batch read, so a stopped and
restarted stream neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions.formatting import reading_text
from tempest.sinks.files import hour_bucket
from tempest.sources.lines import accepted, parse_lines, rejected
from tempest.sources.tables import stream_table
from tempest.streaming.runner import run_available


def ingest_lines_stream(spark: SparkSession, source_folder: str, out: str,
                        max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Parse landing reading-line files into a readings table and a quarantine
    table, both append-only Parquet with their own checkpoints."""
    lines = stream_table(spark, source_folder, "reading_lines", max_files_per_trigger)
    parsed = parse_lines(lines, "line", ("line_id", "file_name", "received_at"))
    paths = {"readings": f"{out}/readings", "quarantine": f"{out}/quarantine"}
    good = accepted(parsed).select(F.col("line_id").alias("seq"), "sensor_id", "ts", "temp")
    bad = rejected(parsed).select("line_id", "file_name", "line", "reason")
    for name, df in (("readings", good), ("quarantine", bad)):
        run_available(df.writeStream.outputMode("append").format("parquet")
                      .option("path", paths[name])
                      .option("checkpointLocation", f"{out}/_checkpoint_{name}"))
    return paths


def rolling_text_stream(spark: SparkSession, source_folder: str, out: str,
                        max_records_per_file: int = 1_000_000,
                        max_files_per_trigger: int | None = None) -> str:
    """Append each accepted reading's record text to text files partitioned by
    the hour of receipt, rolled every ``max_records_per_file`` lines."""
    lines = stream_table(spark, source_folder, "reading_lines", max_files_per_trigger)
    ok = accepted(parse_lines(lines, "line", ("line_id", "received_at")))
    text = ok.select(hour_bucket("received_at").alias("bucket"),
                     reading_text(F.col("sensor_id"), F.col("ts"), F.col("temp")).alias("value"))
    run_available(text.writeStream.outputMode("append").format("text")
                  .partitionBy("bucket").option("maxRecordsPerFile", max_records_per_file)
                  .option("path", f"{out}/text").option("checkpointLocation", f"{out}/_checkpoint"))
    return f"{out}/text"


def read_bucketed_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select("bucket", F.col("value").alias("line"))
