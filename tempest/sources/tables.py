"""Fixed schemas and readers for the sensor tables.

Every table is read with an explicit schema, never inferred, so a column that
changes type upstream fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("arrived_at", T.TimestampType()),
])

READING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SENSOR_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TEMP_STORE = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

SCHEMAS = {
    "readings": READINGS,
    "reading_lines": READING_LINES,
    "sensor_messages": SENSOR_MESSAGES,
    "text_lines": TEXT_LINES,
    "temp_store": TEMP_STORE,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the sensor tables from ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table in ``folder`` as a stream.

    The table may be one file, a folder of files, or several files or folders whose
    names begin with the table's name; other tables may lie beside it. New files are
    picked up as they land.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
