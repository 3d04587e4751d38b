"""Raw reading text from files and topics, parsed into typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempest.functions.parsing import is_utf8, parse_fields, split_fields, trim_control, utf8_text
from tempest.session import written_once

#: Columns of a parsed reading.
READING_COLUMNS = ("sensor_id", "ts", "temp")


def parse_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Add the parse result of every line: ``reason`` (null when accepted),
    ``sensor_id``, ``ts`` and ``temp``.

    The split and the trim run once per line in a projection; the checks run
    once inside a one-row ``inline``, which also keeps later filters on
    ``reason`` from being pushed below it and re-evaluating the parse.
    """
    staged = df.select(*keep, line, split_fields(F.col(line)).alias("_f"))
    staged = staged.withColumn("_t3", trim_control(F.get(F.col("_f"), 2)))
    parsed = staged.select(*keep, line, F.inline(F.array(parse_fields(F.col("_f"), F.col("_t3")))))
    return parsed.withColumnRenamed("id", "sensor_id").select(*keep, line, "reason", "sensor_id", "ts", "temp")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull())


def topic_values(messages: DataFrame) -> DataFrame:
    """Message values as text, with their position; bad UTF-8 is replaced, not dropped."""
    return messages.select("kafka_partition", "offset", utf8_text(F.col("value")).alias("value"))


def parse_topic(messages: DataFrame) -> DataFrame:
    """Parse each message value as one reading. Values that are not valid
    UTF-8 are rejected with reason ``encoding``."""
    m = messages.select("kafka_partition", "offset",
                        F.col("value").cast("string").alias("_text"),
                        is_utf8(F.col("value")).alias("_utf8"))
    p = parse_lines(m, "_text", ("kafka_partition", "offset", "_utf8"))
    p = p.withColumn("reason", F.when(~F.col("_utf8"), F.lit("encoding"))
                     .otherwise(F.col("reason")))
    return p.drop("_utf8", "_text")


def _placed_lines(text: DataFrame) -> DataFrame:
    """Lines with their file and the start of the part of it that a task reads."""
    return text.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("block_start"))


def number_lines(lines: DataFrame, start: int = 0) -> DataFrame:
    """``seq``, ``file_name``, ``line_no`` (from 1) and ``line``: lines numbered from
    ``start`` + 1 without gaps, by file name and then as they stand in the file.

    Tasks read parts of files. The lines are written once; then one row per part
    tells how many lines it has, and the sums of these counts place every part.
    """
    lines = written_once(lines.withColumn("pos", F.monotonically_increasing_id()), "text-lines")
    parts = lines.groupBy("file_name", "block_start").agg(F.min("pos").alias("first"), F.count("*").alias("n"))
    so_far, in_file = Window.orderBy("file_name", "block_start"), Window.partitionBy("file_name").orderBy("block_start")
    parts = parts.select("file_name", "block_start", "first", (F.sum("n").over(so_far) - F.col("n")).alias("before"),
                         (F.sum("n").over(in_file) - F.col("n")).alias("before_in_file"))
    nth = F.col("pos") - F.col("first") + 1
    return lines.join(parts, ["file_name", "block_start"]).select(
        (F.col("before") + nth + start).alias("seq"), "file_name", (F.col("before_in_file") + nth).alias("line_no"), "line")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as a bounded table, numbered in order of arrival: files by
    name, lines as they stand, also where a large file is read in parts."""
    return number_lines(_placed_lines(spark.read.text(path)))


def stream_text_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing in ``folder``, as a stream; bounded input
    is read to its end with the ``availableNow`` trigger. ``number_lines`` orders the
    lines of a micro-batch."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _placed_lines(reader.load(folder))


def register_csv_table(spark: SparkSession, name: str, path: str, schema,
                       streaming: bool = False) -> DataFrame:
    """Name a headerless CSV file or folder as a typed table (temporary view).

    The schema is fixed, never inferred. Returns the table's DataFrame.
    """
    reader = spark.readStream if streaming else spark.read
    df = reader.schema(schema).option("header", "false").csv(path)
    df.createOrReplaceTempView(name)
    return df


def from_records(spark: SparkSession, records: list, schema, order: str = "seq") -> DataFrame:
    """A table from literal records; the list position becomes ``order``."""
    fields = [f.name for f in schema.fields]
    rows = [(i + 1, *r) for i, r in enumerate(records)]
    from pyspark.sql import types as T
    full = T.StructType([T.StructField(order, T.LongType(), False), *schema.fields])
    return spark.createDataFrame(rows, full).select(order, *fields)
