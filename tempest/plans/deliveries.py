"""Jobs that load delivered text files and account for every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.plans.common import PARSED_LINES_SQL, load
from tempest.session import apply_runtime_conf, new_work_dir
from tempest.sources.lines import number_lines, parse_lines, stream_text_files
from tempest.sources.tables import stream_table
from tempest.streaming.commits import CommittedTables
from tempest.streaming.runner import run_available

#: The tables that delivered lines go to, and their columns.
DELIVERED = {
    "high": "file_name string, line_id long, sensor_id string, ts long, temp double",
    "low": "file_name string, line_id long, sensor_id string, ts long, temp double",
    "rejected": "file_name string, line_id long, line string, reason string",
}
LINES = "seq long, file_name string, line_no long, line string"


def sorted_lines(lines: DataFrame, limit: float = 30.0) -> dict[str, DataFrame]:
    """Lines with readings above ``limit``, with other readings, and without a reading."""
    parsed = parse_lines(lines, "line", ("file_name", "line_id"))
    wanted = {"high": F.col("reason").isNull() & (F.col("temp") > limit), "low": F.col("reason").isNull() & (F.col("temp") <= limit),
              "rejected": F.col("reason").isNotNull()}
    return {name: parsed.where(where).select([f.split()[0] for f in DELIVERED[name].split(", ")]) for name, where in wanted.items()}


def load_deliveries(spark: SparkSession, source_folder: str, out: str, max_files_per_trigger: int | None = None) -> CommittedTables:
    """Run (or resume) the stream of reading lines into the tables ``high``, ``low``
    and ``rejected`` below ``out``. A micro-batch stands in all three or in none."""
    apply_runtime_conf(spark)
    tables = CommittedTables(spark, out)
    stream = stream_table(spark, source_folder, "reading_lines", max_files_per_trigger)
    run_available(stream.writeStream.option("checkpointLocation", f"{out}/_checkpoint")
                  .foreachBatch(tables.writer(lambda lines, _: sorted_lines(lines))))
    return tables


FILE_DELIVERY_LEDGER_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (reason IS NULL AND temp > 30.0) AS high,
       count(*) FILTER (reason IS NULL AND temp <= 30.0) AS low, count(*) FILTER (reason IS NOT NULL) AS rejected
FROM ({PARSED_LINES_SQL}) GROUP BY file_name
"""


def file_delivery_ledger(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per delivered file, its lines and how many of them each table holds after the
    stream has run. ``lines`` is counted in the source, so a gap or a repeat shows."""
    tables = load_deliveries(spark, folder, out or new_work_dir(spark, "deliveries"))
    counted = load(spark, folder, "reading_lines").select("file_name", F.lit("lines").alias("place"))
    for name, schema in DELIVERED.items():
        counted = counted.union(tables.read(name, schema).select("file_name", F.lit(name)))
    return counted.groupBy("file_name").agg(*[F.count_if(F.col("place") == name).alias(name) for name in ("lines", *DELIVERED)])


def stream_numbered_lines(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files landing in ``folder``, loaded as a stream into one table whose
    ``seq`` numbers all lines in order of arrival: batch by batch, files by name.

    The committed batches are the ledger: a batch goes on where those before it
    ended, also when it is written anew after a restart.
    """
    tables = CommittedTables(spark, out)
    run_available(stream_text_files(spark, folder, max_files_per_trigger).writeStream.option("checkpointLocation", f"{out}/_checkpoint")
                  .foreachBatch(tables.writer(lambda lines, batch: {"lines": number_lines(lines, tables.rows_before(batch, "lines"))})))
    return tables.read("lines", LINES)
