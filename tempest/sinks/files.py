"""CSV tables and row-format text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.operators.changelog import require_append_only


#: Stands for null. Ids come from comma-separated text, so none can equal it.
NULL = "null,"
#: Headerless CSV that reads back unchanged: no trimming of spaces around
#: values (Spark trims by default when writing), quoting where needed, and
#: nulls written as a marker so that an empty string (written ``""``) stays an
#: empty string instead of reading back as null. Only ``\n`` ends a record, so
#: values can hold carriage returns.
CSV_WRITE_OPTIONS = {"header": "false", "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "nullValue": NULL, "lineSep": "\n"}
#: Matching read options.
CSV_READ_OPTIONS = {"header": "false", "nullValue": NULL, "mode": "FAILFAST", "lineSep": "\n"}


class CsvTable:
    """A headerless CSV table declared with its schema before anything is written.

    A write replaces what this table object wrote before (a rerun does not
    append). Files already at ``path`` from elsewhere are left alone and the
    write is refused, unless the table is declared with ``replace_existing``.
    Only append-only results are accepted; an updating result is refused.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 replace_existing: bool = False):
        self.spark, self.path, self.schema = spark, path, schema
        self.replace_existing = replace_existing
        self._written = False

    def insert(self, df: DataFrame, changelog: str = "append") -> None:
        require_append_only(changelog)
        names = [f.name for f in self.schema.fields]
        if [c.lower() for c in df.columns] != [n.lower() for n in names]:
            raise ValueError(f"columns {df.columns} do not match table schema {names}")
        out = df.select(*[F.col(c).cast(f.dataType) for c, f in zip(df.columns, self.schema.fields)])
        mode = "overwrite" if (self._written or self.replace_existing) else "errorifexists"
        out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(self.path)
        self._written = True

    def insert_stream(self, df: DataFrame, checkpoint: str, output_mode: str = "append"):
        """Append a stream's rows to the table; a stream in update or complete
        mode is refused. Returns the started query."""
        require_append_only(output_mode)
        out = df.select(*[F.col(c).cast(f.dataType) for c, f in zip(df.columns, self.schema.fields)])
        return (out.writeStream.format("csv").options(**CSV_WRITE_OPTIONS).outputMode("append")
                .option("path", self.path).option("checkpointLocation", checkpoint))

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).options(**CSV_READ_OPTIONS).csv(self.path)


def write_bucketed_text(df: DataFrame, path: str, bucket: str = "bucket",
                        line: str = "line", max_records_per_file: int = 1_000_000,
                        mode: str = "errorifexists") -> None:
    """Text files partitioned by ``bucket`` folder, rolled every
    ``max_records_per_file`` lines. Spark's file commit protocol makes a file
    visible only when its task commits, so a retried task leaves no partial file."""
    (df.select(bucket, line).write.mode(mode)
       .option("maxRecordsPerFile", max_records_per_file)
       .partitionBy(bucket).text(path))


def hour_bucket(t: str) -> F.Column:
    """``yyyy-MM-dd--HH`` of a timestamp in the session time zone (UTC)."""
    return F.date_format(F.col(t), "yyyy-MM-dd--HH")
