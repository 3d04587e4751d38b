"""Several tables that a stream writes, changed together or not at all.

Each micro-batch writes its rows of every table to new folders. Then one line per
table goes to a manifest, all in one file, which appears at once. Readers follow the
manifest, so they see a batch in all tables or in none. A batch that was stopped
half-way leaves folders that no manifest names; it is written anew after a restart.
A batch that the manifest holds already is not written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "batch long, name string, path string, rows long"


class CommittedTables:
    """Tables below ``root``, a shared folder that only this object's streams write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def manifest(self) -> DataFrame:
        """One row per committed batch and table."""
        try:
            return self.spark.read.schema(MANIFEST).json(f"{self.root}/manifest")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MANIFEST)

    def read(self, name: str, schema) -> DataFrame:
        """What the committed batches hold of one table."""
        paths = [r.path for r in self.manifest().where(F.col("name") == name).select("path").collect()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def rows_before(self, batch: int, name: str) -> int:
        """How many rows earlier batches hold of one table."""
        found = self.manifest().where((F.col("batch") < batch) & (F.col("name") == name)).agg(F.sum("rows")).first()[0]
        return found or 0

    def write(self, batch: int, tables: dict[str, DataFrame]) -> None:
        """Writes a batch's rows of each table, then commits them together."""
        if not self.manifest().where(F.col("batch") == batch).isEmpty():
            return
        lines = []
        for name, rows in tables.items():
            path = f"{self.root}/{name}/batch-{batch}-{uuid.uuid4().hex[:12]}"
            rows.write.parquet(path)
            lines.append((batch, name, path, self.spark.read.schema(rows.schema).parquet(path).count()))
        self.spark.createDataFrame(lines, MANIFEST).coalesce(1).write.mode("append").json(f"{self.root}/manifest")

    def writer(self, split: Callable[[DataFrame, int], dict[str, DataFrame]]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that writes the tables that ``split`` makes of
        a batch. The batch is read and parsed once for all of them."""
        def write(rows: DataFrame, batch: int) -> None:
            held = rows.persist()
            try:
                self.write(batch, split(held, batch))
            finally:
                held.unpersist()

        return write
