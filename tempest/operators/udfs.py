"""Extension points for a caller's own logic, run on the executors.

- :func:`map_rows` and :func:`filter_rows`: a per-row mapping or predicate as
  a Column function (JVM) or, for opaque Python code, a pandas UDF over Arrow
  batches.
- :func:`reduce_per_key`: a caller's binary reducer folded per key in arrival
  order, in two levels so a hot key is spread over many tasks.
- :func:`process_to_outputs`: a caller's function that sends records to several
  named outputs, each with its own columns.
- :func:`process_rows`: zero or more tagged outputs per row from a Python
  table function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import udtf
from pyspark.sql.pandas.types import to_arrow_schema

from tempest.operators.keyed import CHUNK, chunk_width, with_chunk


def map_rows(df: DataFrame, fn: Callable[[pd.Series], pd.Series], col: str, name: str,
             return_type: str) -> DataFrame:
    """Add ``name`` = ``fn`` applied to ``col`` in Arrow batches (a pandas UDF)."""
    return df.withColumn(name, F.pandas_udf(fn, return_type)(F.col(col)))


def filter_rows(df: DataFrame, predicate: Column | Callable[[pd.Series], pd.Series],
                col: str | None = None) -> DataFrame:
    """Keep rows where ``predicate`` holds: a Column, or a pandas function of ``col``."""
    if isinstance(predicate, Column):
        return df.filter(predicate)
    return df.filter(F.pandas_udf(predicate, "boolean")(F.col(col)))


def reduce_per_key(df: DataFrame, key: str, order: str, reducer: Callable[[dict, dict], dict],
                   schema: str, rows_per_chunk: int | None = None,
                   merge: Callable[[dict, dict], dict] | None = None) -> DataFrame:
    """Fold each key's rows, in ``order``, with ``reducer(acc, row) -> acc``.

    Rows and results are dicts with the columns of ``schema`` (which must
    include ``key`` and ``order``). Each chunk of a key is folded in its own
    task, then ``merge(earlier, later)`` joins the chunk results in chunk order.
    Without ``merge`` the reducer joins them too and must be associative. A
    reducer that treats its second argument as one row, such as one that counts
    rows, needs a ``merge``.
    """
    cols = [c.strip().split()[0] for c in schema.split(",")]

    def fold_by(sort_col: str, reducer: Callable[[dict, dict], dict] = reducer):
        def fold(pdf: pd.DataFrame) -> pd.DataFrame:
            acc = None
            for row in pdf.sort_values(sort_col)[cols].to_dict("records"):
                acc = row if acc is None else reducer(acc, row)
            return pd.DataFrame([acc], columns=cols)
        return fold

    split = chunk_width(df, order, rows_per_chunk)
    d = with_chunk(df.select(*cols), order, split)
    first = fold_by(order)
    per_chunk = d.groupBy(key, CHUNK).applyInPandas(
        lambda p: first(p).assign(**{CHUNK: p[CHUNK].iloc[0]}), f"{schema}, {CHUNK} long")
    return per_chunk.groupBy(key).applyInPandas(fold_by(CHUNK, merge or reducer), schema)


@udtf(returnType="route: string, seq: long, sensor_id: string, ts: long, temp: double")
class ThresholdProcess:
    """A per-row process function with a side output: readings above the
    threshold go to ``main``, the others to ``low``; NaN readings give no row."""

    def eval(self, seq: int, sensor_id: str, ts: int, temp: float, threshold: float):
        if temp is None or temp != temp:
            return
        yield ("main" if temp > threshold else "low", seq, sensor_id, ts, temp)


def process_rows(df: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Run :class:`ThresholdProcess` over every row (a lateral table function)."""
    call = ThresholdProcess(F.col("seq").outer(), F.col("sensor_id").outer(), F.col("ts").outer(),
                            F.col("temp").outer(), F.lit(threshold)).alias("p")
    return df.lateralJoin(call).select("p.*")


def process_to_outputs(df: DataFrame, function: Callable[[dict], Iterable[tuple[str, tuple]]], outputs: dict[str, str],
                       keep: list[str]) -> DataFrame:
    """Run ``function`` on every row; it yields pairs of an output's name and a record.

    ``outputs`` gives the columns of each output. The result has one row per
    record: ``output``, the columns ``keep`` of the row that caused it, and one
    struct per output, null but for the record's own. :func:`output` takes one out.
    """
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema)
    schema = T.StructType.fromDDL(", ".join(["output string", kept, *(f"`{o}` struct<{c}>" for o, c in outputs.items())]))
    names = {o: schema[o].dataType.names for o in outputs}
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            records = [{"output": o, **{k: row[k] for k in keep}, o: dict(zip(names[o], record, strict=True))}
                       for row in batch.to_pylist() for o, record in function(row)]
            yield pa.RecordBatch.from_pylist(records, schema=arrow)

    return df.mapInArrow(run, schema)


def output(sent: DataFrame, name: str, keep: list[str]) -> DataFrame:
    """The records of one output of :func:`process_to_outputs`, with its own columns."""
    return sent.where(F.col("output") == name).select(*keep, f"{name}.*")
