"""A caller's sequential logic over each key's rows, however many a key has.

The caller's function sees the rows of a key in order, in pieces of bounded size,
and hands its state from piece to piece. A worker never holds a whole key.

A key with more rows than a chunk may hold is also cut into chunks, so that it does not
keep one task busy. All chunks are run at once, each as if the key began with it. Then
every chunk is run again from the state in which the chunk before it ended, until no
state changes. Most logic forgets its start within a chunk, so this ends after a second
run; logic that never forgets takes one run for each chunk of the busiest key. All other
keys take a single run, however many there are.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.operators.keyed import CHUNK, busy_keys, chunk_width, with_chunk
from tempest.session import written_once

#: Results of the caller's function that are sent on together.
GIVEN_AT_ONCE = 200
#: Rows to return: a frame, or a list of tuples, which costs less where keys give few rows.
Given = pd.DataFrame | list[tuple]
#: Takes the state before a piece of rows (None at a key's start) and the piece; gives
#: the state after it and the rows to return. States are JSON values.
Step = Callable[[object, pd.DataFrame], tuple[object, Given]]


def fold_rows(df: DataFrame, key: str, order: str, step: Step, schema: str,
              finish: Callable[[object], Given] | None = None, rows_per_chunk: int | None = None) -> DataFrame:
    """What ``step`` returns for the rows of each key in ``order``, with columns ``schema``.

    ``finish`` gets a key's last state and may return further rows. ``order`` must be
    integral and unique within a key; rows with a null key are left out.
    """
    columns = T.StructType.fromDDL(schema)
    names = columns.names
    kind = df.schema[key].dataType.simpleString()
    df = df.where(F.col(key).isNotNull())
    busy = busy_keys(df, [key], rows_per_chunk)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[Given | tuple]:
        """Takes rows sorted by key, chunk and order, with ``_before`` and ``_last`` of
        their chunk. Gives the rows to return and, after each chunk, its key, number and state."""
        now, state, last = None, None, False

        def end() -> Iterator[Given | tuple]:
            if now is not None:
                if last and finish:
                    yield finish(state)
                yield *now, json.dumps(state)

        for batch in batches:
            keys, chunks = batch[key], batch[CHUNK]
            starts = np.flatnonzero((keys != keys.shift()) | (chunks != chunks.shift())).tolist()
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                piece = batch.iloc[start:stop]
                here = keys.iat[start], int(chunks.iat[start])
                if here != now:
                    yield from end()
                    now, last, before = here, bool(batch["_last"].iat[start]), batch["_before"].iat[start]
                    state = json.loads(before) if isinstance(before, str) else None
                state, out = step(state, piece)
                yield out
        yield from end()

    def result(rows: DataFrame) -> DataFrame:
        full = f"_of {kind}, _in long, _state string"
        given = T.StructType([*columns.fields, *T.StructType.fromDDL(full).fields])
        spread = rows.repartition(key, CHUNK).sortWithinPartitions(key, CHUNK, order)

        def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = run(batches)
            while held := list(islice(found, GIVEN_AT_ONCE)):  # most keys give a few rows, which go on together
                rows = [x for x in held if isinstance(x, pd.DataFrame) and len(x)]
                if listed := [row for x in held if isinstance(x, list) for row in x]:
                    rows.append(pd.DataFrame(listed, columns=names, dtype=object))  # whole numbers beside nulls stay whole
                ends = pd.DataFrame([x for x in held if isinstance(x, tuple)], columns=["_of", "_in", "_state"])
                for out in ([pd.concat(rows)] if rows else []) + [ends]:
                    yield out.assign(**{c: None for c in given.names if c not in out})[given.names]

        return spread.mapInPandas(complete, given)

    def states(rows: DataFrame) -> DataFrame:
        return result(rows).where("_state IS NOT NULL").select(F.col("_of").alias(key), F.col("_in").alias(CHUNK), "_state")

    single = with_chunk(df if busy is None else df.where(~busy), order, None)
    whole = result(single.withColumns({"_before": F.lit(None).cast("string"), "_last": F.lit(True)})).where("_state IS NULL").select(names)
    if busy is None:
        return whole
    rows = df.where(busy)
    rows = with_chunk(rows, order, chunk_width(rows, order, rows_per_chunk))
    rows = written_once(rows, "chunked-rows")
    ends = states(rows.withColumns({"_before": F.lit(None).cast("string"), "_last": F.lit(False)})).withColumn("_from", F.lit(None).cast("string"))
    w = Window.partitionBy(key).orderBy(CHUNK)
    while True:
        ends = written_once(ends, "chunk-states")
        begins = ends.withColumns({"_before": F.lag("_state").over(w), "_last": F.lead(CHUNK).over(w).isNull()})
        changed = begins.where(~F.col("_before").eqNullSafe(F.col("_from")))
        if changed.isEmpty():
            break
        again = states(rows.join(changed.select(key, CHUNK, "_before", F.lit(False).alias("_last")), [key, CHUNK]))
        ends = (begins.join(again.withColumnRenamed("_state", "_new"), [key, CHUNK], "left")
                .select(key, CHUNK, F.coalesce("_new", "_state").alias("_state"), F.col("_before").alias("_from")))
    cut = result(rows.join(begins.select(key, CHUNK, "_before", "_last"), [key, CHUNK])).where("_state IS NULL").select(names)
    return whole.union(cut)


STEP_SCHEMA = "sensor_id string, seq long, temp double, valid_from long, valid_to long, rows long"


def temp_steps(readings: DataFrame, threshold: float = 10.0, rows_per_chunk: int | None = None) -> DataFrame:
    """Of each sensor's readings, the first and each that lies more than ``threshold``
    from the last one kept, so slow drift adds up until it counts.

    ``valid_from`` and ``valid_to`` are the arrival times of a kept reading and of the
    next one (null for the last). ``rows`` counts the readings from it up to the next.
    """
    def step(state: list | None, rows: pd.DataFrame) -> tuple[list, list[tuple]]:
        out = []
        for sensor, seq, temp, at in zip(*(rows[c].tolist() for c in ("sensor_id", "seq", "temp", "_at"))):
            if state is None:
                state = [sensor, seq, temp, at, 1]
            elif abs(temp - state[2]) > threshold:
                out.append((*state[:4], at, state[4]))
                state = [sensor, seq, temp, at, 1]
            else:
                state[4] += 1
        return state, out

    def finish(state: list) -> list[tuple]:
        return [(*state[:4], None, state[4])]

    rows = readings.select("sensor_id", "seq", "temp", F.unix_micros("arrived_at").alias("_at"))
    found = fold_rows(rows, "sensor_id", "seq", step, STEP_SCHEMA, finish, rows_per_chunk)
    return found.select("seq", "sensor_id", "temp", F.timestamp_micros("valid_from").alias("valid_from"),
                        F.timestamp_micros("valid_to").alias("valid_to"), "rows")
