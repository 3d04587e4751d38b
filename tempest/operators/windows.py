"""Time, session and count windows per key.

Tumbling and sliding windows are plain grouped aggregations (partial
aggregation before the shuffle, so a busy key costs nothing extra). Session and
count windows need each key's rows in order; they use the chunked running
aggregates of :mod:`tempest.operators.keyed` and then group, so no key has to
fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.functions.time import window_start
from tempest.operators.keyed import CHUNK, chunk_width, fold_chunks, row_numbers, rows_per_chunk_for, with_chunk
from tempest.session import written_once

#: A block of slots is this many sliding windows long.
SPANS_PER_BLOCK = 100
#: Blocks are counted in this many groups, so that the counts stay few.
BLOCK_GROUPS = 200


def _min_last(temp: str, ts: str, order: str):
    return [F.min(temp).alias(temp), F.max_by(ts, order).alias(ts)]


def event_window_min(df: DataFrame, size_s: int = 15, key: str = "sensor_id",
                     ts: str = "ts", temp: str = "temp", order: str = "seq") -> DataFrame:
    """Per key and epoch-aligned event-time window: lowest temp and the ts of
    the last row to arrive. Every row counts, however late."""
    d = df.withColumn("window_start", window_start(F.col(ts), size_s))
    return (d.groupBy(key, "window_start").agg(*_min_last(temp, ts, order))
             .withColumn("window_end", F.col("window_start") + size_s)
             .select(key, "window_start", "window_end", temp, ts))


def _interval_us(text: str) -> int:
    n, unit = text.split()
    scale = {"second": 1_000_000, "seconds": 1_000_000, "minute": 60_000_000,
             "minutes": 60_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000}[unit]
    return int(float(n) * scale)


def _slots_are_full(rows: DataFrame, key: str, block: Column) -> bool:
    """Whether slots hold so many rows that reducing them is worth a shuffle of its own: over
    two on average, or more in one block of a key than a task should sort."""
    group = F.pmod(F.xxhash64(key, block), F.lit(BLOCK_GROUPS))
    counts = rows.groupBy(group).agg(F.count("_slot").alias("n"), F.approx_count_distinct(F.struct(key, "_slot")).alias("slots"))
    n, slots, most = counts.agg(F.sum("n"), F.sum("slots"), F.max("n")).first()
    return bool(n) and (n > 2 * slots or most > n / BLOCK_GROUPS + rows_per_chunk_for(rows))


def clock_window_min(df: DataFrame, size: str = "15 seconds", slide: str | None = None,
                     key: str = "sensor_id", clock: str = "arrived_at", ts: str = "ts",
                     temp: str = "temp", order: str = "seq") -> DataFrame:
    """Per key and tumbling (or sliding) window of a clock column, such as the
    processing time: lowest temp and the ts of the last arrival.

    When the size is a whole number of slides, rows are shuffled once, reduced per key
    and slide-sized slot, and each window is then made where the first of its slots that
    holds rows is, from that slot and the few after it. Where slots hold many rows, they
    are reduced before that shuffle.
    """
    if slide and _interval_us(size) % _interval_us(slide) == 0:
        size_us, slide_us = _interval_us(size), _interval_us(slide)
        span = size_us // slide_us
        rows = df.select(key, F.floor(F.unix_micros(F.col(clock)) / slide_us).alias("_slot"), temp, order, ts)
        # a busy key is cut into blocks of slots; the first slots of a block also end
        # windows that start in the block before it
        width = SPANS_PER_BLOCK * span
        block = F.floor(F.col("_slot") / width)
        if _slots_are_full(rows, key, block):
            rows = rows.groupBy(key, "_slot").agg(F.min(temp).alias(temp), F.max(order).alias(order), F.max_by(ts, order).alias(ts))
        slots = (rows.withColumn("_block", F.explode(F.sequence(F.floor((F.col("_slot") - (span - 1)) / width), block)))
                 .repartition(key, "_block").groupBy(key, "_block", "_slot")
                 .agg(F.min(temp).alias("_t"), F.max_by(F.struct(F.col(order).alias("_o"), F.col(ts).alias("_s")), order).alias("_last")))
        w = Window.partitionBy(key, "_block").orderBy("_slot")
        first = F.greatest(F.lag("_slot").over(w) + 1, F.col("_slot") - (span - 1), F.col("_block") * width)
        last = F.least(F.col("_slot"), F.col("_block") * width + width - 1)
        ahead = F.collect_list(F.struct("_slot", "_t", "_last")).over(w.rangeBetween(0, span - 1))
        found = (slots.select(key, first.alias("_first"), last.alias("_last"), ahead.alias("_ahead")).where("_first <= _last")
                      .select(key, "_ahead", F.explode(F.sequence("_first", "_last")).alias("_start"))
                      .withColumn("_in", F.filter("_ahead", lambda slot: slot["_slot"] < F.col("_start") + span)))
        return found.select(key, F.timestamp_micros(F.col("_start") * slide_us).alias("window_start"),
                            F.timestamp_micros(F.col("_start") * slide_us + size_us).alias("window_end"),
                            F.array_min("_in._t").alias(temp),
                            F.array_max("_in._last")["_s"].alias(ts))
    w = F.window(clock, size, slide) if slide else F.window(clock, size)
    return (df.groupBy(key, w.alias("w")).agg(*_min_last(temp, ts, order))
              .select(key, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), temp, ts))


def window_min_first_fields(df: DataFrame, size_s: int = 15, key: str = "sensor_id",
                            ts: str = "ts", temp: str = "temp", order: str = "seq") -> DataFrame:
    """Window minimum; other fields come from the window's first arrival."""
    d = df.withColumn("window_start", window_start(F.col(ts), size_s))
    return (d.groupBy(key, "window_start")
             .agg(F.min(temp).alias(temp), F.min(order).alias(f"first_{order}"),
                  F.min_by(ts, order).alias(ts)))


def window_min_record(df: DataFrame, size_s: int = 15, key: str = "sensor_id",
                      ts: str = "ts", temp: str = "temp", order: str = "seq") -> DataFrame:
    """The whole row holding the window minimum; the earliest wins a tie."""
    d = df.withColumn("window_start", window_start(F.col(ts), size_s))
    best = F.min(F.struct(F.col(temp).alias("t"), F.col(order).alias("o"), F.col(ts).alias("s")))
    return (d.groupBy(key, "window_start").agg(best.alias("_b"))
             .select(key, "window_start", F.col("_b.o").alias(order),
                     F.col("_b.s").alias(ts), F.col("_b.t").alias(temp)))


def session_window_min(df: DataFrame, gap_s: int = 15, key: str = "sensor_id",
                       ts: str = "ts", temp: str = "temp", order: str = "seq",
                       **kw) -> DataFrame:
    """Event-time sessions per key: neighbours (by ts) at most ``gap_s`` apart
    share a session. Bounds are [lowest ts, highest ts + gap).

    Sessions are first formed within chunks of a key. Only the first and last of a
    chunk can go on in another one; these few are put together afterwards.
    """
    d = df.select(key, ts, temp, order)
    split = chunk_width(d, ts, **kw)

    def joined(rows: DataFrame, by: list[str], low: str, high: str, *then: str) -> DataFrame:
        """Number runs of rows that begin at most ``gap_s`` after the end of the row before."""
        w = Window.partitionBy(*by).orderBy(low, *then)
        apart = F.coalesce(F.col(low) - F.lag(high).over(w) > gap_s, F.lit(True))
        return rows.withColumn("_apart", apart.cast("long")).withColumn(
            "_session", F.sum("_apart").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    found = (joined(with_chunk(d, ts, split), [key, CHUNK], ts, ts, order).groupBy(key, CHUNK, "_session")
             .agg(F.min(ts).alias("_low"), F.max(ts).alias("_high"), F.min(temp).alias("_temp"),
                  F.max(F.struct(order, ts)).alias("_newest"), F.count(F.lit(1)).alias("_rows")))
    if split:
        last = F.max("_session").over(Window.partitionBy(key, CHUNK))
        at_edge = (F.col("_session") == 1) | (F.col("_session") == F.col("_edge"))
        found = found.withColumn("_edge", last).withColumn(CHUNK, F.when(at_edge, -1).otherwise(F.col(CHUNK)))
        found = (joined(found.drop("_session"), [key, CHUNK], "_low", "_high").groupBy(key, CHUNK, "_session")
                 .agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"), F.min("_temp").alias("_temp"),
                      F.max("_newest").alias("_newest"), F.sum("_rows").alias("_rows")))
    return found.select(key, F.col("_low").alias("session_start"), (F.col("_high") + gap_s).alias("session_end"),
                        F.col("_temp").alias(temp), F.col(f"_newest.{ts}").alias(ts), F.col("_rows").alias("rows"))


def count_window_min(df: DataFrame, size: int = 3, key: str = "sensor_id",
                     order: str = "seq", ts: str = "ts", temp: str = "temp",
                     **kw) -> DataFrame:
    """One result per ``size`` consecutive rows of a key; an incomplete tail gives none."""
    n = row_numbers(df.select(key, order, ts, temp), [key], [order], "_n", **kw)
    return (n.withColumn("window_no", F.floor((F.col("_n") - 1) / size))
             .groupBy(key, "window_no")
             .agg(F.count(F.lit(1)).alias("_rows"), F.min(temp).alias(temp),
                  F.max_by(ts, "_n").alias(ts), F.max(order).alias(f"last_{order}"))
             .filter(F.col("_rows") == size).drop("_rows"))


def sliding_count_window_min(df: DataFrame, size: int = 10, slide: int = 3,
                             key: str = "sensor_id", order: str = "seq", ts: str = "ts",
                             temp: str = "temp", **kw) -> DataFrame:
    """At every ``slide``-th row of a key, the lowest temp among its last ``size`` rows.

    No row is copied: a window frame of ``size`` rows gives the minimum where all of
    them lie in one chunk, and the last ``size - 1`` temps before a chunk complete it
    for the chunk's first rows.
    """
    rows = df.select(key, order, ts, temp)
    split = chunk_width(rows, order, **kw)
    w = Window.partitionBy(key, CHUNK).orderBy(order)
    d = with_chunk(rows, order, split).withColumns({
        "n": F.row_number().over(w).cast("long"), "_least": F.min(temp).over(w.rowsBetween(1 - size, Window.currentRow))})
    if split and size > 1:
        # a chunk's last rows have fewer than size - 1 rows after them
        d = written_once(d.withColumn("_tail", F.lead(order, size - 1).over(w).isNull()), "window-minima")
        held = (d.where("_tail").groupBy(key, CHUNK)
                .agg(F.max("n").alias("_rows"), F.sort_array(F.collect_list(F.struct(order, temp)))[temp].alias("_temps")))
        kind = d.schema[temp].dataType.simpleString()
        begins = fold_chunks(held, key, ["_rows", "_temps"], f"struct<n:bigint,temps:array<{kind}>>", lambda before, chunk: F.struct(
            (F.coalesce(before["n"], F.lit(0)) + chunk["_rows"]).alias("n"),
            _last(F.concat(F.coalesce(before["temps"], F.array().cast(f"array<{kind}>")), chunk["_temps"]), size - 1).alias("temps")))
        missing = F.lit(size) - F.col("n")
        earlier = F.when(missing > 0, F.array_min(_last(F.col("_before.temps"), missing)))
        d = d.join(begins, [key, CHUNK]).withColumn("_least", F.least("_least", earlier)).withColumn(
            "n", F.col("n") + F.coalesce("_before.n", F.lit(0)))
    elif split:
        d = row_numbers(rows.withColumn("_least", F.col(temp)), [key], [order], "n", split=split)
    return d.where(F.col("n") % slide == 0).select(key, "n", order, ts, F.col("_least").alias(temp))


def _last(values: Column, n: int | Column) -> Column:
    """The last ``n`` entries of an array, or all if there are fewer."""
    n = F.least(F.lit(n) if isinstance(n, int) else n, F.size(values)).cast("int")
    return F.slice(values, F.size(values) - n + 1, n)
