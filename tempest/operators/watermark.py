"""A watermark shared by all keys, lateness classes and late-data handling.

The watermark in force before a row is the highest event time among all
earlier rows (in arrival order, over every key) minus a fixed delay, and is
null before the first row. It is a global running maximum, computed with the
chunked scan of :mod:`tempest.operators.keyed`, so no task sees the whole table.

For a row whose epoch-aligned window ends at ``end``:

====== ======================================== =============================
class  condition                                effect
====== ======================================== =============================
on_time watermark null or below ``end``         counted in the window's first result
update  ``end <= watermark < end + lateness``   merged; the window re-emits at once
late    ``watermark >= end + lateness``         not counted; sent to a late output
====== ======================================== =============================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.functions.time import utc_day, window_start
from tempest.operators.keyed import Scan, busy_keys, chunk_width, keyed_scan, rows_per_chunk_for
from tempest.session import written_once

ON_TIME, UPDATE, LATE = "on_time", "update", "late"


def shared_watermark(df: DataFrame, delay_s: int = 3, order: str = "seq", ts: str = "ts",
                     name: str = "watermark", **kw) -> DataFrame:
    """Add the watermark in force when each row arrived."""
    out = keyed_scan(df, [], [order], [Scan("_max_before", "max", ts, inclusive=False)], **kw)
    return out.withColumn(name, F.col("_max_before") - delay_s).drop("_max_before")


def classify_lateness(df: DataFrame, size_s: int = 15, delay_s: int = 3,
                      lateness_s: int = 60, order: str = "seq", ts: str = "ts",
                      **kw) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``watermark`` and ``class``."""
    d = shared_watermark(df, delay_s, order, ts, **kw)
    d = (d.withColumn("window_start", window_start(F.col(ts), size_s))
          .withColumn("window_end", F.col("window_start") + size_s))
    wm, end = F.col("watermark"), F.col("window_end")
    cls = (F.when(wm.isNull() | (wm < end), ON_TIME)
            .when(wm < end + lateness_s, UPDATE)
            .otherwise(LATE))
    return d.withColumn("class", cls)


def late_rows(classified: DataFrame) -> DataFrame:
    """Rows too late even with the allowed lateness, unaggregated."""
    return classified.filter(F.col("class") == LATE)


def lateness_report(classified: DataFrame) -> DataFrame:
    """Per UTC day of window start: on-time, updating and late row counts."""
    return (classified.groupBy(utc_day(F.col("window_start")).alias("day"))
            .agg(F.count(F.when(F.col("class") == ON_TIME, 1)).alias("on_time"),
                 F.count(F.when(F.col("class") == UPDATE, 1)).alias("updated"),
                 F.count(F.when(F.col("class") == LATE, 1)).alias("late")))


def first_arrivals(valid: DataFrame, size_s: int, delay_s: int, order: str = "seq", ts: str = "ts") -> DataFrame:
    """Per window, its rows that raise the watermark to the same window end, as one row
    with the first ``order`` among them. That makes at most two rows per window."""
    slot = F.floor((F.col(ts) - delay_s) / size_s)
    return (valid.groupBy((window_start(F.col(ts), size_s) + size_s).alias("window_end"), slot.alias("_slot"))
            .agg(F.max(ts).alias(ts), F.min(order).alias(order), F.max(order).alias("_last"), F.count(order).alias("_rows")))


def plan_splits(valid: DataFrame, arrivals: DataFrame, size_s: int, key: str = "sensor_id", order: str = "seq",
                ts: str = "ts", rows_per_chunk: int | None = None) -> dict:
    """Chunk splits for every scan of the lateness jobs, from their :func:`first_arrivals`.

    ``order`` splits the arrival-order scans. ``slots`` splits the scan over
    window-sized slots of event time, whose count is bounded by the event-time
    span rather than the row count. ``crowded`` tells whether a window holds more rows
    than a chunk may over all keys, and ``busy`` is the condition for the keys that do
    so alone, or None.
    """
    rows_per_chunk = rows_per_chunk_for(valid, rows_per_chunk)
    s = arrivals.agg(F.sum("_rows").alias("n"), F.min(order).alias("first"), F.max("_last").alias("last"),
                     F.min(ts).alias("tlo"), F.max(ts).alias("thi")).first()
    n = s["n"] or 0
    out = {"order": chunk_width(valid, order, rows_per_chunk, bounds=(n, s["first"], s["last"])), "slots": None, "crowded": False, "busy": None}
    if n:
        slots = (int(s["thi"]) - int(s["tlo"])) // size_s + 2
        if 2 * slots > rows_per_chunk:
            chunks = -(-2 * slots // rows_per_chunk)
            lo = -(int(s["thi"]) // size_s + 1)
            out["slots"] = (lo, max(1, -(-slots // chunks)))
    if n > rows_per_chunk:
        counts = arrivals.groupBy("window_end").agg(F.sum("_rows").alias("_rows"))
        crowded = [r["window_end"] for r in counts.where(F.col("_rows") > rows_per_chunk).collect()]
        if crowded:
            out["crowded"] = True
            rows = valid.select(key, (window_start(F.col(ts), size_s) + size_s).alias("window_end"))
            out["busy"] = busy_keys(rows.where(F.col("window_end").isin(crowded)), ["window_end", key], rows_per_chunk)
    return out


def first_reaching(valid: DataFrame, ends: DataFrame, delay_s: int, size_s: int,
                   order: str = "seq", ts: str = "ts", split="auto", **kw) -> DataFrame:
    """For each window end E in ``ends`` (column ``window_end``), the first row
    (lowest ``order``) after which the watermark is at least E, or null.

    The watermark after a row reaches E exactly when some row so far has
    ts >= E + delay, so the answer is the lowest ``order`` among rows with
    ts >= E + delay. Rows are reduced to one entry per window-sized slot of
    ts - delay, ends are put in the same slot space, and a descending running
    minimum over the union answers every end at once: an as-of lookup with no
    range join and no broadcast.
    """
    slot = F.floor((F.col(ts) - delay_s) / size_s)
    slots = (valid.groupBy(slot.alias("_slot")).agg(F.min(order).alias("_first"))
             .withColumn("_is_end", F.lit(0)))
    wanted = (ends.select((F.col("window_end") / size_s).cast("long").alias("_slot")).distinct()
              .withColumn("_first", F.lit(None).cast("long")).withColumn("_is_end", F.lit(1)))
    u = slots.unionByName(wanted).withColumn("_neg", -F.col("_slot"))
    s = keyed_scan(u, [], ["_neg", "_is_end"], [Scan("_reach", "min", "_first")], split=split, **kw)
    return (s.filter(F.col("_is_end") == 1)
             .select((F.col("_slot") * size_s).alias("window_end"),
                     F.col("_reach").alias(f"trigger_{order}")))


def window_emissions(valid: DataFrame, size_s: int = 15, delay_s: int = 3,
                     lateness_s: int = 60, key: str = "sensor_id", order: str = "seq",
                     ts: str = "ts", temp: str = "temp", **kw) -> DataFrame:
    """Every result an event-time window with allowed lateness emits.

    - A window with on-time rows fires once, when the watermark first reaches
      its end, with the minimum over its on-time rows; ``trigger_<order>`` is
      the row that moved the watermark. Windows the watermark never reaches
      are flushed at the end of input with a null trigger.
    - Every update row re-emits its window at once with the minimum over the
      window's counted rows so far.

    ``ts`` of an emission is the ts of the latest-arrived counted row so far.

    The watermark only rises, so within a window every on-time row arrives
    before every update row. One running minimum per window in arrival order
    therefore gives both kinds of result: the first result is the running
    minimum at the window's last on-time row, an update the running minimum at
    the update row.
    """
    arrivals = written_once(first_arrivals(valid, size_s, delay_s, order, ts), "first-arrivals")
    splits = plan_splits(valid, arrivals, size_s, key, order, ts, **kw)
    c = classify_lateness(valid, size_s, delay_s, lateness_s, order, ts, split=splits["order"])
    counted = c.filter(F.col("class") != LATE).select(key, "window_start", "window_end",
                                                      order, ts, temp, "class")
    busy = splits["busy"]
    if busy is not None:  # the next scan reads its rows twice
        counted = written_once(counted, "counted-readings")
    if not splits["crowded"]:  # then a task can take whole windows, and look up their triggers too
        counted = counted.repartition("window_end")
    s = keyed_scan(counted, ["window_end", key], [order],
                   [Scan("_min", "min", temp), Scan("_next_class", "next", "class")],
                   split=None if busy is None else splits["order"], busy=busy)
    is_update = F.col("class") == UPDATE
    last_on_time = (F.col("class") == ON_TIME) & (
        F.col("_next_class").isNull() | (F.col("_next_class") != ON_TIME))
    trig = first_reaching(arrivals, arrivals, delay_s, size_s, order, ts, split=splits["slots"])
    e = s.filter(is_update | last_on_time).join(trig, "window_end", "left")
    trigger = F.when(is_update, F.col(order)).otherwise(F.col(f"trigger_{order}"))
    return e.select(key, "window_start", "window_end", trigger.alias(f"trigger_{order}"),
                    F.col("_min").alias(temp), ts)


def window_final(classified: DataFrame, key: str = "sensor_id", order: str = "seq",
                 ts: str = "ts", temp: str = "temp") -> DataFrame:
    """The table an upsert sink holds after all results: one row per key and
    window with the minimum and last ts of its counted rows, and how many of
    them were late updates."""
    counted = classified.filter(F.col("class") != LATE)
    return (counted.groupBy(key, "window_start")
            .agg(F.min(temp).alias(temp), F.max_by(ts, order).alias(ts),
                 F.count(F.when(F.col("class") == UPDATE, 1)).alias("updates")))
