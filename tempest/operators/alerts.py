"""Stateful alerts per sensor, computed over a whole table in arrival order.

Each alert is the closed form of a per-key state machine, written as running
aggregates (see :mod:`tempest.operators.keyed`), so a replay over a table
gives the same alerts a live stream raises row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.operators.keyed import CHUNK, Scan, chunk_width, fold_chunks, keyed_scan, with_chunk
from tempest.session import written_once


def jump_alerts(df: DataFrame, threshold: float = 10.0, key: str = "sensor_id",
                order: str = "seq", temp: str = "temp", initial: float | None = None,
                **kw) -> DataFrame:
    """Rows whose temp differs from the key's previous temp by more than ``threshold``.

    The state is the last temp per key, replaced by every row, alert or not.
    With ``initial=None`` a key's first row never alerts; otherwise it is
    compared with ``initial`` (an unset state read as that value).
    Adds ``prev_temp``.
    """
    out = keyed_scan(df, [key], [order], [Scan("prev_temp", "last", temp, inclusive=False)], **kw)
    if initial is not None:
        out = out.withColumn("prev_temp", F.coalesce(F.col("prev_temp"), F.lit(float(initial))))
    return out.filter(F.abs(F.col(temp) - F.col("prev_temp")) > threshold)


def rising_alerts(df: DataFrame, interval_s: float = 10.0, key: str = "sensor_id",
                  order: str = "seq", temp: str = "temp", clock: str = "arrived_at",
                  **kw) -> DataFrame:
    """Timer alerts: ``interval_s`` of clock time pass after a timer is set
    without a fall in temperature.

    Per key the state is the last temp and at most one timer:

    - a row with no timer held sets one due at its clock + interval, whatever its temp;
    - a row with a timer held and a temp below the previous row's clears it;
    - a timer fires unless a clearing row comes strictly before its due time,
      and pending timers fire at the end of input;
    - a fired timer stays held, so no new timer is set until a fall clears it.

    The clock must not decrease along ``order``.

    A run of consecutive falls starts with a timer held, and its falls alternately
    clear and set (the 1st, 3rd, 5th... clear). The row after a clearing row sets
    the next timer, so every clearing row ends exactly one. In a chunk of a large
    table only the falls that it begins with depend on earlier rows: on whether its
    first row clears. Both cases are scanned at once, and :func:`fold_chunks` tells
    which one holds and which timer was open.

    Returns ``set_<order>``, ``key`` and ``alert_time`` per fired timer.
    """
    rows = df.select(key, order, temp, clock)
    split = chunk_width(rows, order, kw.pop("rows_per_chunk", None))
    w = Window.partitionBy(key, CHUNK).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, fall = F.col("_n"), F.col("_fall")
    timer = F.struct(F.col(order).alias("row"), F.col(clock).alias("at"))
    d = with_chunk(rows, order, split).withColumns({
        "_n": F.row_number().over(w), "_end": F.lead(order).over(w).isNull(), "_first": F.first(timer).over(upto),
        "_first_temp": F.first(temp).over(upto), "_fall": F.coalesce(F.col(temp) < F.lag(temp).over(w), F.lit(False))})
    d = d.withColumn("_rise", F.max(F.when(~fall & (n > 1), n)).over(upto))

    def odd_fall(before: int) -> Column:
        """Clearing rows if the chunk's first falls follow row number ``before``."""
        return (fall | (n == before + 1) & F.lit(before == 0)) & (F.pmod(n - F.coalesce("_rise", F.lit(before)), F.lit(2)) == 1)

    # case 0: the chunk's first row clears a timer; case 1: it does not
    cases = (0, 1) if split else (1,)
    d = d.withColumns({f"_clears{c}": odd_fall(c) for c in cases})
    d = d.withColumns({f"_sets{c}": F.lag(f"_clears{c}").over(w) for c in cases})
    d = d.withColumns({f"_timer{c}": F.last(F.when(F.col(f"_sets{c}"), timer), ignorenulls=True).over(upto) for c in cases})
    ends = F.col("_end")
    for c in cases:
        ends = ends | F.col(f"_clears{c}")
    d = d.where(ends).select(key, CHUNK, temp, clock, "_end", "_first", "_first_temp", *[f"_{x}{c}" for c in cases for x in ("clears", "timer")])
    if split:
        d = written_once(d, "timer-ends")

        def clears_first(before: Column, first_temp: Column) -> Column:
            return F.coalesce(before["open"].isNotNull() & (first_temp < before["temp"]), F.lit(False))

        def after(before: Column, chunk: Column) -> Column:
            opened = F.coalesce(before["open"], chunk["_first"])
            left = [F.when(~chunk[f"_clears{c}"], F.coalesce(chunk[f"_timer{c}"], opened)) for c in cases]
            return F.struct(chunk[temp].alias("temp"), F.when(clears_first(before, chunk["_first_temp"]), left[0]).otherwise(left[1]).alias("open"))

        kinds = {f.name: f.dataType.simpleString() for f in d.schema}
        begins = fold_chunks(d.where("_end"), key, [temp, "_first", "_first_temp", "_clears0", "_timer0", "_clears1", "_timer1"],
                             f"struct<temp:{kinds[temp]},open:{kinds['_first']}>", after)
        case0 = clears_first(F.col("_before"), F.col("_first_temp"))
        d = d.join(begins, [key, CHUNK]).select(
            key, clock, (F.col("_end") & F.col("_last")).alias("_end"), F.coalesce("_before.open", "_first").alias("_first"),
            *[F.when(case0, F.col(f"_{x}0")).otherwise(F.col(f"_{x}1")).alias(f"_{x}1") for x in ("clears", "timer")])
    due = F.col("_timer.at") + F.make_dt_interval(secs=F.lit(float(interval_s)))
    return (d.where("_clears1 OR _end").withColumn("_timer", F.coalesce("_timer1", "_first")).withColumn("alert_time", due)
            .where(~F.col("_clears1") | (F.col(clock) >= F.col("alert_time")))
            .select(F.col("_timer.row").alias(f"set_{order}"), key, "alert_time"))


def event_time_timers(df: DataFrame, delay_s: int = 6, key: str = "sensor_id",
                      ts: str = "ts") -> DataFrame:
    """Distinct per-key event-time timers due ``delay_s`` after each row.

    Timers with the same key and due time are one timer; ``rows`` counts the
    rows that set it.
    """
    return (df.groupBy(key, (F.col(ts) + delay_s).alias("due_ts"))
              .agg(F.count(F.lit(1)).alias("rows")))
