"""Running aggregates per key in arrival order, safe for hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, and a global order (no key) sends the whole table to one task. One
busy sensor or a common word can hold a large share of all rows, so this module
splits each key into chunks of consecutive order values:

1. Chunks are cut by counting rows per range of the order column, so a chunk
   holds at most about ``rows_per_chunk`` rows even if one key held every row, and
   however bursty the arrivals are.
2. Each ``(key, chunk)`` is scanned with an ordinary window, in parallel.
3. A small table with one row per ``(key, chunk)`` summarises each chunk. A
   window over that table gives what all earlier (or later) chunks of the key
   contribute, and a join on ``(key, chunk)`` carries it into step 2's rows.
   The small table is sent to every task, so the big side is shuffled once.

Only keys with more than ``rows_per_chunk`` rows are cut; if there is none, there is
no join. The others would gain nothing, and many keys in many chunks would make the
small table a large one.

Where each row's state follows from the one before, such as a timer that is held
or cleared, :func:`fold_chunks` composes whole chunks instead: a chunk is scanned
for every state that it may begin with, and a fold over the short list of a key's
chunks tells which one it was. That takes one scan however the states are chained.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows per chunk. A chunk is sorted by one task, so this bounds the work and
#: memory of a task however skewed the keys are. The session setting
#: ``spark.tempest.rowsPerChunk`` overrides it.
DEFAULT_ROWS_PER_CHUNK = 2_000_000
ROWS_PER_CHUNK_CONF = "spark.tempest.rowsPerChunk"


def rows_per_chunk_for(df: DataFrame, rows_per_chunk: int | None = None) -> int:
    """The explicit value, else the session setting, else the default."""
    if rows_per_chunk:
        return int(rows_per_chunk)
    conf = df.sparkSession.conf.get(ROWS_PER_CHUNK_CONF, None)
    return int(conf) if conf else DEFAULT_ROWS_PER_CHUNK

CHUNK = "_chunk"

_FNS = ("count", "sum", "min", "max", "first", "last", "next")


@dataclass(frozen=True)
class Scan:
    """One running aggregate.

    ``fn`` is one of:

    - ``count``, ``sum``, ``min``, ``max``: over the key's rows so far;
      ``inclusive=False`` leaves the current row out.
    - ``first``: the value of the key's first row.
    - ``last``: with ``inclusive=False``, the previous row's value (a lag);
      null on the key's first row.
    - ``next``: the first non-null value among the key's later rows.
    """

    name: str
    fn: str
    col: str | Column | None = None
    inclusive: bool = True

    def __post_init__(self):
        if self.fn not in _FNS:
            raise ValueError(f"unknown running aggregate {self.fn!r}")
        if self.fn == "first" and not self.inclusive:
            raise ValueError("first is always inclusive")

    def column(self) -> Column:
        if self.col is None:
            return F.lit(1)
        return F.col(self.col) if isinstance(self.col, str) else self.col


@dataclass(frozen=True)
class Chunking:
    """Chunk boundaries along the order column: chunk ``i`` holds the rows
    with ``splits[i] <= order < splits[i + 1]`` (compared as doubles, which
    keeps chunks in order)."""

    splits: tuple[float, ...]


def chunk_width(df: DataFrame, order_col: str, rows_per_chunk: int | None = None,
                bounds: tuple[int, int | None, int | None] | None = None) -> Chunking | None:
    """Chunks of about ``rows_per_chunk`` rows along integral ``order_col``,
    or None when one chunk holds everything.

    Rows are counted per range of equal width, which sums in every task before
    the shuffle. Ranges that hold too many rows, as in a burst, are counted again
    in narrower ones. Only these counts, a few per chunk, reach the driver.
    ``bounds``, the row count with the lowest and highest order value, spares the first pass.
    """
    rows_per_chunk = rows_per_chunk_for(df, rows_per_chunk)
    at = F.col(order_col)
    n, low, high = bounds or df.agg(F.count(at), F.min(at), F.max(at)).first()
    if n <= rows_per_chunk:
        return None
    pieces = 4 * math.ceil(n / rows_per_chunk)
    width = 1 << ((high - low) // pieces).bit_length()  # powers of two, so that ranges nest
    counts, values = {}, df.select(at.cast("long").alias("at"))
    while True:
        found = values.groupBy((F.col("at") - F.expr(f"pmod(at, {width}L)")).alias("start")).count().collect()
        crowded = [start for start, rows in found if width > 1 and rows > rows_per_chunk // 2]
        counts.update((start, rows) for start, rows in found if width == 1 or rows <= rows_per_chunk // 2)
        if not crowded:
            break
        ranges = df.sparkSession.createDataFrame([(start,) for start in crowded], "start long")
        values = values.join(ranges, F.col("at") - F.expr(f"pmod(at, {width}L)") == F.col("start"), "left_semi")
        width = max(1, width >> 4)
    splits, held = [float("-inf")], 0
    for start in sorted(counts):
        if held and held + counts[start] > rows_per_chunk:
            splits.append(float(start))
            held = 0
        held += counts[start]
    return Chunking((*splits, float("inf"))) if len(splits) > 1 else None


def with_chunk(df: DataFrame, order_col: str, split) -> DataFrame:
    """Add the chunk column: one chunk (None), a linear split ``(lo, width)``,
    or quantile boundaries (:class:`Chunking`, a JVM-side binary search)."""
    if split is None:
        return df.withColumn(CHUNK, F.lit(0).cast("long"))
    if isinstance(split, Chunking):
        b = Bucketizer(splits=list(split.splits), inputCol="_order_d", outputCol="_bucket")
        out = b.transform(df.withColumn("_order_d", F.col(order_col).cast("double")))
        return out.withColumn(CHUNK, F.col("_bucket").cast("long")).drop("_order_d", "_bucket")
    lo, width = split
    return df.withColumn(CHUNK, F.expr(f"(`{order_col}` - {lo}L) div {width}L"))


def busy_keys(df: DataFrame, keys: list[str], rows_per_chunk: int | None = None) -> Column | None:
    """The condition that a row's key has more than ``rows_per_chunk`` rows, or None when
    no key has. There is at most one such key for each chunk's worth of rows."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_key_rows"))
    found = counts.where(F.col("_key_rows") > rows_per_chunk_for(df, rows_per_chunk)).dropna(subset=keys).select(*keys).collect()
    if not found:
        return None
    if len(keys) == 1:
        return F.coalesce(F.col(keys[0]).isin([row[0] for row in found]), F.lit(False))
    return F.coalesce(F.struct(*keys).isin([F.struct(*[F.lit(v).alias(k) for k, v in zip(keys, row)]) for row in found]), F.lit(False))


def keyed_scan(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan],
               rows_per_chunk: int | None = None,
               split: tuple[int, int] | None | str = "auto", busy: Column | None = None) -> DataFrame:
    """Add one column per :class:`Scan`, computed per key in ``order``.

    ``order`` must be unique within a key and its first column integral.
    Key columns must not be null. ``split`` may be given to skip the summary
    pass; by default it is computed from the data, and only keys with more rows than
    a chunk may hold are cut. With a given ``split``, ``busy`` tells which keys to cut.
    """
    keys, order = list(keys), list(order)
    out_order = list(df.columns) + [s.name for s in scans if s.name not in df.columns]
    if split == "auto":
        busy = busy_keys(df, keys, rows_per_chunk) if keys else None
        split = None if keys and busy is None else chunk_width(df if busy is None else df.where(busy), order[0], rows_per_chunk)
    d = with_chunk(df, order[0], split)
    if split is not None and busy is not None:
        d = d.withColumn(CHUNK, F.when(busy, F.col(CHUNK)).otherwise(0))
    cut = d if busy is None else d.where(busy)
    wl = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    upto = wl.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = wl.rowsBetween(Window.unboundedPreceding, -1)
    # "next" looks at later rows. A frame ending at unbounded following is
    # re-aggregated for every row (quadratic), so scan in descending order
    # instead, where the nearest later row is the last of the earlier ones.
    wl_desc = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(o).desc() for o in order])
    after = wl_desc.rowsBetween(Window.unboundedPreceding, -1)

    local = {}
    for s in scans:
        c = s.column()
        frame = upto if s.inclusive else before
        if s.fn == "count":
            local[s.name] = F.count(F.lit(1)).over(frame)
        elif s.fn == "sum":
            local[s.name] = F.sum(c).over(frame)
        elif s.fn == "min":
            local[s.name] = F.min(c).over(frame)
        elif s.fn == "max":
            local[s.name] = F.max(c).over(frame)
        elif s.fn == "first":
            local[s.name] = F.first(c).over(upto)
        elif s.fn == "last":
            local[s.name] = c if s.inclusive else F.lag(c).over(wl)
        elif s.fn == "next":
            local[s.name] = F.last(c, ignorenulls=True).over(after)

    if split is None:
        out = d.withColumns(local)
        for s in scans:
            if s.fn == "count" or (s.fn == "sum" and not s.inclusive):
                out = out.withColumn(s.name, F.coalesce(F.col(s.name), F.lit(0)))
        return out.drop(CHUNK).select(*out_order)

    need_rn = any(s.fn == "last" and not s.inclusive for s in scans)
    cols = {f"_l_{s.name}": e for s, e in zip(scans, local.values())}
    if need_rn:
        cols["_rn"] = F.row_number().over(wl)
    d = d.withColumns(cols)

    ordkey = F.struct(*order) if len(order) > 1 else F.col(order[0])
    aggs = [F.count(F.lit(1)).alias("_c_rows")]
    for s in scans:
        c = s.column()
        n = f"_c_{s.name}"
        if s.fn == "count":
            continue
        if s.fn == "sum":
            aggs.append(F.sum(c).alias(n))
        elif s.fn == "min":
            aggs.append(F.min(c).alias(n))
        elif s.fn == "max":
            aggs.append(F.max(c).alias(n))
        elif s.fn == "first":
            aggs.append(F.min_by(c, ordkey).alias(n))
        elif s.fn == "last":
            aggs.append(F.max_by(c, ordkey).alias(n))
        elif s.fn == "next":
            aggs.append(F.min_by(c, F.when(c.isNotNull(), ordkey)).alias(n))
    chunks = cut.groupBy(*keys, CHUNK).agg(*aggs)

    wk = Window.partitionBy(*keys).orderBy(CHUNK)
    kb = wk.rowsBetween(Window.unboundedPreceding, -1)
    ka = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = {"_k_rows": F.sum("_c_rows").over(kb)}
    for s in scans:
        n = f"_c_{s.name}"
        if s.fn == "count":
            continue
        if s.fn == "sum":
            carry[f"_k_{s.name}"] = F.sum(n).over(kb)
        elif s.fn == "min":
            carry[f"_k_{s.name}"] = F.min(n).over(kb)
        elif s.fn == "max":
            carry[f"_k_{s.name}"] = F.max(n).over(kb)
        elif s.fn == "first":
            carry[f"_k_{s.name}"] = F.first(n).over(kb)
        elif s.fn == "last":
            carry[f"_k_{s.name}"] = F.lag(n).over(wk)
        elif s.fn == "next":
            carry[f"_k_{s.name}"] = F.last(n, ignorenulls=True).over(ka)
    carry_df = chunks.select(*keys, CHUNK, *[e.alias(k) for k, e in carry.items()])

    # busy keys have few chunks, so that the rows need not be shuffled and sorted again
    j = d.join(carry_df if busy is None else F.broadcast(carry_df), on=keys + [CHUNK], how="left")
    has_before = F.col("_k_rows").isNotNull()
    out_cols = {}
    for s in scans:
        l, k = F.col(f"_l_{s.name}"), F.col(f"_k_{s.name}")
        if s.fn == "count":
            out_cols[s.name] = F.coalesce(F.col("_k_rows"), F.lit(0)) + l
        elif s.fn == "sum":
            e = F.coalesce(l + k, k, l)
            out_cols[s.name] = e if s.inclusive else F.coalesce(e, F.lit(0))
        elif s.fn == "min":
            out_cols[s.name] = F.least(k, l)
        elif s.fn == "max":
            out_cols[s.name] = F.greatest(k, l)
        elif s.fn == "first":
            out_cols[s.name] = F.when(has_before, k).otherwise(l)
        elif s.fn == "last":
            out_cols[s.name] = (l if s.inclusive
                                else F.when(F.col("_rn") == 1, k).otherwise(l))
        elif s.fn == "next":
            out_cols[s.name] = F.coalesce(l, k)
    drop = [c for c in j.columns if c.startswith(("_l_", "_k_"))] + [CHUNK]
    if need_rn:
        drop.append("_rn")
    return j.withColumns(out_cols).drop(*drop).select(*out_order)


def fold_chunks(ends: DataFrame, key: str, values: list[str], state: str,
                step: Callable[[Column, Column], Column]) -> DataFrame:
    """The state in which each chunk of a key begins.

    ``ends`` has one row per key and chunk with ``values`` that sum the chunk up.
    ``step(before, chunk)`` gives the state after a chunk, of the SQL type
    ``state``; before a key's first chunk it is null. Returns the key, the chunk,
    ``_before`` and ``_last``, whether the chunk is the key's last.
    """
    lists = ends.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(CHUNK, *values))).alias("_chunks"))
    states = F.aggregate("_chunks", F.array(F.lit(None).cast(state)),
                         lambda held, chunk: F.concat(held, F.array(step(F.element_at(held, -1), chunk).cast(state))))
    return (lists.withColumn("_states", states).select(key, "_states", F.posexplode("_chunks").alias("_at", "_chunk_end"))
            .select(key, F.col(f"_chunk_end.{CHUNK}").alias(CHUNK), F.get("_states", F.col("_at")).alias("_before"),
                    (F.col("_at") == F.size("_states") - 2).alias("_last")))


def row_numbers(df: DataFrame, keys: list[str], order: list[str], name: str = "n",
                **kw) -> DataFrame:
    """1-based position of each row within its key, in ``order``."""
    return keyed_scan(df, keys, order, [Scan(name, "count")], **kw)


def last_values(df: DataFrame, keys: list[str], order: list[str], value: str,
                n: int, name: str, rows_per_chunk: int | None = None,
                split: tuple[int, int] | None | str = "auto") -> DataFrame:
    """The key's last ``n`` values up to and including each row, oldest first.

    Within a chunk this is a bounded window frame. A chunk's first ``n - 1``
    rows also need the tail of earlier chunks: each chunk publishes its last
    ``n - 1`` values, and the ``n - 1`` preceding chunks' tails (each chunk
    has at least one row) are enough to fill any gap.
    """
    keys, order = list(keys), list(order)
    if split == "auto":
        split = chunk_width(df, order[0], rows_per_chunk)
    d = with_chunk(df, order[0], split)
    wl = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    frame = wl.rowsBetween(-(n - 1), Window.currentRow)
    d = d.withColumn("_local", F.collect_list(F.col(value)).over(frame))
    if split is None or n == 1:
        return d.withColumnRenamed("_local", name).drop(CHUNK).select(*df.columns, name)
    ordkey = F.struct(*order)
    wdesc = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(o).desc() for o in order])
    tails = (d.withColumn("_back", F.row_number().over(wdesc))
             .filter(F.col("_back") < n)
             .groupBy(*keys, CHUNK)
             .agg(F.sort_array(F.collect_list(F.struct(ordkey.alias("o"), F.col(value).alias("v"))))
                  .alias("_tail")))
    tails = tails.withColumn("_tail", F.transform("_tail", lambda x: x["v"]))
    wk = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(-(n - 1), -1)
    carry = tails.select(*keys, CHUNK,
                         F.flatten(F.collect_list("_tail").over(wk)).alias("_carry"))
    j = d.join(carry, on=keys + [CHUNK], how="left")
    need = F.lit(n) - F.size("_local")
    merged = F.when((need > 0) & F.col("_carry").isNotNull() & (F.size("_carry") > 0),
                    F.concat(F.slice("_carry", F.greatest(F.size("_carry") - need + 1, F.lit(1)),
                                     n), F.col("_local"))).otherwise(F.col("_local"))
    return j.withColumn(name, merged).drop("_local", "_carry", CHUNK).select(*df.columns, name)
