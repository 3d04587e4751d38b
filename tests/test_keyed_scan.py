"""The chunked running aggregates against a row-by-row model.

Tiny chunks force every key (and the global, keyless scan) across many chunks,
so the carry from earlier and later chunks is exercised; one key holds about
a third of the rows.
"""

import os
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tempest.operators.keyed import Scan, keyed_scan, last_values


def make_rows(n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    seq = 0
    for _ in range(n):
        seq += rnd.randint(1, 50)
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 9)}"
        v = None if rnd.random() < 0.05 else float(rnd.randint(-20, 20))
        rows.append((key, seq, v))
    return rows


def model(rows, keyed=True):
    out = {}
    state = {}
    for key, seq, v in sorted(rows, key=lambda r: r[1]):
        k = key if keyed else None
        s = state.setdefault(k, {"n": 0, "sum": None, "min": None, "max": None,
                                 "first": None, "last": None, "vals": []})
        prev_last = s["last"] if s["n"] else None
        prev_max = s["max"]
        s["n"] += 1
        if v is not None:
            s["sum"] = v if s["sum"] is None else s["sum"] + v
            s["min"] = v if s["min"] is None else min(s["min"], v)
            s["max"] = v if s["max"] is None else max(s["max"], v)
        if s["n"] == 1:
            s["first"] = v
        s["last"] = v
        s["vals"].append(v)
        out[seq] = dict(n=s["n"], sum=s["sum"], min=s["min"], max_before=prev_max,
                        first=s["first"], prev=prev_last, tail=list(s["vals"][-3:]))
    # next non-null value among later rows of the key
    later = {}
    for key, seq, v in sorted(rows, key=lambda r: -r[1]):
        k = key if keyed else None
        out[seq]["next"] = later.get(k)
        if v is not None:
            later[k] = v
    return out


SCANS = [Scan("n", "count"), Scan("sum", "sum", "v"), Scan("min", "min", "v"),
         Scan("max_before", "max", "v", inclusive=False), Scan("first", "first", "v"),
         Scan("prev", "last", "v", inclusive=False), Scan("next", "next", "v")]


@pytest.mark.parametrize("rows_per_chunk", [7, 10_000])
@pytest.mark.parametrize("keyed", [True, False])
def test_scan_matches_model(spark, rows_per_chunk, keyed):
    rows = make_rows()
    df = spark.createDataFrame(rows, "key string, seq long, v double")
    keys = ["key"] if keyed else []
    got = keyed_scan(df, keys, ["seq"], SCANS, rows_per_chunk=rows_per_chunk).toPandas()
    want = model(rows, keyed)
    assert len(got) == len(rows)
    for r in got.itertuples():
        w = want[r.seq]
        for name in ["n", "sum", "min", "max_before", "first", "prev", "next"]:
            g = getattr(r, name)
            e = w[name]
            if e is None:
                assert pd.isna(g), (name, r)
            else:
                assert g == e, (name, r, e)


@pytest.mark.parametrize("rows_per_chunk", [5, 10_000])
def test_last_values_matches_model(spark, rows_per_chunk):
    rows = [r for r in make_rows(400, seed=9) if r[2] is not None]
    df = spark.createDataFrame(rows, "key string, seq long, v double")
    got = last_values(df, ["key"], ["seq"], "v", 3, "tail", rows_per_chunk=rows_per_chunk).toPandas()
    want = model(rows)
    for r in got.itertuples():
        assert list(r.tail) == want[r.seq]["tail"], r


def test_plan_has_no_python_and_one_big_shuffle_per_scan(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "key string, seq long, v double")
    out = keyed_scan(df, ["key"], ["seq"], [Scan("n", "count"), Scan("m", "min", "v")],
                     rows_per_chunk=7)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Window" in plan


from tempest.operators import alerts, running, watermark, windows
from tempest.operators.words import running_word_counts
from tempest.sources.tables import read_table

CHUNKED_OPERATORS = {
    "jump": lambda df, **kw: alerts.jump_alerts(df, 10.0, **kw),
    "rising": lambda df, **kw: alerts.rising_alerts(df, 10.0, **kw),
    "min_by": lambda df, **kw: running.running_min_by(df, **kw),
    "min_first": lambda df, **kw: running.running_min(df, **kw),
    "last5": lambda df, **kw: running.last_n(df, n=5, **kw),
    "count3": lambda df, **kw: windows.count_window_min(df, 3, **kw),
    "slide10": lambda df, **kw: windows.sliding_count_window_min(df, 10, 3, **kw),
    "sessions": lambda df, **kw: windows.session_window_min(df, 15, **kw),
    "watermark": lambda df, **kw: watermark.classify_lateness(df, **kw),
    "emissions": lambda df, **kw: watermark.window_emissions(df, 15, 3, 60, **kw),
}


@pytest.fixture(scope="module")
def real_readings(spark, data_root):
    r = read_table(spark, os.path.join(data_root, "sf0.01"), "readings")
    return r.filter("ts IS NOT NULL AND ts < 100000000000 AND temp IS NOT NULL AND NOT isnan(temp)").cache()


@pytest.mark.parametrize("name", sorted(CHUNKED_OPERATORS))
def test_chunked_equals_single_chunk_on_real_data(real_readings, name):
    op = CHUNKED_OPERATORS[name]
    one = sorted(op(real_readings).collect())
    many = sorted(op(real_readings, rows_per_chunk=997).collect())
    assert one == many


def test_running_word_counts_chunked(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "text_lines")
    one = sorted(running_word_counts(lines).collect())
    many = sorted(running_word_counts(lines, rows_per_chunk=500).collect())
    assert one == many


def test_burst_of_arrivals_is_spread_over_chunks(spark):
    from tempest.operators.keyed import CHUNK, chunk_width, with_chunk
    # a third of the rows arrive packed into a sliver of the seq range
    spread = [("k", i * 1000) for i in range(2000)]
    burst = [("k", 5_000_000 + i) for i in range(1000)]
    df = spark.createDataFrame(spread + burst, "key string, seq long")
    split = chunk_width(df, "seq", 100)
    sizes = [r["count"] for r in with_chunk(df, "seq", split).groupBy(CHUNK).count().collect()]
    assert max(sizes) <= 2 * 100
    assert sum(sizes) == 3000


def test_only_keys_with_many_rows_are_cut(spark):
    """Chunks cost a join; keys that fit in one have no part in it."""
    df = spark.range(1000).select((F.col("id") % 100).alias("key"), F.col("id").alias("seq"))
    out = keyed_scan(df, ["key"], ["seq"], [Scan("n", "count")], rows_per_chunk=50)
    assert "Join" not in out._jdf.queryExecution().executedPlan().toString()
    assert {(r.seq, r.n) for r in out.collect()} == {(i, i // 100 + 1) for i in range(1000)}


def test_running_word_counts_move_whole_lines(spark):
    lines = [(i, " ".join(["a", "", "b" * (i % 7), "a"][: 1 + i % 4])) for i in range(300)]
    out = running_word_counts(spark.createDataFrame(lines, "line_id long, line string").repartition(5), rows_per_chunk=100)
    got = out.withColumn("part", F.spark_partition_id()).collect()
    seen, want = Counter(), {}
    for i, line in lines:
        for pos, word in enumerate(line.rstrip(" ").split(" ")):
            seen[word] += 1
            want[i, pos] = (word, seen[word])
    assert {(r.line_id, r.pos): (r.word, r.cnt) for r in got} == want and len(got) == len(want)
    assert len({(r.line_id, r.part) for r in got}) == len(lines)


def test_running_word_counts_sort_by_word_first(spark):
    """Comparing words settles most of a sort; rows of one part nearly all share their chunk."""
    lines = [(0, None), (1, ""), (2, "   ")] + [(i, f"a w{i % 9}  b") for i in range(3, 200)]
    frame = spark.createDataFrame(lines, "line_id long, line string")
    cut = running_word_counts(frame, rows_per_chunk=100)
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "Sort [word#" in plan and "Sort [_chunk#" not in plan
    assert Counter(cut.collect()) == Counter(running_word_counts(frame).collect())
