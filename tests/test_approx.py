"""Sketch-based jobs stay within their stated error of the exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tempest.operators.words import tokens, word_counts
from tempest.plans import analytics, words
from tempest.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def test_top_words(spark, folder):
    lines = read_table(spark, folder, "text_lines")
    exact = {r.word: r.cnt for r in word_counts(lines).collect()}
    n = sum(exact.values())
    got = {r.word: r.est_cnt for r in words.approx_top_words(spark, folder).collect()}
    assert len(got) == min(100, len(exact))
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.001 * n
    hundredth = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    for w, c in exact.items():
        if c > hundredth + 0.002 * n:
            assert w in got


def test_distinct_words_per_file(spark, folder):
    lines = read_table(spark, folder, "text_lines")
    exact = {r.file_name: r.n for r in lines.select("file_name", F.explode(tokens(F.col("line"))).alias("t"))
             .groupBy("file_name").agg(F.countDistinct("t").alias("n")).collect()}
    got = {r.file_name: r.est_distinct for r in words.approx_distinct_words(spark, folder).collect()}
    assert set(got) == set(r.file_name for r in lines.select("file_name").distinct().collect())
    for f, e in got.items():
        x = exact.get(f, 0)
        assert (e == x) if x <= 100 else abs(e - x) <= 0.05 * x


def test_distinct_sensors_hourly(spark, folder):
    r = read_table(spark, folder, "readings")
    exact = {x.hour: (x.n, x.rows) for x in r.groupBy(F.date_trunc("hour", "arrived_at").alias("hour"))
             .agg(F.countDistinct("sensor_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    for x in analytics.approx_distinct_sensors_hourly(spark, folder).collect():
        n, rows = exact[x.hour]
        assert x.rows == rows
        assert abs(x.est_sensors - n) <= max(0.05 * n, 0 if n <= 100 else 1)


def test_temp_quantiles(spark, folder):
    got = analytics.approx_temp_quantiles_daily(spark, folder).collect()
    groups = {}
    ev = read_table(spark, folder, "readings").filter(
        "ts IS NOT NULL AND ts < 100000000000 AND temp IS NOT NULL AND NOT isnan(temp)")
    for r in ev.select("sensor_id", F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")).alias("day"),
                       "temp").collect():
        groups.setdefault((r.sensor_id, r.day), []).append(r.temp)
    assert len(got) == len(groups)
    for x in got:
        vals = sorted(groups[(x.sensor_id, x.day)])
        n = len(vals)
        assert x.rows == n
        for q, v in ((0.5, x.p50), (0.95, x.p95)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, y in enumerate(vals) if y == v]
            assert positions and min(abs(p - target) for p in positions) <= tol
