"""Jobs over raw texts, against plain Python over the same rows."""

import os
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from tempest.plans import monitoring, sequences
from tempest.plans.common import EVENT_OK_SQL, UTC_DAY_SQL
from tempest.sources.tables import read_table
from tempest.streaming import jobs
from tests.compare import assert_same, duck


def accepted_rows(spark, folder):
    """Texts of both sources that hold a reading, as (source position, id, ts, temp)."""
    texts = [((), r.line) for r in read_table(spark, folder, "reading_lines").collect()]
    for r in read_table(spark, folder, "sensor_messages").collect():
        try:
            texts.append(((r.topic, r.kafka_partition, r.offset), bytes(r.value).decode()))
        except (UnicodeDecodeError, TypeError):
            continue
    for at, text in texts:
        parts = (text or "").split(",")
        try:
            ts, temp = int(parts[1]), float(parts[2].strip("".join(map(chr, range(33)))))
        except (IndexError, ValueError):
            continue
        if parts[1].strip() == parts[1] and 0 <= ts <= monitoring.LAST_SECOND and abs(temp) < float("inf"):
            yield at, parts[0], ts, temp


def test_topic_readings_meet_the_table_row_in_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    held = defaultdict(list)
    for r in monitoring.measured(spark, folder).collect():
        held[r.sensor_id].append((r.ts, r.seq, r.temp))
    want = Counter()
    for at, name, ts, temp in accepted_rows(spark, folder):
        if at:
            found = max((h for h in held[name] if h[0] <= ts), default=(None, None, None))
            want[(*at, name, ts, temp, found[0], found[2])] += 1
    assert Counter(map(tuple, monitoring.topic_asof_reading(spark, folder).collect())) == want


def test_daily_report_counts_each_reading_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lower = {c: c + 32 for c in range(65, 91)}
    seen = Counter((name.strip(" \t\u00a0").translate(lower), ts, temp) for _, name, ts, temp in accepted_rows(spark, folder))
    days = defaultdict(list)
    for (name, ts, temp), n in seen.items():
        days[name, ts // 86400].append((temp, n))
    want = {(name, day): (len(v), sum(n for _, n in v) - len(v), min(v)[0], max(v)[0], sum(t > 30 for t, _ in v))
            for (name, day), v in days.items()}
    got = {(r.id, (r.day - type(r.day)(1970, 1, 1)).days): (r.readings, r.repeats, r.min_temp, r.max_temp, r.hot)
           for r in monitoring.daily_feed_report(spark, folder).collect()}
    assert got == want


def test_daily_report_sets_rejected_records_aside(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    report = monitoring.daily_feed_report(spark, folder, f"{scratch}/feed")
    rejects = spark.read.parquet(f"{scratch}/feed/quarantine").collect()
    taken = Counter(at for at, *_ in accepted_rows(spark, folder))
    sent = Counter((r.topic, r.kafka_partition, r.offset) for r in read_table(spark, folder, "sensor_messages").collect())
    sent[()] = read_table(spark, folder, "reading_lines").count()
    assert rejects and all(r.reason for r in rejects)
    assert Counter((r.topic, r.kafka_partition, r.offset) if r.line_id is None else () for r in rejects) == sent - taken
    assert spark.read.parquet(f"{scratch}/feed/readings").count() == sum(r.readings for r in report.collect())
    assert sorted(spark.read.parquet(f"{scratch}/feed/report").collect()) == sorted(report.collect())


def test_late_readings_replace_published_rows(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    restated = monitoring.restated_daily_stats(spark, folder, out=f"{scratch}/days")
    assert_same(restated, duck(folder), monitoring.RESTATED_DAILY_STATS_SQL)
    assert_same(monitoring.published_daily_stats(spark, f"{scratch}/days"), duck(folder), f"""
        SELECT sensor_id, {UTC_DAY_SQL} AS day, count(*) AS rows, min(temp) AS min, max(temp) AS max, avg(temp) AS mean
        FROM readings WHERE {monitoring.MEASURED_SQL} GROUP BY 1, 2""")
    first = spark.read.parquet(f"{scratch}/days/published/batch_id=0")
    assert first.join(restated, ["sensor_id", "day"]).where("rows = first_rows AND mean = first_mean").count() == restated.where("first_rows > 0").count()


def test_stream_alerts_survive_restarts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert_same(jobs.stream_jump_alert(spark, folder), duck(folder), sequences.JUMP_ALERT_SQL)


def test_keyed_process_returns_the_callers_columns(spark, data_root, scratch):
    class RowCount(StatefulProcessor):
        def init(self, handle):
            pass

        def handleInputRows(self, key, rows, timerValues):
            yield pd.DataFrame({"sensor": [key[0]], "n": [sum(map(len, rows))]})

        def close(self):
            pass

    folder = os.path.join(data_root, "sf0.001")
    got = jobs.run_keyed_process(spark, folder, f"{scratch}/counts", RowCount(), schema="sensor string, n long")
    assert_same(got, duck(folder), f"SELECT sensor_id AS sensor, count(*) AS n FROM readings WHERE {EVENT_OK_SQL} GROUP BY 1")
