"""Small hand-built inputs with known answers: the 14 sample readings, their
recorded results, and edge cases the generated tables never hit."""

import datetime

import pytest
from pyspark.sql import functions as F

from tempest.functions.parsing import parse_reading
from tempest.operators import alerts, changelog, running, watermark, windows
from tempest.operators.routing import label_high_low, route_side_output
from tempest.operators.words import tokenize

BASE = 1547718000
#: The 14 sample readings in arrival order: (seq, id, time offset, temp).
SAMPLE = [
    (1, "sensor_1", 199, 35.8), (2, "sensor_6", 201, 15.4), (3, "sensor_7", 202, 6.7),
    (4, "sensor_10", 205, 38.1), (5, "sensor_1", 213, 6.0), (6, "sensor_1", 215, 16.0),
    (7, "sensor_1", 285, 28.0), (8, "sensor_1", 218, 13.0), (9, "sensor_1", 288, 18.0),
    (10, "sensor_1", 219, 13.0), (11, "sensor_1", 303, 13.0), (12, "sensor_6", 208, 25.4),
    (13, "sensor_7", 212, 2.7), (14, "sensor_10", 215, 40.1),
]


@pytest.fixture(scope="module", params=[1_000_000, 2])
def sample(spark, request):
    rows = [(s, i, BASE + t, v) for s, i, t, v in SAMPLE]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temp double")
    return df, {"rows_per_chunk": request.param}


def test_lateness_classes(sample):
    df, kw = sample
    c = watermark.classify_lateness(df, 15, 3, 60, **kw).orderBy("seq").collect()
    classes = {r.seq: r["class"] for r in c}
    assert [s for s, k in classes.items() if k == "late"] == [10, 12, 13, 14]
    assert [s for s, k in classes.items() if k == "update"] == [8]
    assert c[0].watermark is None and c[1].watermark == BASE + 196


def test_window_emissions_match_allowed_lateness(sample):
    df, kw = sample
    e = watermark.window_emissions(df, 15, 3, 60, **kw).collect()
    got = sorted((r.sensor_id, r.window_start - BASE, r.temp, r.ts - BASE,
                  None if r.trigger_seq is None else r.trigger_seq) for r in e)
    want = sorted([
        ("sensor_1", 195, 35.8, 199, 5), ("sensor_6", 195, 15.4, 201, 5),
        ("sensor_7", 195, 6.7, 202, 5), ("sensor_10", 195, 38.1, 205, 5),
        ("sensor_1", 210, 6.0, 215, 7), ("sensor_1", 210, 6.0, 218, 8),
        ("sensor_1", 285, 18.0, 288, 11), ("sensor_1", 300, 13.0, 303, None),
    ])
    assert got == want


def test_event_windows_count_every_row(sample):
    df, _ = sample
    got = {(r.sensor_id, r.window_start - BASE): (r.temp, r.ts - BASE)
           for r in windows.event_window_min(df, 15).collect()}
    assert got[("sensor_1", 210)] == (6.0, 219)
    assert got[("sensor_6", 195)] == (15.4, 208)
    assert got[("sensor_10", 210)] == (40.1, 215)
    assert len(got) == 9


def test_sessions(sample):
    df, kw = sample
    got = sorted((r.sensor_id, r.session_start - BASE, r.session_end - BASE, r.temp)
                 for r in windows.session_window_min(df, 15, **kw).collect())
    assert got == sorted([("sensor_1", 199, 234, 6.0), ("sensor_1", 285, 318, 13.0),
                          ("sensor_6", 201, 223, 15.4), ("sensor_7", 202, 227, 2.7),
                          ("sensor_10", 205, 230, 38.1)])


def test_sessions_share_on_exact_gap(spark):
    df = spark.createDataFrame([(1, "a", 0, 1.0), (2, "a", 15, 2.0), (3, "a", 31, 3.0)],
                               "seq long, sensor_id string, ts long, temp double")
    got = sorted((r.session_start, r.session_end) for r in windows.session_window_min(df, 15).collect())
    assert got == [(0, 30), (31, 46)]


def test_count_windows(sample):
    df, kw = sample
    got = [(r.temp, r.ts - BASE) for r in windows.count_window_min(df, 3, **kw).orderBy("window_no").collect()]
    assert got == [(6.0, 215), (13.0, 288)]
    sl = windows.sliding_count_window_min(df, 10, 3, **kw).orderBy("n").collect()
    assert [(r.sensor_id, r.n, r.temp, r.ts - BASE) for r in sl] == [
        ("sensor_1", 3, 6.0, 215), ("sensor_1", 6, 6.0, 288)]


def test_jump_alerts(sample):
    df, kw = sample
    a = alerts.jump_alerts(df, 10.0, **kw).orderBy("seq").collect()
    assert [(r.seq, r.temp, r.prev_temp) for r in a] == [(5, 6.0, 35.8), (7, 28.0, 16.0), (8, 13.0, 28.0)]
    z = alerts.jump_alerts(df, 10.0, initial=0.0, **kw).orderBy("seq").collect()
    assert [r.seq for r in z] == [1, 2, 4, 5, 7, 8]


def test_jump_alert_threshold_is_strict(spark):
    df = spark.createDataFrame([(1, "a", 0, 10.0), (2, "a", 1, 20.0), (3, "a", 2, 30.5)],
                               "seq long, sensor_id string, ts long, temp double")
    assert [r.seq for r in alerts.jump_alerts(df, 10.0).collect()] == [3]


def test_three_minimums(sample):
    df, kw = sample
    first = {r.seq: r.ts - BASE for r in running.running_min(df, **kw).collect()}
    assert first[14] == 205 and first[11] == 199 and first[12] == 201
    by = {r.seq: (r.temp, r.min_seq) for r in running.running_min_by(df, **kw).collect()}
    assert by[11] == (6.0, 5) and by[14] == (38.1, 4)
    red = {r.seq: (r.temp, r.ts - BASE) for r in running.running_reduce(df, **kw).collect()}
    assert red[10] == (6.0, 219)


def test_min_by_tie_goes_to_earlier(spark):
    df = spark.createDataFrame([(1, "a", 5, 3.0), (2, "a", 6, 1.0), (3, "a", 7, 1.0)],
                               "seq long, sensor_id string, ts long, temp double")
    last = running.running_min_by(df, rows_per_chunk=1).filter("seq = 3").first()
    assert last.min_seq == 2


def test_counts_and_changelogs(sample):
    df, kw = sample
    log = changelog.retract_count_log(df, **kw)
    assert log.count() == 24
    final = {r.id: r.cnt for r in changelog.apply_retract_log(log).collect()}
    assert final == {"sensor_1": 8, "sensor_6": 2, "sensor_7": 2, "sensor_10": 2}
    up = changelog.upsert_count_log(df, **kw)
    assert up.count() == 14


def test_routing_at_exactly_30(spark):
    df = spark.createDataFrame([(1, "a", 0, 30.0), (2, "a", 1, 29.9), (3, "a", 2, 30.1)],
                               "seq long, sensor_id string, ts long, temp double")
    labels = {r.seq: r.label for r in label_high_low(df).collect()}
    routes = {r.seq: r.route for r in route_side_output(df).collect()}
    assert labels == {1: "high", 2: "low", 3: "high"}
    assert routes == {1: "low", 2: "low", 3: "main"}


def test_tokens(spark):
    df = spark.createDataFrame([(1, " a  b  "), (2, ""), (3, "  "), (4, "x\ty z")], "line_id long, line string")
    got = {}
    for r in tokenize(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.token))
    assert [t for _, t in sorted(got[1])] == ["", "a", "", "b"]
    assert got[2] == [(0, "")]
    assert 3 not in got
    assert [t for _, t in sorted(got[4])] == ["x\ty", "z"]


def test_parse_rule(spark):
    # made-up lines, one per parsing case
    lines = ["a,1,2,extra", "a,1", "a,x,2", "a,1,NaN", " b ,+5, 6 \r", "c,99999999999999999999,1",
             "d,1,1e999", "e,1,.5", "f,1,1.", "g,1,-2E-3", "h,1, ", "", "i,1 ,2", "j,1,Infinity"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, line string")
    got = {r.i: (r.p.reason, r.p.id, r.p.ts, r.p.temp)
           for r in df.select("i", parse_reading(F.col("line")).alias("p")).collect()}
    assert got[0] == (None, "a", 1, 2.0)
    assert got[1][0] == "fields" and got[11][0] == "fields"
    assert got[2][0] == "timestamp" and got[5][0] == "timestamp" and got[12][0] == "timestamp"
    assert got[3][0] == "temperature" and got[6][0] == "temperature"
    assert got[10][0] == "temperature" and got[13][0] == "temperature"
    assert got[4] == (None, " b ", 5, 6.0)
    assert got[7][3] == 0.5 and got[8][3] == 1.0 and got[9][3] == -0.002


T0 = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)
#: (clock seconds, temp) per case and the expected alert times, interval 10 s.
RISING_CASES = [
    ([(0, 10), (4, 11), (8, 12)], [10]),
    ([(0, 10), (4, 9)], []),
    ([(0, 10)], [10]),
    ([(0, 10), (4, 10)], [10]),
    ([(0, 10), (2, 9), (4, 8)], [14]),
    ([(0, 10), (12, 11), (30, 12)], [10]),
    ([(0, 10), (12, 9), (13, 9)], [10, 23]),
    ([(0, 10), (10, 9)], [10]),
]


@pytest.mark.parametrize("case,want", RISING_CASES)
@pytest.mark.parametrize("rows_per_chunk", [1, 1_000_000])
def test_rising_alert_cases(spark, case, want, rows_per_chunk):
    rows = [(i + 1, "s", T0 + datetime.timedelta(seconds=c), float(t)) for i, (c, t) in enumerate(case)]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, arrived_at timestamp, temp double")
    got = alerts.rising_alerts(df, 10.0, rows_per_chunk=rows_per_chunk).select(
        (F.unix_seconds("alert_time") - int(T0.timestamp())).alias("t")).collect()
    assert sorted(r.t for r in got) == want
