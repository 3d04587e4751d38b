"""Random inputs against row-by-row models of the stateful rules.

The models are written as the state machines the operators describe, one row
at a time; the operators compute the same results with running aggregates
over chunks. Inputs are repartitioned and cut into tiny chunks, which must
not change any result.
"""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tempest.operators import alerts, watermark

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
T0 = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)


def rising_model(rows, interval):
    """rows: (seq, key, clock, temp) in seq order. Returns {(set_seq, key, due)}."""
    state, out = {}, set()
    for seq, key, clock, temp in rows:
        s = state.setdefault(key, {"last": None, "timer": None})
        t = s["timer"]
        if t is not None and t["due"] <= clock and not t["fired"]:
            out.add((t["seq"], key, t["due"]))
            t["fired"] = True
        if t is None:
            s["timer"] = {"due": clock + interval, "seq": seq, "fired": False}
        elif temp < s["last"]:
            s["timer"] = None
        s["last"] = temp
    for key, s in state.items():
        t = s["timer"]
        if t is not None and not t["fired"]:
            out.add((t["seq"], key, t["due"]))
    return out


rising_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 6),
                                 st.integers(0, 4)), min_size=1, max_size=40)


@SETTINGS
@given(rising_rows)
def test_rising_alert_matches_state_machine(spark, rows):
    data, clock = [], 0
    for i, (key, step, temp) in enumerate(rows):
        clock += step
        data.append((i + 1, key, clock, float(temp)))
    df = spark.createDataFrame(
        [(s, k, T0 + datetime.timedelta(seconds=c), t) for s, k, c, t in data],
        "seq long, sensor_id string, arrived_at timestamp, temp double").repartition(3)
    got = alerts.rising_alerts(df, 10.0, rows_per_chunk=4).select(
        "set_seq", "sensor_id", (F.unix_seconds("alert_time") - int(T0.timestamp())).alias("due")).collect()
    assert {(r.set_seq, r.sensor_id, r.due) for r in got} == rising_model(data, 10)


def lateness_model(rows, size=15, delay=3, lateness=60):
    """rows: (seq, key, ts, temp) in seq order. Emissions as (key, start, trigger, temp, ts)."""
    max_ts, windows, out = None, {}, []
    for seq, key, ts, temp in rows:
        start = ts - ts % size
        end = start + size
        wm = None if max_ts is None else max_ts - delay
        if wm is None or wm < end:
            w = windows.setdefault((key, start), {"temp": temp, "ts": ts, "fired": False})
            w["temp"], w["ts"] = min(w["temp"], temp), ts
        elif wm < end + lateness:
            w = windows.setdefault((key, start), {"temp": temp, "ts": ts, "fired": True})
            w["temp"], w["ts"], w["fired"] = min(w["temp"], temp), ts, True
            out.append((key, start, seq, w["temp"], w["ts"]))
        max_ts = ts if max_ts is None else max(max_ts, ts)
        wm_after = max_ts - delay
        for (k, s), w in windows.items():
            if not w["fired"] and s + size <= wm_after:
                w["fired"] = True
                out.append((k, s, seq, w["temp"], w["ts"]))
    for (k, s), w in windows.items():
        if not w["fired"]:
            out.append((k, s, None, w["temp"], w["ts"]))
    return sorted(out, key=repr)


lateness_rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-90, 40),
                                   st.integers(0, 9)), min_size=1, max_size=40)


@SETTINGS
@given(lateness_rows)
def test_window_emissions_match_state_machine(spark, rows):
    data, t = [], 1000
    for i, (key, jump, temp) in enumerate(rows):
        t = max(0, t + jump)
        data.append((i + 1, key, t, float(temp)))
    df = spark.createDataFrame(data, "seq long, sensor_id string, ts long, temp double").repartition(3)
    got = watermark.window_emissions(df, 15, 3, 60, rows_per_chunk=5).collect()
    got = sorted(((r.sensor_id, r.window_start, r.trigger_seq, r.temp, r.ts) for r in got), key=repr)
    assert got == lateness_model(data)
