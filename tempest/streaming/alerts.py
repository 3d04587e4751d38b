"""Per-sensor alerts on a live stream, with keyed state and timers.

The processors sort a key's rows of one micro-batch by ``seq`` and continue
from the state left by earlier batches, so the alerts equal the table replay
in :mod:`tempest.operators.alerts` when batches arrive in ``seq`` order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tempest.session import use_rocksdb_state

from tempest.operators.quality import usable_temps

JUMP_SCHEMA = "seq long, sensor_id string, temp double, prev_temp double"
RISING_SCHEMA = "set_seq long, sensor_id string, alert_time timestamp"


#: Sensors share this many states. A call of the processor and a read of its state cost
#: far more than a row, so it handles many sensors at once. A checkpoint keeps its number.
SENSOR_GROUPS = 1024


def sensor_group(sensor: str = "sensor_id") -> Column:
    return F.pmod(F.xxhash64(sensor), F.lit(SENSOR_GROUPS))


class JumpAlertState(StatefulProcessor):
    """Last temp of each sensor of a group; a row more than ``threshold`` away alerts.
    ``initial`` (if set) stands in for the state before a sensor's first row."""

    def __init__(self, threshold: float = 10.0, initial: float | None = None):
        self.threshold, self.initial = threshold, initial

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", T.StructType([
            T.StructField("sensors", T.ArrayType(T.StringType())), T.StructField("temps", T.ArrayType(T.DoubleType()))]))

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True)
        codes, names = pd.factorize(pdf["sensor_id"], use_na_sentinel=False)
        names = [None if pd.isna(name) else name for name in names]
        order = np.lexsort((pdf["seq"], codes))
        pdf, codes = pdf.iloc[order].reset_index(drop=True), codes[order]
        temps = pdf["temp"].to_numpy("float64")
        first = np.r_[True, codes[1:] != codes[:-1]]
        stored = self.last.get()
        held = dict(zip(*stored)) if stored is not None else {}
        before = np.r_[np.nan, temps[:-1]]
        before[first] = [held.get(name, np.nan if self.initial is None else self.initial) for name in names]
        held.update(zip(names, temps[np.r_[first[1:], True]].tolist()))
        self.last.update((list(held), list(held.values())))
        with np.errstate(invalid="ignore"):
            jump = np.abs(temps - before) > self.threshold
        yield pdf.loc[jump, ["seq", "sensor_id", "temp"]].assign(prev_temp=before[jump])

    def close(self) -> None:
        pass


def jump_alert_stream(readings: DataFrame, threshold: float = 10.0,
                      initial: float | None = None) -> DataFrame:
    rows = usable_temps(readings).select("seq", "sensor_id", "temp", sensor_group().alias("sensor_group"))
    use_rocksdb_state(rows.sparkSession)
    return rows.groupBy("sensor_group").transformWithStateInPandas(
        statefulProcessor=JumpAlertState(threshold, initial), outputStructType=JUMP_SCHEMA,
        outputMode="Append", timeMode="None")


class RisingAlertState(StatefulProcessor):
    """The rising-temperature timer per sensor on a supplied clock column.

    State: last temp, and the held timer (due time, the row that set it,
    whether it has fired). Timers are registered on the clock's watermark. A
    row whose clock is at or past a pending due time fires it first, so where
    a micro-batch ends cannot change which alerts are raised.
    """

    def __init__(self, interval_s: float = 10.0, clock: str = "arrived_at"):
        self.interval_us = int(round(interval_s * 1_000_000))
        self.clock = clock

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("s", T.StructType([
            T.StructField("last", T.DoubleType()), T.StructField("due_us", T.LongType()),
            T.StructField("set_seq", T.LongType()), T.StructField("fired", T.BooleanType())]))

    def _alert(self, key, set_seq, due_us):
        return (int(set_seq), key[0], pd.Timestamp(due_us, unit="us", tz="UTC"))

    @staticmethod
    def _timer_ms(due_us):
        """Timers have millisecond resolution; round up so they never fire early."""
        return -(-int(due_us) // 1000)

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq")
        last, due, set_seq, fired = self.state.get() or (None, None, None, False)
        out = []
        clocks = pd.to_datetime(pdf[self.clock], utc=True).astype("datetime64[us, UTC]").astype("int64")
        for seq, temp, now in zip(pdf["seq"], pdf["temp"], clocks):
            if due is not None and not fired and now >= due:
                out.append(self._alert(key, set_seq, due))
                self.handle.deleteTimer(self._timer_ms(due))
                fired = True
            if due is None:
                due, set_seq, fired = int(now) + self.interval_us, int(seq), False
                self.handle.registerTimer(self._timer_ms(due))
            elif last is not None and temp < last:
                if not fired:
                    self.handle.deleteTimer(self._timer_ms(due))
                due, set_seq, fired = None, None, False
            last = float(temp)
        self.state.update((last, due, set_seq, fired))
        yield pd.DataFrame(out, columns=["set_seq", "sensor_id", "alert_time"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        last, due, set_seq, fired = self.state.get()
        if due is not None and not fired:
            self.state.update((last, due, set_seq, True))
            yield pd.DataFrame([self._alert(key, set_seq, due)],
                               columns=["set_seq", "sensor_id", "alert_time"])

    def close(self) -> None:
        pass


def rising_alert_stream(readings: DataFrame, interval_s: float = 10.0,
                        clock: str = "arrived_at") -> DataFrame:
    """Rising alerts on a live stream; timers fire as the clock's watermark
    passes them (the clock must not decrease along ``seq``)."""
    rows = usable_temps(readings).select("seq", "sensor_id", "temp", clock).withWatermark(clock, "0 seconds")
    use_rocksdb_state(rows.sparkSession)
    return rows.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=RisingAlertState(interval_s, clock), outputStructType=RISING_SCHEMA,
        outputMode="Append", timeMode="EventTime")


OUTAGE_SCHEMA = "sensor_id string, last_heard timestamp, alarm_at timestamp, back_at timestamp"


class OutageState(StatefulProcessor):
    """Raises an alarm once a sensor has sent nothing for more than ``seconds``.

    State: when the sensor was last heard and whether the alarm is out. The timer runs
    on the watermark of all sensors' arrivals, so a silent sensor needs no row of its
    own. When it is heard again, its outage is returned once more with ``back_at``.
    """

    def __init__(self, seconds: int = 3600):
        self.limit_us = seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("heard", T.StructType([
            T.StructField("at_us", T.LongType()), T.StructField("alarmed", T.BooleanType())]))

    def _timer_ms(self, heard_us: int) -> int:
        """Silence of exactly the limit is no outage, so the timer is due just after it."""
        return (heard_us + self.limit_us) // 1000 + 1

    def _outages(self, sensor: str, heard: np.ndarray, back: np.ndarray | None) -> pd.DataFrame:
        def time(us: np.ndarray) -> pd.Series:
            return pd.Series(pd.to_datetime(us, unit="us", utc=True))

        return pd.DataFrame({"sensor_id": sensor, "last_heard": time(heard), "alarm_at": time(heard + self.limit_us),
                             "back_at": pd.Series(pd.NaT, range(len(heard)), "datetime64[us, UTC]") if back is None else time(back)})

    def handleInputRows(self, key, rows, timerValues):
        # only the times are held, however many columns and pieces there are
        times = [pd.to_datetime(piece["arrived_at"], utc=True).astype("datetime64[us, UTC]").astype("int64").to_numpy() for piece in rows]
        before, alarmed = self.state.get() or (None, False)
        times = np.sort(np.concatenate([[before] if before is not None else [], *times]).astype(np.int64))
        silent = np.flatnonzero(np.diff(times) > self.limit_us)
        if before is not None and not alarmed:
            self.handle.deleteTimer(self._timer_ms(before))
        self.handle.registerTimer(self._timer_ms(int(times[-1])))
        self.state.update((int(times[-1]), False))
        yield self._outages(key[0], times[silent], times[silent + 1])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        heard, alarmed = self.state.get()
        if not alarmed:
            self.state.update((heard, True))
            yield self._outages(key[0], np.array([heard]), None)

    def close(self) -> None:
        pass


def outage_stream(readings: DataFrame, seconds: int = 3600) -> DataFrame:
    """Outages on a live stream: each when its alarm falls due, and again with
    ``back_at`` when the sensor returns. The last row of an outage holds."""
    rows = readings.select("sensor_id", "arrived_at").where("arrived_at IS NOT NULL").withWatermark("arrived_at", "0 seconds")
    use_rocksdb_state(rows.sparkSession)
    return rows.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=OutageState(seconds), outputStructType=OUTAGE_SCHEMA, outputMode="Append", timeMode="EventTime")
