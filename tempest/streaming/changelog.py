"""Count changelogs on a live stream: per-key running counts kept as state."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tempest.session import use_rocksdb_state

RETRACT_SCHEMA = "seq long, is_add boolean, id string, cnt long"
UPSERT_SCHEMA = "seq long, id string, cnt long"


class CountChangelog(StatefulProcessor):
    """The running count per key as a retract log (``retract=True``: withdraw
    the old count, add the new one) or an upsert log (one keyed message per row)."""

    def __init__(self, retract: bool = True):
        self.retract = retract

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues):
        seqs = pd.concat([p[["seq"]] for p in rows], ignore_index=True)["seq"].sort_values()
        start = (self.count.get() or (0,))[0]
        cnt = pd.Series(range(start + 1, start + 1 + len(seqs)), dtype="int64")
        seqs = seqs.reset_index(drop=True).astype("int64")
        self.count.update((int(start + len(seqs)),))
        adds = pd.DataFrame({"seq": seqs, "is_add": True, "id": key[0], "cnt": cnt})
        if not self.retract:
            yield adds[["seq", "id", "cnt"]]
            return
        keep = cnt > 1
        withdraws = pd.DataFrame({"seq": seqs[keep], "is_add": False, "id": key[0], "cnt": cnt[keep] - 1})
        yield pd.concat([withdraws, adds], ignore_index=True)

    def close(self) -> None:
        pass


def count_changelog_stream(readings: DataFrame, retract: bool = True, key: str = "sensor_id") -> DataFrame:
    """Per-reading count changelog messages over a readings stream."""
    use_rocksdb_state(readings.sparkSession)
    return readings.select("seq", key).groupBy(key).transformWithStateInPandas(
        statefulProcessor=CountChangelog(retract), outputStructType=RETRACT_SCHEMA if retract else UPSERT_SCHEMA,
        outputMode="Append", timeMode="None")
