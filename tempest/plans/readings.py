"""Jobs that filter, project, label and route readings row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.operators.dedupe import dedupe_readings as _dedupe
from tempest.operators.quality import daily_quality, quarantine_reason, staleness
from tempest.operators.routing import (connect_co_map, filter_prefix, label_high_low,
                                       route_side_output, select_labels, split_routes)
from tempest.plans.common import TEMP_OK_SQL, readings, temp_readings
from tempest.session import new_work_dir, work_root
from tempest.sinks.files import CsvTable

SENSOR_1_SQL = """
SELECT seq, sensor_id AS id, temp FROM readings WHERE sensor_id = 'sensor_1'
"""


def sensor_filter_api(spark: SparkSession, folder: str) -> DataFrame:
    """id and temp of sensor_1 with table expressions."""
    r = readings(spark, folder)
    return r.filter(F.col("sensor_id") == "sensor_1").select(
        "seq", F.col("sensor_id").alias("id"), "temp")


def sql_sensor_filter(spark: SparkSession, folder: str) -> DataFrame:
    """id and temp of sensor_1 (exact match) through a registered view and SQL.

    Gives the same rows as :func:`sensor_filter_api`; Catalyst plans both the
    same way, with the filter pushed into the Parquet scan.
    """
    readings(spark, folder).createOrReplaceTempView("readings")
    return spark.sql(SENSOR_1_SQL)


READINGS_WITH_PROCTIME_SQL = """
SELECT seq, sensor_id AS id, temp, ts AS "timestamp", arrived_at AS pt FROM readings
"""


def readings_with_proctime(spark: SparkSession, folder: str, clock: str | None = "arrived_at") -> DataFrame:
    """Fields reordered by name (id, temp, timestamp) plus the processing time
    ``pt``. It comes from a supplied clock column, so reruns give the same
    result; with ``clock=None`` it is the wall clock (``current_timestamp()``,
    constant within a query or micro-batch)."""
    r = readings(spark, folder)
    pt = F.col(clock) if clock else F.current_timestamp()
    return r.select("seq", F.col("sensor_id").alias("id"), "temp",
                    F.col("ts").alias("timestamp"), pt.alias("pt"))


FILTER_ID_PREFIX_SQL = """
SELECT seq, sensor_id, ts, temp FROM readings WHERE starts_with(sensor_id, 'sensor_1')
"""


def filter_id_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose id begins with ``sensor_1`` (so also sensor_10, sensor_1234)."""
    r = readings(spark, folder).select("seq", "sensor_id", "ts", "temp")
    return filter_prefix(r, "sensor_id", "sensor_1")


SPLIT_HIGH_LOW_SQL = f"""
SELECT seq, sensor_id, ts, temp, CASE WHEN temp >= 30.0 THEN 'high' ELSE 'low' END AS label
FROM readings WHERE {TEMP_OK_SQL}
"""


def split_high_low(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading labelled high (temp >= 30) or low; both labels selected."""
    r = label_high_low(temp_readings(spark, folder).select("seq", "sensor_id", "ts", "temp"))
    return select_labels(r, "high", "low")


SIDE_OUTPUT_LOW_SQL = f"""
SELECT seq, CASE WHEN temp > 30.0 THEN 'main' ELSE 'low' END AS route, sensor_id, ts, temp
FROM readings WHERE {TEMP_OK_SQL}
"""


def side_output_low(spark: SparkSession, folder: str) -> DataFrame:
    """Readings above 30 to route ``main``, all others to the side output ``low``."""
    r = temp_readings(spark, folder)
    return route_side_output(r).select("seq", "route", "sensor_id", "ts", "temp")


def side_output_sinks(spark: SparkSession, folder: str, out: str,
                      mode: str = "errorifexists") -> dict[str, str]:
    """Write main and low to separate folders from one pass over the input.

    The routed rows are checkpointed once (a reliable checkpoint, so a lost
    executor does not force a second read of the source), then each route is
    written from it.
    """
    work_root(spark)
    routed = side_output_low(spark, folder).checkpoint()
    parts = split_routes(routed, {"main": ["seq", "sensor_id", "ts", "temp"],
                                  "low": ["seq", "sensor_id", "ts", "temp"]})
    paths = {}
    for name, df in parts.items():
        paths[name] = f"{out}/{name}"
        df.write.mode(mode).parquet(paths[name])
    return paths


CONNECT_WARN_HEALTH_SQL = f"""
SELECT seq, sensor_id AS id, temp, 'warn' AS status FROM readings WHERE {TEMP_OK_SQL} AND temp >= 30.0
UNION ALL
SELECT seq, sensor_id AS id, NULL::DOUBLE AS temp, 'health' AS status
FROM readings WHERE {TEMP_OK_SQL} AND temp < 30.0
"""


def connect_warn_health(spark: SparkSession, folder: str) -> DataFrame:
    """High readings as (id, temp, 'warn') and low ones as (id, 'health')."""
    r = label_high_low(temp_readings(spark, folder))
    high = r.filter(F.col("label") == "high")
    low = r.filter(F.col("label") == "low")
    out = connect_co_map(
        high, low,
        {"seq": F.col("seq"), "id": F.col("sensor_id"), "temp": F.col("temp"),
         "status": F.lit("warn")},
        {"seq": F.col("seq"), "id": F.col("sensor_id"), "status": F.lit("health")})
    return out.select("seq", "id", "temp", "status")


RICH_MAP_SUFFIX_SQL = """
SELECT seq, sensor_id || ' temp' AS value FROM readings
"""


class SuffixMapper:
    """A mapping with per-task setup and teardown: appends a word to the id.

    ``open`` runs once per task before the first row and ``close`` at task
    end, also when the task fails. Subclass to hold a connection or a model.
    """

    def __init__(self, suffix: str = " temp"):
        self.suffix = suffix
        self.opened = False

    def open(self) -> None:
        self.opened = True

    def map(self, pdf):
        return pdf.assign(value=pdf["sensor_id"].astype("string") + self.suffix)[["seq", "value"]]

    def close(self) -> None:
        self.opened = False


def map_with_lifecycle(df: DataFrame, mapper, schema: str) -> DataFrame:
    """Run ``mapper`` over Arrow batches with open/close around each task."""
    def run(batches):
        mapper.open()
        try:
            for pdf in batches:
                yield mapper.map(pdf)
        finally:
            mapper.close()

    return df.mapInPandas(run, schema)


def rich_map_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading as its id followed by `` temp``, through a mapper with setup and teardown."""
    r = readings(spark, folder).select("seq", "sensor_id")
    return map_with_lifecycle(r, SuffixMapper(), "seq long, value string")


QUARANTINE_REASONS_SQL = """
SELECT seq, sensor_id,
       CASE WHEN ts IS NULL THEN 'null_ts' WHEN ts >= 100000000000 THEN 'ms_ts'
            WHEN temp IS NULL THEN 'null_temp' WHEN isnan(temp) THEN 'nan_temp' ELSE 'ok' END AS reason
FROM readings
"""


def quarantine_bad_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the first reason it is unusable, or ``ok``."""
    r = readings(spark, folder)
    return r.select("seq", "sensor_id", quarantine_reason().alias("reason"))


def write_quarantine(spark: SparkSession, folder: str, out: str,
                     mode: str = "errorifexists") -> dict[str, str]:
    """Write ``ok`` rows to a clean table and the rest, with reasons, to a quarantine table."""
    r = readings(spark, folder).withColumn("reason", quarantine_reason())
    paths = {"clean": f"{out}/clean", "quarantine": f"{out}/quarantine"}
    r.filter(F.col("reason") == "ok").drop("reason").write.mode(mode).parquet(paths["clean"])
    r.filter(F.col("reason") != "ok").write.mode(mode).parquet(paths["quarantine"])
    return paths


DEDUPE_READINGS_SQL = """
SELECT seq, sensor_id, ts, temp, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, ts, temp ORDER BY seq) AS _rn FROM readings)
WHERE _rn = 1
"""


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings without redeliveries: the first arrival of each (sensor, ts, temp)."""
    return _dedupe(readings(spark, folder))


def write_deduped(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> str:
    dedupe_readings(spark, folder).write.mode(mode).parquet(out)
    return out


FILTERED_CSV_TABLE_SQL = """
SELECT sensor_id AS id, temp FROM readings WHERE sensor_id = 'sensor_1' AND temp IS NOT NULL
"""

#: Schema of the filtered CSV table.
ID_TEMP = T.StructType([T.StructField("id", T.StringType()), T.StructField("temp", T.DoubleType())])


def filtered_csv_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write id and temp of sensor_1 into a declared headerless CSV table and
    return what the table holds."""
    table = CsvTable(spark, out or new_work_dir(spark, "filtered_csv_table"), ID_TEMP)
    rows = (readings(spark, folder)
            .filter((F.col("sensor_id") == "sensor_1") & F.col("temp").isNotNull())
            .select(F.col("sensor_id").alias("id"), "temp"))
    table.insert(rows)
    return table.read()


SENSOR_QUALITY_DAILY_SQL = """
WITH f AS (SELECT sensor_id, ts, temp, min(seq) AS _first FROM readings GROUP BY sensor_id, ts, temp),
r AS (SELECT r.*, f._first FROM readings r LEFT JOIN f
        ON r.sensor_id IS NOT DISTINCT FROM f.sensor_id AND r.ts IS NOT DISTINCT FROM f.ts
       AND r.temp IS NOT DISTINCT FROM f.temp)
SELECT sensor_id, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE ts >= 100000000000) AS ms_ts,
       count(*) FILTER (WHERE ts < 100000000000 AND temp IS NULL) AS null_temp,
       count(*) FILTER (WHERE ts < 100000000000 AND isnan(temp)) AS nan_temp,
       count(*) FILTER (WHERE ts < 100000000000 AND CAST(floor(epoch(arrived_at)) AS BIGINT) - ts > 60)
         AS late_arrivals,
       count(*) FILTER (WHERE seq > _first) AS redelivered
FROM r GROUP BY 1, 2
"""


def sensor_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day of arrival: rows, unusable rows by reason, late
    arrivals and redeliveries; a daily data-quality report for the feed."""
    return daily_quality(readings(spark, folder))


SENSOR_STALENESS_SQL = """
SELECT sensor_id, count(*) AS rows, max(arrived_at) AS last_arrival,
       max(CASE WHEN ts < 100000000000 THEN ts END) AS last_event_ts,
       CAST(floor(epoch((SELECT max(arrived_at) FROM readings))) AS BIGINT)
         - CAST(floor(epoch(max(arrived_at))) AS BIGINT) AS lag_s,
       CAST(floor(epoch((SELECT max(arrived_at) FROM readings))) AS BIGINT)
         - CAST(floor(epoch(max(arrived_at))) AS BIGINT) > 3600 AS silent
FROM readings GROUP BY sensor_id
"""


def sensor_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: rows, last arrival, last usable event time, seconds behind the
    feed's latest arrival, and whether it has been silent for over an hour."""
    return staleness(readings(spark, folder))
