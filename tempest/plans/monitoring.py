"""Jobs that watch the feed: hot spells, outages, hourly bars, restated days,
changes of the latest-temperature table and the daily report from raw sources."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions.parsing import DECIMAL_PATTERN, is_utf8, parse_int64_text, split_fields, trim_control, utf8_text
from tempest.operators.keyed import Scan, keyed_scan
from tempest.operators.udfs import process_to_outputs
from tempest.plans.common import PARSED_LINES_SQL, TEMP_OK_SQL, UTC_DAY_SQL, load, readings, temp_readings
from tempest.session import new_work_dir
from tempest.sources.lines import accepted, parse_lines, rejected
from tempest.streaming.runner import read_upserted

#: Latest event time taken as seconds; greater ones were sent in milliseconds.
LAST_SECOND = 99_999_999_999
TIMED_SQL = f"ts BETWEEN 0 AND {LAST_SECOND}"
MEASURED_SQL = f"{TIMED_SQL} AND temp IS NOT NULL AND isfinite(temp)"


def finite(temp: str = "temp") -> Column:
    return F.abs(temp) < F.lit(float("inf"))  # NaN is greater than infinity


def measured(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with an event time in seconds and a finite temp."""
    return readings(spark, folder).where(F.col("ts").between(0, LAST_SECOND) & finite())


def unified_id(column: str = "sensor_id") -> Column:
    """A sensor id without outer blanks and in lower case, so that its spellings agree."""
    return F.translate(F.btrim(column, F.lit(" \t\u00a0")), string.ascii_uppercase, string.ascii_lowercase)


def utc_day(ts: str = "ts") -> Column:
    return F.date_from_unix_date(F.floor(F.col(ts) / 86400).cast("int"))


HOT_SPELLS_SQL = f"""
SELECT sensor_id, min({{'t': ts, 's': seq}}).s AS first_seq, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS rows, max(temp) AS peak_temp, min({{'p': -temp, 't': ts}}).t AS peak_ts
FROM (SELECT *, count(*) FILTER (WHERE temp <= 30.0) OVER (
        PARTITION BY sensor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS spell
      FROM readings WHERE {MEASURED_SQL})
WHERE temp > 30.0 GROUP BY sensor_id, spell
"""


def hot_spells(spark: SparkSession, folder: str, limit: float = 30.0) -> DataFrame:
    """Per sensor the unbroken runs of readings above ``limit`` in event-time order.

    Readings of one spell have the same number of cooler readings before them.
    """
    cool = F.when(F.col("temp") > limit, 0).otherwise(1)
    rows = keyed_scan(measured(spark, folder).select("seq", "sensor_id", "ts", "temp"), ["sensor_id"], ["ts", "seq"],
                      [Scan("spell", "sum", cool)])
    return (rows.where(F.col("temp") > limit).groupBy("sensor_id", "spell")
            .agg(F.min(F.struct("ts", "seq")).seq.alias("first_seq"), F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count("*").alias("rows"), F.max("temp").alias("peak_temp"),
                 F.min(F.struct(-F.col("temp"), "ts")).ts.alias("peak_ts"))
            .drop("spell"))


HOURLY_TEMP_BARS_SQL = f"""
SELECT sensor_id, CAST(floor(ts / 3600) AS BIGINT) * 3600 AS window_start,
       min({{'t': ts, 's': seq, 'v': temp}}).v AS open_temp, max(temp) AS high_temp, min(temp) AS low_temp,
       max({{'t': ts, 's': seq, 'v': temp}}).v AS close_temp, count(*) AS rows
FROM readings WHERE {MEASURED_SQL} GROUP BY 1, 2
"""


def temp_bar() -> list[Column]:
    """First, highest, lowest and last temp by event time, whatever order rows are read in."""
    at = F.struct("ts", "seq")
    return [F.min_by("temp", at).alias("open_temp"), F.max("temp").alias("high_temp"), F.min("temp").alias("low_temp"),
            F.max_by("temp", at).alias("close_temp"), F.count("*").alias("rows")]


def hourly_temp_bars(spark: SparkSession, folder: str, reducer: list[Column] | None = None, seconds: int = 3600) -> DataFrame:
    """Each sensor's readings folded per window of event time by ``reducer``, a
    list of aggregate columns (:func:`temp_bar` if none is given)."""
    start = (F.floor(F.col("ts") / seconds) * seconds).cast("long").alias("window_start")
    return measured(spark, folder).groupBy("sensor_id", start).agg(*reducer or temp_bar())


SENSOR_OUTAGES_SQL = """
SELECT sensor_id, arrived_at AS last_heard, arrived_at + INTERVAL 3600 SECOND AS alarm_at, back_at
FROM (SELECT sensor_id, arrived_at, (SELECT max(arrived_at) FROM readings) AS latest,
             lead(arrived_at) OVER (PARTITION BY sensor_id ORDER BY arrived_at) AS back_at
      FROM readings WHERE arrived_at IS NOT NULL)
WHERE coalesce(back_at, latest) - arrived_at > INTERVAL 3600 SECOND
"""


def sensor_outages(spark: SparkSession, folder: str, seconds: int = 3600) -> DataFrame:
    """Periods of more than ``seconds`` in which a sensor sent nothing at all.

    ``back_at`` is null for a sensor that is still silent when the feed ends.
    """
    heard = readings(spark, folder).where("arrived_at IS NOT NULL").select("sensor_id", "arrived_at", F.unix_micros("arrived_at").alias("at"), "seq")
    latest = heard.agg(F.max("at")).first()[0] or 0
    rows = keyed_scan(heard, ["sensor_id"], ["at", "seq"], [Scan("back_at", "next", "arrived_at")])
    silent = F.coalesce(F.unix_micros("back_at"), F.lit(latest)) - F.col("at")
    return rows.where(silent > seconds * 1_000_000).select(
        "sensor_id", F.col("arrived_at").alias("last_heard"),
        F.timestamp_micros(F.col("at") + seconds * 1_000_000).alias("alarm_at"), "back_at")


RESTATED_DAILY_STATS_SQL = f"""
SELECT sensor_id, {UTC_DAY_SQL} AS day,
       count(*) FILTER (WHERE early) AS first_rows, min(temp) FILTER (WHERE early) AS first_min,
       max(temp) FILTER (WHERE early) AS first_max, avg(temp) FILTER (WHERE early) AS first_mean,
       count(*) AS final_rows, min(temp) AS final_min, max(temp) AS final_max, avg(temp) AS final_mean
FROM (SELECT *, epoch(arrived_at) < (floor(ts / 86400) + 1) * 86400 + 60 AS early FROM readings WHERE {MEASURED_SQL})
GROUP BY 1, 2 HAVING count(*) > count(*) FILTER (WHERE early)
"""


def restated_daily_stats(spark: SparkSession, folder: str, grace_s: int = 60, out: str | None = None) -> DataFrame:
    """Daily statistics as first published, ``grace_s`` after the day's end, beside
    the final ones, for the days that late readings changed.

    Both are written to ``out``: the first figures of every day as one version of
    the table, the restated rows as the next. :func:`published_daily_stats` reads
    the rows in force.
    """
    out = out or new_work_dir(spark, "daily_stats")
    closing = F.timestamp_seconds((F.floor(F.col("ts") / 86400) + 1) * 86400 + grace_s)
    rows = measured(spark, folder).select("sensor_id", utc_day().alias("day"), "temp",
                                          F.coalesce(F.col("arrived_at") < closing, F.lit(False)).alias("early"))
    stats = [F.count("*").alias("rows"), F.min("temp").alias("min"), F.max("temp").alias("max"), F.avg("temp").alias("mean")]
    days = ["sensor_id", "day"]
    rows.where("early").groupBy(*days).agg(*stats).write.parquet(f"{out}/published/batch_id=0")
    (rows.groupBy(*days).agg(*stats, F.bool_and("early").alias("unchanged")).where("NOT unchanged").drop("unchanged")
     .write.parquet(f"{out}/published/batch_id=1"))

    def version(batch: int) -> Column:
        return F.max(F.when(F.col("batch_id") == batch, F.struct("rows", "min", "max", "mean")))

    return (spark.read.parquet(f"{out}/published").groupBy(*days).agg(version(0).alias("first"), version(1).alias("final"))
            .where("final IS NOT NULL")
            .select(*days, F.coalesce("first.rows", F.lit(0)).cast("long").alias("first_rows"),
                    *[F.col(f"first.{c}").alias(f"first_{c}") for c in ("min", "max", "mean")],
                    *[F.col(f"final.{c}").alias(f"final_{c}") for c in ("rows", "min", "max", "mean")]))


def published_daily_stats(spark: SparkSession, out: str) -> DataFrame:
    """The statistics in force that :func:`restated_daily_stats` wrote to ``out``."""
    return read_upserted(spark, f"{out}/published", ["sensor_id", "day"])


TEMP_STORE_CHANGES_SQL = f"""
SELECT n.sensor_id, CASE WHEN s.sensor_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       s.temp AS old_temp, n.temp AS new_temp
FROM (SELECT sensor_id, arg_max(temp, seq) AS temp FROM readings WHERE {TEMP_OK_SQL} GROUP BY 1) n
LEFT JOIN temp_store s ON s.sensor_id = n.sensor_id
WHERE s.sensor_id IS NULL OR s.temp IS DISTINCT FROM n.temp
"""


def temp_store_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What bringing the table of latest temps up to date inserts or changes."""
    latest = temp_readings(spark, folder).groupBy("sensor_id").agg(F.max_by("temp", "seq").alias("new_temp"))
    store = load(spark, folder, "temp_store").select("sensor_id", F.col("temp").alias("old_temp"), F.lit("update").alias("change"))
    return (latest.join(store, "sensor_id", "left")
            .where(F.col("change").isNull() | ~F.col("old_temp").eqNullSafe(F.col("new_temp")))
            .select("sensor_id", F.coalesce("change", F.lit("insert")).alias("change"), "old_temp", "new_temp"))


def message_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages that are valid UTF-8 and hold a reading timed in seconds."""
    texts = load(spark, folder, "sensor_messages").where(is_utf8(F.col("value"))).withColumn("text", utf8_text(F.col("value")))
    return accepted(parse_lines(texts, "text", ("topic", "kafka_partition", "offset"))).where(F.col("ts").between(0, LAST_SECOND))


def topic_asof_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading of the topic beside the latest one that the readings table
    holds for its sensor at that time.

    Both sides are put in one order per sensor, table rows first at equal times;
    the greatest table row so far is the one in force. No pairs are formed.
    """
    held = measured(spark, folder).select("sensor_id", "ts", F.struct("ts", "seq", "temp").alias("held"), F.lit(0).alias("side"))
    sent = message_readings(spark, folder).withColumn("side", F.lit(1))
    rows = keyed_scan(sent.unionByName(held, allowMissingColumns=True), ["sensor_id"], ["ts", "side"], [Scan("known", "max", "held")])
    return rows.where("side = 1").select("topic", "kafka_partition", "offset", "sensor_id", "ts", "temp",
                                         F.col("known.ts").alias("table_ts"), F.col("known.temp").alias("table_temp"))


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every line and message with its source and position, and either its reading
    or the ``reason`` why it holds none."""
    lines = parse_lines(load(spark, folder, "reading_lines"), "line", ("line_id",))
    lines = lines.withColumn("source", F.lit("reading_lines")).withColumn("value", F.col("line").cast("binary")).drop("line")
    texts = load(spark, folder, "sensor_messages").withColumn("text", utf8_text(F.col("value")))
    sent = parse_lines(texts, "text", ("topic", "kafka_partition", "offset", "value")).drop("text").withColumn("source", F.lit("sensor_messages"))
    valid = (F.col("source") == "reading_lines") | F.coalesce(is_utf8(F.col("value")), F.lit(True))
    return lines.unionByName(sent, allowMissingColumns=True).withColumn(
        "reason", F.when(~valid, "encoding").when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~F.col("ts").between(0, LAST_SECOND), "timestamp"))


def daily_feed_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One clean report per sensor and day from raw files and the raw topic:
    parsed, ids unified, repeats dropped, summarised.

    Writes three tables to ``out``: ``quarantine`` (rejected records with source,
    position and reason), ``readings`` (distinct readings and how often each came)
    and ``report``, which is returned.
    """
    out = out or new_work_dir(spark, "feed_report")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    records = feed_records(spark, folder)
    written(rejected(records).select("source", "line_id", "topic", "kafka_partition", "offset", "reason", "value"), "quarantine")
    distinct = written(accepted(records).groupBy(unified_id().alias("id"), "ts", "temp").agg(F.count("*").alias("n")), "readings")
    return written(distinct.groupBy("id", utc_day().alias("day")).agg(
        F.count("*").alias("readings"), (F.sum("n") - F.count("*")).alias("repeats"), F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"), F.avg("temp").alias("mean_temp"), F.count_if(F.col("temp") > 30.0).alias("hot")), "report")


TRANSFORM_SENSOR_FILE_SQL = f"""
SELECT seq, sensor_id, ts, temp, CASE WHEN temp >= 30 THEN 'high' ELSE 'low' END AS label,
       b.s AS min_seq, b.ts AS min_ts, b.t AS min_temp
FROM (SELECT *, min({{'t': temp, 's': seq, 'ts': ts}}) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS b
      FROM (SELECT line_id AS seq, id AS sensor_id, ts, CAST(try_cast(temp AS FLOAT) AS DOUBLE) AS temp
            FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL) WHERE isfinite(temp))
"""


def transform_lines(lines: DataFrame, precision: str = "float", strict: bool = False) -> DataFrame:
    """Readings from lines (``seq``, ``line``) in order of ``seq``, labelled high or low,
    each with its sensor's coldest record so far. Temps have single precision unless
    ``precision`` is ``double``. Lines that hold no reading are left out; with
    ``strict`` the first one fails the job."""
    fields = lines.select("seq", "line", split_fields(F.col("line")).alias("f"))
    text = trim_control(F.get("f", 2))
    rows = fields.select("seq", "line", F.get("f", 0).alias("sensor_id"), parse_int64_text(F.get("f", 1)).alias("ts"),
                         F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(precision)).cast("double").alias("temp"))
    whole = F.coalesce(F.col("ts").isNotNull() & finite(), F.lit(False))
    if strict:
        fault = F.concat(F.lit("line "), F.col("seq"), F.lit(" holds no reading: "), F.coalesce("line", F.lit("null")))
        whole = F.when(whole, True).otherwise(F.raise_error(fault).cast("boolean"))
    rows = keyed_scan(rows.where(whole).drop("line"), ["sensor_id"], ["seq"], [Scan("coldest", "min", F.struct("temp", "seq", "ts"))])
    return rows.select("seq", "sensor_id", "ts", "temp", F.when(F.col("temp") >= 30, "high").otherwise("low").alias("label"),
                       F.col("coldest.seq").alias("min_seq"), F.col("coldest.ts").alias("min_ts"), F.col("coldest.temp").alias("min_temp"))


def high_and_low(labelled: DataFrame, out: str) -> DataFrame:
    """Write high and low readings to the folders ``label=high`` and ``label=low`` in
    ``out``, in one pass, and return what they hold."""
    labelled.write.partitionBy("label").parquet(out)
    return labelled.sparkSession.read.schema(labelled.schema).parquet(out).select(labelled.columns)


def transform_sensor_file(spark: SparkSession, folder: str, precision: str = "float", strict: bool = False) -> DataFrame:
    """Reading lines in order of receipt as :func:`transform_lines` gives them, high and
    low ones delivered to separate outputs."""
    lines = load(spark, folder, "reading_lines").select(F.col("line_id").alias("seq"), "line")
    return high_and_low(transform_lines(lines, precision, strict), new_work_dir(spark, "high_and_low"))


PROCESS_SIDE_OUTPUTS_SQL = """
SELECT 'invalid' AS output, seq, sensor_id, ts, NULL::DOUBLE AS temp FROM readings WHERE temp IS NULL OR isnan(temp)
UNION ALL
SELECT CASE WHEN temp > 30.0 THEN 'main' ELSE 'low' END, seq, sensor_id, ts, temp FROM readings WHERE NOT isnan(temp)
UNION ALL
SELECT 'untimed', seq, sensor_id, NULL, NULL FROM readings WHERE ts IS NULL
"""

READING_OUTPUTS = {
    "main": "sensor_id string, ts long, temp double", "low": "sensor_id string, ts long, temp double",
    "invalid": "sensor_id string, ts long", "untimed": "sensor_id string",
}


def route_reading(row: dict):
    """Hot readings to the main output; the others, and faulty ones, to side outputs."""
    if row["temp"] is None or row["temp"] != row["temp"]:
        yield "invalid", (row["sensor_id"], row["ts"])
    else:
        yield "main" if row["temp"] > 30.0 else "low", (row["sensor_id"], row["ts"], row["temp"])
    if row["ts"] is None:
        yield "untimed", (row["sensor_id"],)


def process_side_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """All records that :func:`route_reading` sends, with the output they went to."""
    sent = process_to_outputs(readings(spark, folder).select("seq", "sensor_id", "ts", "temp"), route_reading, READING_OUTPUTS, ["seq"])

    def field(name: str) -> Column:
        return F.coalesce(*[F.col(o)[name] for o, columns in READING_OUTPUTS.items() if f"{name} " in columns]).alias(name)

    return sent.select("output", "seq", field("sensor_id"), field("ts"), field("temp"))
