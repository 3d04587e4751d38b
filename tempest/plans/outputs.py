"""Jobs that keep a per-sensor state in an external store: latest values,
counts, documents and upserted tables. Each returns what the store holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.operators.changelog import final_counts, upsert_count_log
from tempest.plans.common import TEMP_OK_SQL, java_double_text_sql, load, temp_readings
from tempest.sinks.keyvalue import latest_hash_fields, write_hash
from tempest.sinks.relational import exact_text, is_mysql, jdbc_upsert, key_width, merge_upsert, table_ddl
from tempest.sinks.search import bulk_index, reading_documents

LATEST_TEMP_HASH_SQL = f"""
SELECT sensor_id AS field, {java_double_text_sql('arg_max_null(temp, seq)')} AS value
FROM readings WHERE {TEMP_OK_SQL} GROUP BY sensor_id
"""


def latest_temp_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The hash ``temp``: one field per sensor holding its last temp as text."""
    return latest_hash_fields(temp_readings(spark, folder))


def latest_temps(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's temp of its highest-seq reading."""
    return (temp_readings(spark, folder).groupBy("sensor_id")
            .agg(F.max_by("temp", "seq").alias("temp")))


def upsert_latest_temp(spark: SparkSession, folder: str) -> DataFrame:
    """temp_store after upserting each sensor's latest temp: update when the
    sensor has a row, insert otherwise, other rows untouched."""
    store = load(spark, folder, "temp_store")
    return merge_upsert(store, latest_temps(spark, folder), "sensor_id").select(
        "sensor_id", "temp", "updated_at")


INDEX_READING_DOCUMENTS_SQL = f"""
SELECT sensor_id AS id, {java_double_text_sql('temp')} AS temp, CAST(ts AS VARCHAR) AS ts
FROM readings WHERE ts IS NOT NULL AND temp IS NOT NULL
"""


def index_reading_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One string-valued search document per reading."""
    r = load(spark, folder, "readings").filter(F.col("ts").isNotNull() & F.col("temp").isNotNull())
    return reading_documents(r, with_doc_id=None)


SENSOR_COUNTS_SQL = "SELECT sensor_id AS id, count(*) AS cnt FROM readings GROUP BY sensor_id"


def count_upsert_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index's final documents ``{id, cnt}`` keyed by sensor id after one
    upsert per reading."""
    return final_counts(load(spark, folder, "readings"))


def count_jdbc_table(spark: SparkSession, folder: str) -> DataFrame:
    """The relational count table after all readings: one row per sensor id."""
    return final_counts(load(spark, folder, "readings"))


def count_table_ddl(spark: SparkSession, folder: str, table: str = "sensor_counts", mysql: bool = False) -> str:
    """DDL of the count table: ``id`` wide enough for every sensor id (never
    truncated), ``cnt`` a 64-bit count, ``id`` the primary key."""
    width = key_width(load(spark, folder, "readings"), "sensor_id")
    return table_ddl(table, {"id": f"{exact_text(width, mysql)} NOT NULL", "cnt": "BIGINT"}, ["id"], mysql)


def write_counts_jdbc(spark: SparkSession, folder: str, url: str, properties: dict,
                      table: str = "sensor_counts") -> None:
    """Declare the count table over JDBC and upsert the counts into it by id
    (staging table plus one statement), so a replay changes nothing."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        st = conn.createStatement()
        st.executeUpdate(count_table_ddl(spark, folder, table, is_mysql(url)))
        st.close()
    finally:
        conn.close()
    jdbc_upsert(spark, count_jdbc_table(spark, folder), url, table, ["id"], properties)


def write_latest_temp_hash(spark: SparkSession, folder: str, client_factory, hash_name: str = "temp") -> None:
    """Write each sensor's latest temp into the hash ``hash_name``: one field
    per sensor, one write per sensor, idempotent on replay."""
    write_hash(latest_temp_hash(spark, folder), hash_name, client_factory)


def index_readings(spark: SparkSession, folder: str, client_factory, index: str = "sensor") -> None:
    """Bulk index one string-valued document per reading, with the document id
    taken from ``seq`` so that a replay overwrites instead of duplicating."""
    r = load(spark, folder, "readings").filter(F.col("ts").isNotNull() & F.col("temp").isNotNull())
    bulk_index(reading_documents(r, with_doc_id="seq"), index, client_factory)


def upsert_count_documents(spark: SparkSession, folder: str, client_factory, index: str = "sensor_counts") -> None:
    """One update of a sensor's ``{id, cnt}`` document for every reading, versioned by
    the reading's ``seq``: a replay or another order ends at the same counts."""
    updates = upsert_count_log(load(spark, folder, "readings")).withColumn("doc_id", F.col("id"))
    bulk_index(updates, index, client_factory, doc_id="doc_id", version="seq")


def write_latest_temps_jdbc(spark: SparkSession, folder: str, url: str, properties: dict, table: str = "temp_store") -> DataFrame:
    """Bring a table of latest temps up to date over JDBC and return what changed:
    ``sensor_id``, ``change`` (insert or update), ``old_temp`` and ``new_temp``."""
    changes = jdbc_upsert(spark, latest_temps(spark, folder), url, table, ["sensor_id"], properties, report="temp")
    return changes.select("sensor_id", "change", F.col("old").alias("old_temp"), F.col("new").alias("new_temp"))
