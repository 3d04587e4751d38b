"""Sinks write what their readers read back, refuse what they cannot hold,
and replays leave them unchanged."""

import functools
import json
import os
import random
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from tempest.operators.changelog import UpdatingResultError
from tempest.plans import ingest, outputs
from tempest.sinks.files import CsvTable
from tempest.sinks.keyvalue import latest_hash_fields, write_hash
from tempest.sinks.relational import changes_query, exact_text, merge_statement, merge_upsert, table_ddl
from tempest.sinks.search import bulk_index, reading_documents
from tempest.sources.tables import read_table
from tempest.plans.readings import ID_TEMP


def test_csv_table_round_trip_keeps_odd_ids(spark, scratch):
    # made-up ids with spaces, commas, quotes and an empty string
    rows = [(" a", 6.0), ("b ", 1e7), ("c,d", float("nan")), ('e"f', -0.0), ("", 35.8), (" g", 0.1)]
    df = spark.createDataFrame(rows, "id string, temp double")
    t = CsvTable(spark, os.path.join(scratch, "t"), ID_TEMP)
    t.insert(df)
    t.insert(df)
    back = sorted((r.id, repr(r.temp)) for r in t.read().collect())
    assert back == sorted((i, repr(v)) for i, v in rows)
    text = "".join(open(os.path.join(scratch, "t", f)).read()
                   for f in os.listdir(os.path.join(scratch, "t")) if f.endswith(".csv"))
    assert "6.0" in text and "NaN" in text


def test_csv_table_refuses_updating_results(spark, scratch):
    t = CsvTable(spark, os.path.join(scratch, "t"), ID_TEMP)
    with pytest.raises(UpdatingResultError):
        t.insert(spark.createDataFrame([("a", 1.0)], "id string, temp double"), changelog="retract")


def test_topic_values_decode_like_python(spark, small):
    got = {(r.kafka_partition, r.offset): r.value for r in ingest.ingest_sensor_topic(spark, small).collect()}
    raw = read_table(spark, small, "sensor_messages").collect()
    assert len(got) == len(raw)
    for r in raw:
        assert got[(r.kafka_partition, r.offset)] == bytes(r.value).decode("utf-8", "replace")


class FakeHash:
    """A made-up stand-in for a key-value client: each client appends its
    writes as JSON lines to its own file in a shared folder."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

    def hset(self, name, mapping):
        with open(self.path, "a") as f:
            f.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

    def close(self):
        pass


def replay_hash(folder, calls_before=None):
    store = {}
    for fn in sorted(os.listdir(folder), key=lambda f: os.path.getmtime(os.path.join(folder, f))):
        for line in open(os.path.join(folder, fn)):
            c = json.loads(line)
            store.setdefault(c["name"], {}).update(c["mapping"])
    return store


def test_hash_write_is_idempotent(spark, small, scratch):
    readings = read_table(spark, small, "readings").filter("temp IS NOT NULL AND NOT isnan(temp)")
    folder = os.path.join(scratch, "hash")
    os.makedirs(folder)
    write_hash(latest_hash_fields(readings), "temp", functools.partial(FakeHash, folder))
    once = replay_hash(folder)["temp"]
    cut = readings.approxQuantile("seq", [0.5], 0.0)[0]
    write_hash(latest_hash_fields(readings.filter(F.col("seq") > cut)), "temp",
               functools.partial(FakeHash, folder))
    assert replay_hash(folder)["temp"] == once
    assert once == {r.field: r.value for r in outputs.latest_temp_hash(spark, small).collect()}


class FakeIndex:
    """A made-up stand-in for a search client, writing bulk actions to files."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

    def bulk(self, index, actions):
        with open(self.path, "a") as f:
            for action in actions:
                f.write(json.dumps([index, *action]) + "\n")

    def close(self):
        pass


def test_bulk_index_with_ids_survives_replay(spark, small, scratch):
    r = read_table(spark, small, "readings").filter("ts IS NOT NULL AND temp IS NOT NULL")
    folder = os.path.join(scratch, "index")
    os.makedirs(folder)
    docs = reading_documents(r, with_doc_id="seq")
    bulk_index(docs, "readings", functools.partial(FakeIndex, folder))
    bulk_index(docs, "readings", functools.partial(FakeIndex, folder))
    index = {}
    for fn in os.listdir(folder):
        for line in open(os.path.join(folder, fn)):
            i, doc_id, doc = json.loads(line)
            index[(i, doc_id)] = json.loads(doc)
    assert len(index) == r.count()
    assert all(set(d) == {"id", "temp", "ts"} and all(isinstance(v, str) for v in d.values())
               for d in index.values())


def test_upsert_merge(spark, small):
    store = read_table(spark, small, "temp_store")
    merged = outputs.upsert_latest_temp(spark, small)
    latest = {r.sensor_id: r.temp for r in outputs.latest_temps(spark, small).collect()}
    before = {r.sensor_id: (r.temp, r.updated_at) for r in store.collect()}
    rows = merged.collect()
    assert len(rows) == len({r.sensor_id for r in rows})
    assert {r.sensor_id for r in rows} == set(before) | set(latest)
    for r in rows:
        if r.sensor_id in latest:
            assert r.temp == latest[r.sensor_id]
        else:
            assert (r.temp, r.updated_at) == before[r.sensor_id]
    again = merge_upsert(merged, outputs.latest_temps(spark, small), "sensor_id")
    assert sorted((r.sensor_id, r.temp) for r in again.collect()) == sorted((r.sensor_id, r.temp) for r in rows)


def test_key_width_fits_longest_id(spark):
    from tempest.sinks.relational import key_width
    df = spark.createDataFrame([("a",), ("x" * 75,)], "id string")
    assert key_width(df, "id") == 75
    assert key_width(df.limit(1), "id") == 30


def test_sql_text():
    assert 'PRIMARY KEY ("id")' in table_ddl("counts", {"id": "VARCHAR(64) NOT NULL", "cnt": "BIGINT"}, ["id"])
    m = merge_statement("counts", "counts_staging", ["id"], ["cnt"])
    assert m.startswith('MERGE INTO "counts" t USING "counts_staging" s ON t."id" = s."id"')


def test_mysql_keys_compare_exactly():
    ddl = table_ddl("t", {"id": f"{exact_text(30, mysql=True)} NOT NULL"}, ["id"], mysql=True)
    assert ddl == "CREATE TABLE IF NOT EXISTS `t` (`id` VARBINARY(120) NOT NULL, PRIMARY KEY (`id`))"
    assert changes_query("t", "s", ["id"], "temp", mysql=True) == (
        "SELECT s.`id`, CASE WHEN t.`id` IS NULL THEN 'insert' ELSE 'update' END AS `change`, t.`temp` AS `old`, s.`temp` AS `new` "
        "FROM `s` s LEFT JOIN `t` t ON t.`id` = CAST(s.`id` AS BINARY) WHERE t.`id` IS NULL OR NOT (t.`temp` <=> s.`temp`)")


def test_changes_query_runs():
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT * FROM (VALUES ('A', 1.0), ('b', 2.0), ('n', NULL), ('m', NULL)) v(id, temp)")
    con.execute("CREATE TABLE s AS SELECT * FROM (VALUES ('A', 1.0), ('a', 1.0), ('a ', 1.0), ('b', 3.0), ('n', NULL), ('m', 4.0)) v(id, temp)")
    assert sorted(con.execute(changes_query("t", "s", ["id"], "temp")).fetchall(), key=str) == [
        ("a ", "insert", None, 1), ("a", "insert", None, 1), ("b", "update", 2, 3), ("m", "update", None, 4)]


def test_csv_table_leaves_existing_files_alone(spark, scratch):
    path = os.path.join(scratch, "existing")
    os.makedirs(path)
    with open(os.path.join(path, "keep.csv"), "w") as f:
        f.write("x,1.0\n")
    t = CsvTable(spark, path, ID_TEMP)
    with pytest.raises(Exception):
        t.insert(spark.createDataFrame([("a", 1.0)], "id string, temp double"))
    assert os.path.exists(os.path.join(path, "keep.csv"))


def test_count_table_ddl_fits_every_id(spark, data_root):
    odd = os.path.join(data_root, "odd")
    ddl = outputs.count_table_ddl(spark, odd)
    longest = read_table(spark, odd, "readings").agg(F.max(F.length("sensor_id"))).first()[0]
    assert f"VARCHAR({max(30, longest)}) NOT NULL" in ddl and 'PRIMARY KEY ("id")' in ddl


def test_store_jobs_write_what_the_jobs_return(spark, small, scratch):
    h, i, c = (os.path.join(scratch, n) for n in ("h", "i", "c"))
    for d in (h, i, c):
        os.makedirs(d)
    outputs.write_latest_temp_hash(spark, small, functools.partial(FakeHash, h))
    assert replay_hash(h)["temp"] == {r.field: r.value for r in outputs.latest_temp_hash(spark, small).collect()}
    outputs.upsert_count_documents(spark, small, functools.partial(FakeIndex, c))
    outputs.upsert_count_documents(spark, small, functools.partial(FakeIndex, c))
    updates = [json.loads(line) for fn in os.listdir(c) for line in open(os.path.join(c, fn))]
    assert len(updates) == 2 * read_table(spark, small, "readings").count()
    random.Random(1).shuffle(updates)
    docs, versions = {}, {}
    for _, doc_id, doc, version in updates:  # as an index with external versions takes them
        if version > versions.get(doc_id, -1):
            docs[doc_id], versions[doc_id] = json.loads(doc), version
    assert docs == {r.id: {"id": r.id, "cnt": r.cnt} for r in outputs.count_upsert_index(spark, small).collect()}
    outputs.index_readings(spark, small, functools.partial(FakeIndex, i))
    n = sum(1 for fn in os.listdir(i) for _ in open(os.path.join(i, fn)))
    assert n == outputs.index_reading_documents(spark, small).count()
