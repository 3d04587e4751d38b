"""Text files in order of arrival, and tables that change together."""

import os

import pytest
from pyspark.errors import PySparkException

from tempest.plans import deliveries, monitoring, words
from tempest.sources.lines import read_text_files
from tempest.sources.tables import read_table
from tempest.streaming.commits import CommittedTables

#: Fourteen readings with the coldest one of their sensor so far.
READINGS = """sensor_1,1547718199,35.8
sensor_6,1547718201,15.4
sensor_7,1547718202,6.7
sensor_10,1547718205,38.1
sensor_1,1547718213,6
sensor_1,1547718215,16
sensor_1,1547718285,28
sensor_1,1547718218,13
sensor_1,1547718288,18
sensor_1,1547718219,13
sensor_1,1547718303,13
sensor_6,1547718208,25.4
sensor_7,1547718212,2.7
sensor_10,1547718215,40.1"""
COLDEST = [1, 2, 3, 4, 5, 5, 5, 5, 5, 5, 5, 2, 13, 4]


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of 64 bytes."""
    for name in ("maxPartitionBytes", "openCostInBytes"):
        spark.conf.set(f"spark.sql.files.{name}", "64")
    yield
    for name in ("maxPartitionBytes", "openCostInBytes"):
        spark.conf.unset(f"spark.sql.files.{name}")


def test_a_file_read_in_parts_keeps_its_order(spark, scratch, small_parts):
    with open(f"{scratch}/sensor.txt", "w") as f:
        f.write(READINGS)
    assert spark.read.text(f"{scratch}/sensor.txt").rdd.getNumPartitions() > 2
    lines = read_text_files(spark, f"{scratch}/sensor.txt")
    rows = sorted(monitoring.transform_lines(lines, precision="double", strict=True).collect())
    assert [(r.seq, r.min_seq) for r in rows] == list(enumerate(COLDEST, 1))
    assert [r.label for r in rows] == ["high" if i in (1, 4, 14) else "low" for i in range(1, 15)]


def test_an_index_of_split_files_names_exact_lines(spark, scratch, small_parts):
    os.makedirs(f"{scratch}/in")
    texts = {"a.txt": "the cat  the\n\n   \ncat\tnap é\n" * 20, "b.txt": "The cat\n" + "x " * 200 + "\ncat"}
    want = {}
    for name, text in texts.items():
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write(text)
        for number, line in enumerate(text.split("\n"), 1):
            for word in filter(None, line.split(" ")):
                want.setdefault((word, name), []).append(number)
    found = words.index_text_files(spark, f"{scratch}/in", f"{scratch}/index").collect()
    assert {(r.word, os.path.basename(r.file_name)): (r.cnt, r.line_nos) for r in found} == {k: (len(v), sorted(set(v))) for k, v in want.items()}


def test_strict_parsing_fails_the_job(spark):
    lines = spark.createDataFrame([(1, "a,1,2.5"), (2, "a,x,2.5")], "seq long, line string")
    assert [r.seq for r in monitoring.transform_lines(lines).collect()] == [1]
    with pytest.raises(PySparkException, match="line 2 holds no reading"):
        monitoring.transform_lines(lines, strict=True).collect()


def test_streamed_files_are_numbered_across_batches(spark, scratch, small_parts):
    want = []
    os.makedirs(f"{scratch}/in")
    for n, files in enumerate((["b", "a"], ["c"])):
        for name in files:
            with open(f"{scratch}/in/{name}.txt", "w") as f:
                f.write("\n".join(f"{name} {i}" for i in range(40)))
        want += [f"{name} {i}" for name in sorted(files) for i in range(40)]
        found = deliveries.stream_numbered_lines(spark, f"{scratch}/in", f"{scratch}/out").orderBy("seq").collect()
        assert [(r.seq, r.line) for r in found] == list(enumerate(want, 1))
        assert all(r.line_no == int(r.line.split()[1]) + 1 for r in found)


def test_a_stop_between_two_tables_leaves_no_gap_and_no_repeat(spark, small, scratch, monkeypatch):
    lines = read_table(spark, small, "reading_lines").repartition(4)
    lines.write.parquet(f"{scratch}/in")
    for i, name in enumerate(n for n in sorted(os.listdir(f"{scratch}/in")) if n.startswith("part")):
        os.rename(f"{scratch}/in/{name}", f"{scratch}/in/reading_lines-{i}.parquet")
    split = deliveries.sorted_lines

    def stopped(rows):
        parts = split(rows)
        return parts | {"rejected": parts["rejected"].selectExpr("raise_error('stopped') AS x")}

    monkeypatch.setattr(deliveries, "sorted_lines", stopped)
    with pytest.raises(Exception, match="stopped"):
        deliveries.load_deliveries(spark, f"{scratch}/in", f"{scratch}/out", 1)
    assert os.listdir(f"{scratch}/out/high")  # written, but not committed
    assert CommittedTables(spark, f"{scratch}/out").read("high", deliveries.DELIVERED["high"]).count() == 0

    monkeypatch.setattr(deliveries, "sorted_lines", split)
    tables = deliveries.load_deliveries(spark, f"{scratch}/in", f"{scratch}/out", 1)
    ids = [r.line_id for name, schema in deliveries.DELIVERED.items() for r in tables.read(name, schema).collect()]
    assert sorted(ids) == sorted(r.line_id for r in lines.collect())
    tables.write(0, {"high": spark.range(1)})  # a batch that is committed stays as it is
    assert tables.manifest().where("batch = 0").count() == 3
