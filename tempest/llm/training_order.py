"""Token sequences written in the order in which training reads them.

Tokenised documents follow each other in sequences of fixed length. A keyed Feistel
network permutes the numbers of all sequences: walking its cycles keeps every
number below the number of sequences, so each sequence gets one slot and each
slot one sequence, without a sort key per row or a shuffle buffer. Rows are
then range-partitioned by slot. A shard holds a fixed number of slots of equal
size, so a reader finds any slot by arithmetic and can stop and go on anywhere.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.byte_bpe import PATTERN, TEXTS_AT_ONCE, read_ranks
from tempest.session import new_work_dir

ROUNDS = 4
RECORDS = "pieces array<struct<doc_id: long, skipped: long, at: int, n: int>>, n_tokens int, record binary"
SHARD_NAME = re.compile(r"shard-(\d{8,})\.bin")
#: Up to this many files, their starts (a name and a number each) go to every task.
BROADCAST_FILES = 100_000


def mix(values: np.ndarray, key: int) -> np.ndarray:
    """A keyed 64-bit mixing function."""
    x = values.astype(np.uint64) + np.uint64(key & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def slots(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` under the permutation of 0 to ``size`` - 1 that ``key`` names."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for i in range(ROUNDS):
            left, right = right, left ^ (mix(right, key * ROUNDS + i) & low)
        return left << half | right

    out = permute(numbers.astype(np.uint64))
    while (outside := np.flatnonzero(out >= size)).size:
        out[outside] = permute(out[outside])
    return out.astype(np.int64)


class Packer:
    """Lays documents one after the other into records of ``length`` ids."""

    def __init__(self, length: int, end: int):
        self.length, self.end = length, end
        self.ids, self.docs = np.zeros(0, np.uint16), pa.array([], pa.int64())
        self.skipped = self.sizes = np.zeros(0, np.int64)

    def add(self, docs: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
        """Takes documents and gives the records that they fill. What is left waits."""
        self.docs = pa.concat_arrays([self.docs, docs])
        self.skipped = np.r_[self.skipped, np.zeros(len(ids), np.int64)]
        self.sizes = np.r_[self.sizes, np.fromiter(map(len, ids), np.int64, len(ids))]
        self.ids = np.concatenate([self.ids, *ids])
        return self.records(len(self.ids) // self.length)

    def rest(self) -> pa.RecordBatch:
        """What is left, filled up with end marks."""
        n = -(-len(self.ids) // self.length)
        self.ids = np.pad(self.ids, (0, n * self.length - len(self.ids)), constant_values=self.end)
        return self.records(n)

    def records(self, n: int) -> pa.RecordBatch:
        starts, used = np.cumsum(self.sizes) - self.sizes, int(self.sizes.sum())
        edges = np.arange(n + 1) * self.length
        at = np.union1d(starts, edges[edges < used])
        doc = np.searchsorted(starts, at, side="right") - 1
        skipped, sizes = self.skipped[doc] + at - starts[doc], np.diff(at, append=used)
        cuts = np.searchsorted(at, edges)
        docs, done = self.docs.take(pa.array(doc)), cuts[-1]
        pieces = pa.StructArray.from_arrays([docs[:done], *map(pa.array, (skipped[:done], (at % self.length)[:done].astype(np.int32), sizes[:done].astype(np.int32)))],
                                            ["doc_id", "skipped", "at", "n"])
        filled = self.ids[: n * self.length].tobytes()
        records = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((edges * 2).astype(np.int32)), pa.py_buffer(filled)])
        out = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pieces),
                                          pa.array(np.diff(np.minimum(edges, used)).astype(np.int32)), records], ["pieces", "n_tokens", "record"])
        self.ids, self.docs, self.skipped, self.sizes = self.ids[n * self.length:], docs[done:], skipped[done:], sizes[done:]
        return out


def sequences(docs: DataFrame, vocabulary: bytes, length: int) -> DataFrame:
    """All texts as tokens with an end mark after each, in records of ``length`` 16-bit
    ids. The end mark is the first free id; it also fills the last record of a task."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        tokens = read_ranks(shared.value)
        encode = tiktoken.Encoding("records", pat_str=PATTERN, special_tokens={}, mergeable_ranks={t: i for i, t in enumerate(tokens)}).encode_ordinary
        packer = Packer(length, len(tokens))
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                yield packer.add(part.column("doc_id"), [np.array([*encode(text or ""), len(tokens)], np.uint16) for text in part.column("text").to_pylist()])
        yield packer.rest()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, RECORDS)


def arranged(docs: DataFrame, vocabulary: bytes, length: int = 512, shard_slots: int = 4096, seed: int = 1) -> DataFrame:
    """All sequences dealt to their shards, one partition for each range of slots that is a ``shard``.

    The records that a task has for a shard travel as one compressed block, which
    :func:`training_order` and :func:`written_records` open. The sequences are written
    once to the shared work folder, where their file and row number them the same way
    however often a task is repeated.
    """
    if len(vocabulary.splitlines()) > 65_535:
        raise ValueError("records hold 16-bit ids; this vocabulary has more")
    spark = docs.sparkSession
    path = new_work_dir(spark, "sequences")
    sequences(docs, vocabulary, length).write.options(**{"compression": "zstd", "parquet.enable.dictionary": "false"}).parquet(path)
    stored = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    # one row per written file: a small table, however large the files are
    files = sorted((r.file, r.n) for r in stored.groupBy("file").agg(F.count("*").alias("n")).collect())
    starts, total = [], 0
    for file, n in files:
        starts.append((file, total))
        total += n
    first = spark.createDataFrame(starts, "file string, start long")
    if len(starts) <= BROADCAST_FILES:  # else an ordinary join shuffles the sequences once more
        first = F.broadcast(first)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            slot = slots(rows["number"].to_numpy(), total, seed)
            rows = rows.drop(["number"]).append_column("slot", pa.array(slot)).append_column("position", pa.array(slot % shard_slots * 2 * length))
            shard = slot // shard_slots
            order = np.argsort(shard, kind="stable")
            rows, shard = rows.take(order), shard[order]
            cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
            yield pa.RecordBatch.from_pydict({"shard": shard[cuts[:-1]].astype(np.int32), "block": [packed(rows[i:j]) for i, j in zip(cuts, cuts[1:])]})

    shards = max(1, -(-total // shard_slots))
    numbered = stored.join(first, "file").select((F.col("start") + F.col("row")).alias("number"), "pieces", "n_tokens", "record")
    return (numbered.mapInArrow(deal, "shard int, block binary").repartitionById(shards, F.col("shard"))
            .withMetadata("shard", {"shards": shards}))


def packed(rows: pa.Table) -> bytes:
    """Rows as one compressed block."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
        stream.write_table(rows)
    return out.getvalue().to_pybytes()


def opened(shard: pa.Table) -> pa.Table:
    """All records of a shard's blocks, by slot."""
    rows = pa.concat_tables(pa.ipc.open_stream(block.as_buffer()).read_all() for block in shard["block"]).sort_by("slot")
    rows = rows.append_column("shard", pa.array(np.full(len(rows), shard["shard"][0].as_py(), np.int32)))
    return rows.select(["slot", "shard", "position", "pieces", "n_tokens", "record"])


def training_order(sequences: DataFrame) -> DataFrame:
    """The records of :func:`arranged` with their ``slot``, sorted by it.

    ``shard`` and ``position`` (in bytes) say where a record stands in the
    shards. ``pieces`` tells which documents it holds: ``n`` tokens of ``doc_id`` from
    place ``at`` on, after ``skipped`` tokens in earlier records. ``n_tokens`` counts
    them all. Null and empty texts are an end mark alone; repeated rows are written
    as often as they stand.
    """
    # a shard has a fixed number of slots, so a group has a fixed size
    return sequences.groupBy("shard").applyInArrow(opened, f"slot long, shard int, position long, {RECORDS}")


def write_shard(folder: str, number: int, data: bytes) -> None:
    """Write one shard, unless it already holds ``data``."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder)
    name = f"{path}/shard-{number:08d}.bin"
    if store.get_file_info(name).size == len(data):
        with store.open_input_stream(name) as old:
            if old.read() == data:
                return
    store.create_dir(path, recursive=True)
    with store.open_output_stream(partial := f"{name}.{uuid.uuid4().hex}") as out:
        out.write(data)
    store.move(partial, name)


def written_records(sequences: DataFrame, folder: str) -> DataFrame:
    """The same as :func:`training_order`, with each record written to ``shard-<number>.bin``
    in ``folder``, a URI that all executors reach, when the result is computed.

    A shard that already holds these bytes is left alone, so a run that was stopped
    goes on where it ended; one of another order, seed or corpus is replaced. A
    shard is written under another name and renamed. Nothing is removed, so a folder
    with shards beyond the last one of these is refused.
    """
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder)
    shards = sequences.schema["shard"].metadata["shards"]
    names = (f.base_name for f in store.get_file_info(fs.FileSelector(path, allow_not_found=True)))
    if beyond := [n for n in names if (m := SHARD_NAME.fullmatch(n)) and int(m[1]) >= shards]:
        raise FileExistsError(f"{folder} holds {len(beyond)} shards of a longer run, such as {min(beyond)}")

    def write(shard: pa.Table) -> pa.Table:
        rows = opened(shard)
        write_shard(folder, rows["shard"][0].as_py(), b"".join(rows["record"].to_pylist()))
        return rows

    return sequences.groupBy("shard").applyInArrow(write, training_order(sequences).schema)


def write_shards(sequences: DataFrame, folder: str) -> DataFrame:
    """Write the shards as :func:`written_records` does. Returns shard, records, bytes."""
    return (written_records(sequences, folder).groupBy("shard")
            .agg(F.count("*").alias("n_records"), F.sum(F.octet_length("record")).alias("n_bytes")))
