"""Repeated byte strings by longest previous factors in suffix order.

Sorting all suffixes of a corpus at once is neither needed nor possible. Every
string of the wanted length has a marking byte: the start of its least 64-byte
gram by hash, the same wherever the string stands. The strings that one byte
marks start next to each other and form a segment. Only segments with the same
gram can hold the same strings, so only these are sorted together.

Within such a group, suffixes are sorted by ranks of ever longer prefixes. Suffixes that agree
on the wanted length are neighbours in that order. A position has a longest
previous factor of that length if a smaller position stands before or after it
among these neighbours, and a next factor if a greater one does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.hashing import Ranges, frames, mix, sliding
from tempest.llm.tables import stored

LENGTH = 400
GRAM = 64
#: Long texts are marked in parts of this many strings, so that memory stays bounded.
PART = 1 << 22
#: Bytes of segments that a group of marks should hold.
GROUP_BYTES = 1_500_000

BYTE_HASHES = mix(np.arange(256, dtype=np.uint64), 11)


def segments(raw: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The marks of a text: gram hash, digest of the segment, first and last start
    of the strings that it marks, and the start of the gram."""
    parts = []
    for low in range(0, len(raw) - length + 1, PART):
        part = Ranges(BYTE_HASHES[raw[low: low + PART + length - 1]])
        grams = mix(part.windows(GRAM))
        # hash and position in one number: the leftmost of equal hashes is least
        place = np.uint64((1 << 23) - 1)
        least = sliding(grams & ~place | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
        first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        last = np.r_[first[1:] - 1, len(least) - 1]
        at = (least[first] & place).astype(np.int64)
        digest = mix(part(first, last + length) + (at - first).astype(np.uint64), 3)
        parts.append((grams[at], digest, first + low, last + low, at + low))
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3


def ranked(*parts: np.ndarray) -> np.ndarray:
    """Ranks of tuples; equal tuples share a rank. Later parts are ranks themselves."""
    keys = parts[0]
    for part in parts[1:]:
        keys = keys * (int(part.max(initial=0)) + 1) + part
    order = np.argsort(keys)
    ordered = keys[order]
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
    return out


def ahead(values: np.ndarray, by: int) -> np.ndarray:
    """The value ``by`` positions later, and 0 past the end."""
    out = np.zeros_like(values)
    out[: max(0, len(values) - by)] = values[by:]
    return out


def prefix_ranks(raw: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the suffixes at ``starts`` by their first ``length`` bytes.

    Up to eight bytes are compared as one number. Ranks of longer prefixes are
    made from two or three ranks of shorter ones, as many as fit in 63 bits. Two
    overlapping ones cover ``length``.
    """
    keys, width = raw.astype(np.uint64), 1
    while width < 8 and 2 * width <= length:
        keys = keys << np.uint64(8 * width) | ahead(keys, width)
        width *= 2
    rank = ranked(keys)
    while 2 * width < length:
        times = 3 if 3 * width <= length and len(raw) < 1 << 21 else 2
        rank = ranked(*[ahead(rank, i * width) for i in range(times)])
        width *= times
    return ranked(rank[starts], rank[starts + length - width])


def factors(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a smaller position, and whether a greater one, stands among the
    neighbours in suffix order that agree with each position."""
    order = np.argsort(ranks, kind="stable")  # positions rise among equals
    same = ranks[order][1:] == ranks[order][:-1]
    previous, following = np.zeros(len(ranks), bool), np.zeros(len(ranks), bool)
    previous[order[1:]] = same
    following[order[:-1]] = same
    return previous, following


def runs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    cut = np.flatnonzero(np.diff(at) != 1)
    return at[np.r_[0, cut + 1]], at[np.r_[cut, len(at) - 1]]


def compare_segments(group: pd.DataFrame, length: int, keep_first: bool) -> Iterator[tuple]:
    """Runs of repeated strings in each segment of a group, as offsets from its
    first string. Segments are ordered by where they first stand in the corpus."""
    group = group.sort_values(["gram", "doc_id", "first"], kind="stable")
    sizes = group.piece.str.len().to_numpy()
    raw = np.frombuffer(b"".join(group.piece), np.uint8)
    begin = np.cumsum(np.r_[0, sizes[:-1]])
    strings = sizes - length + 1
    owner = np.repeat(np.arange(len(group)), strings)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    previous, following = factors(prefix_ranks(raw, begin[owner] + offset, length))
    hit = np.flatnonzero(previous if keep_first else previous | following)
    gram, digest = group.gram.to_numpy(), group.digest.to_numpy()
    for part in np.split(hit, np.flatnonzero(np.diff(owner[hit])) + 1) if len(hit) else ():
        low, high = runs(offset[part])
        which = np.full(len(low), owner[part[0]])
        yield gram[which], digest[which], low.astype(np.int32), high.astype(np.int32)


def repeated_strings(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Per document the strings of ``length`` bytes that stand elsewhere too:
    ``doc_id`` and ``spans``, arrays of the first and last start of a run.

    With ``keep_first`` the occurrence with the smallest id and position is not
    listed. Overlapping occurrences within one text count. Documents without
    repeats are left out, as are those with a null id.
    """
    texts = docs.select("doc_id", "text")

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch.doc_id, batch.text):
                    gram, digest, first, last, _ = segments(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8), length)
                    if len(gram):
                        yield (np.full(len(gram), doc_id), gram.view(np.int64), digest.view(np.int64),
                               first.astype(np.int32), last.astype(np.int32))

        yield from frames(rows(), ("doc_id", "gram", "digest", "first", "last"))

    marked = stored(texts.where("doc_id IS NOT NULL")
                    .mapInPandas(mark, "doc_id long, gram long, digest long, first int, last int"), "marks")
    shared = stored(marked.groupBy("gram").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("mixed"))
                    .where("n > 1").select("gram", "mixed"), "shared-grams")
    # equal segments are counted before the shuffle, so a frequent one is a few rows
    kinds = stored(marked.groupBy("gram", "digest")
                   .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("one"))
                   .join(shared, "gram"), "segments")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, wanted in zip(batch.doc_id, batch.text, batch.wanted):
                if wanted is None:
                    continue
                raw = text.encode("utf-8", "replace")
                yield pd.DataFrame([(w["gram"], w["digest"], doc_id, w["first"], raw[w["first"]: w["last"] + length]) for w in wanted],
                                   columns=["gram", "digest", "doc_id", "first", "piece"])

    wanted = (kinds.where("mixed").select("gram", "digest", "one.*").groupBy("doc_id")
              .agg(F.collect_list(F.struct("gram", "digest", "first", "last")).alias("wanted")))
    pieces = (texts.join(wanted, "doc_id", "left")
              .mapInPandas(cut, "gram long, digest long, doc_id long, first int, piece binary"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            held, size = [], 0
            for batch in batches:
                held.append(batch)
                size += batch.piece.str.len().sum()
                if size > GROUP_BYTES:  # the last mark can go on in the next batch
                    group = pd.concat(held)
                    open_ = group.gram == group.gram.iloc[-1]
                    held, size = [group[open_]], group.piece[open_].str.len().sum()
                    if not open_.all():
                        yield from compare_segments(group[~open_], length, keep_first)
            if held:
                yield from compare_segments(pd.concat(held), length, keep_first)

        yield from frames(rows(), ("gram", "digest", "low", "high"))

    partial = (pieces.repartition("gram").sortWithinPartitions("gram")
               .mapInPandas(compare, "gram long, digest long, low int, high int")
               .groupBy("gram", "digest").agg(F.collect_list(F.struct("low", "high")).alias("runs")))
    # in a segment that stands in several places, every string is repeated
    repeated = stored(kinds.join(partial, ["gram", "digest"], "left").where("n > 1 OR runs IS NOT NULL")
                      .select("gram", "digest", "n", "one", "runs"), "repeated-segments")
    found = marked.join(repeated, ["gram", "digest"])
    every = F.col("n") > 1
    if keep_first:
        every &= F.struct("doc_id", "first", "last") != F.col("one")
    spans = F.when(every, F.array(F.struct("first", "last"))).otherwise(
        F.transform("runs", lambda r: F.struct((F.col("first") + r.low).alias("first"), (F.col("first") + r.high).alias("last"))))
    return (found.select("doc_id", spans.alias("spans")).where("spans IS NOT NULL")
            .groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def without_repeated_strings(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes)
    and ``kept``, the bytes that stay.

    Every byte of a repeated string goes; with ``keep_first`` its first occurrence
    stays. Null and empty texts have no bytes. Rows that share an id are one
    document and must have the same text.
    """
    found = docs.select("doc_id", "text").join(repeated_strings(docs, length, keep_first), "doc_id", "left")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def keep(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            raw = (text or "").encode("utf-8", "replace")
            kept, end, n = [], 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in found) if found is not None else ():
                if first > end or not n:
                    kept.append(raw[end: first])
                    n += 1
                end = max(end, last + length)
            kept = b"".join([*kept, raw[end:]])
            rows.append((len(raw), len(raw) - len(kept), n, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return found.select("doc_id", keep("text", "spans").alias("k")).select("doc_id", "k.*")
