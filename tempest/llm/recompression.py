"""Removing long passages that earlier documents already hold.

Texts are compressed in rounds that give pairs of neighbouring symbols one
name. A pair is named if its left symbol is of one kind and its right symbol of
the other, which a hash of the symbol decides. Names are hashes of what they
stand for. So the inside of a passage gets the same names wherever it stands,
and only symbols at its edges can differ, by three words at most after two
rounds. Repeats of one word stay single symbols: a name that held the length of
the run would depend on words outside of a passage.

Phrases of such symbols mark the texts, one in each stretch. Phrases found in
several documents reveal where long repeats can be. There, every window of
words is compared by its fingerprint with all others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.hashing import Ranges, frames, mix, sliding, texts_together
from tempest.llm.tables import stored

WINDOW = 50
ROUNDS = 2
#: Words that a passage can lose at either edge, and the widest symbol.
EDGE, WIDEST = 2 ** ROUNDS - 1, 2 ** ROUNDS
WHOLE = -1


def compress(symbols: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Names of the symbols after ``rounds`` of naming pairs, and where they start.
    A 0 ends a text and is in no pair."""
    starts = np.arange(len(symbols))
    for number in range(rounds):
        right = mix(symbols, number) >> np.uint64(63) == 1
        inside = symbols != 0
        pair = np.flatnonzero(~right[:-1] & right[1:] & inside[:-1] & inside[1:])
        named = symbols.copy()
        named[pair] = mix(symbols[pair] * np.uint64(3) + mix(symbols[pair + 1], 7), number)
        keep = np.ones(len(symbols), bool)
        keep[pair + 1] = False
        symbols, starts = named[keep], starts[keep]
    return symbols, starts


def phrase_words(window: int) -> int:
    """How many words a phrase has at least."""
    return (window - 2 * EDGE) * 2 // 5


def marks(words: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases that mark a text: their names, and the first and last word at which
    the same phrase starts in one stretch.

    Two texts that share ``window`` consecutive words share a mark in them. Several
    texts can be marked at once, with a 0 between them.
    """
    size = len(words)
    phrase = phrase_words(window)
    stretch = window - 2 * EDGE - phrase - WIDEST
    none = np.zeros(0, np.int64)
    if size < window:
        return none.astype(np.uint64), none, none
    symbols, starts = compress(words)
    apart = np.flatnonzero(words == 0)
    text_end = np.r_[apart, size][np.searchsorted(apart, starts)]
    first = np.flatnonzero(starts + phrase <= text_end)
    names = mix(Ranges(symbols)(first, np.searchsorted(starts, starts[first] + phrase)))
    value = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    value[starts[first]] = names
    value[apart] = 0  # the least of a stretch that would reach into the next text
    least = sliding(value, stretch)
    edge = np.zeros(stretch - 1, np.uint64)
    chosen = sliding(np.concatenate([edge, least, edge]), stretch, np.maximum)
    at = np.flatnonzero((value == chosen[: size]) & (value != np.iinfo(np.uint64).max) & (value != 0))
    if not len(at):
        return none.astype(np.uint64), none, none
    name, text = value[at], np.searchsorted(apart, at)
    new = np.flatnonzero(np.r_[True, (name[1:] != name[:-1]) | (np.diff(at) > stretch) | (np.diff(text) > 0)])
    return name[new], at[new], at[np.r_[new[1:] - 1, len(at) - 1]]


def windows_near(size: int, first: np.ndarray, last: np.ndarray, begin: np.ndarray, end: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that can hold a phrase starting from ``first`` to
    ``last``, each in the text from ``begin`` to ``end`` among ``size`` words."""
    behind = np.maximum(end - window + 1, begin)
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, np.clip(first + phrase_words(window) - window, begin, behind), 1)
    np.add.at(edge, np.clip(last + 1, begin, behind), -1)
    return np.flatnonzero(np.cumsum(edge) > 0)


def long_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document the windows of ``window`` words that also start in a document
    with a smaller id: ``doc_id``, ``starts`` (word positions), ``copy`` (true if
    the whole text is that of a smaller id; ``starts`` is then empty).

    Documents without such windows are left out, as are those with a null id.
    """
    texts = docs.select("doc_id", "text")

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                ids = batch.doc_id.to_numpy()
                for part, words, begin in texts_together(batch.text):
                    long = np.diff(begin) > window  # each text is followed by a 0
                    whole = mix(Ranges(words)(begin[:-1], begin[1:] - 1), 99)[long]
                    name, first, last = marks(words, window)
                    text = np.searchsorted(begin, first, "right") - 1
                    name, first, last, text = (x[long[text]] for x in (name, first - begin[text], last - begin[text], text))
                    none = np.full(len(whole), WHOLE)
                    yield (np.r_[ids[part][long], ids[part][text]], np.r_[whole, name].view(np.int64),
                           np.r_[none, first].astype(np.int32), np.r_[none, last].astype(np.int32))

        yield from frames(rows(), ("doc_id", "mark", "first", "last"))

    found = stored(texts.where("doc_id IS NOT NULL").mapInPandas(mark, "doc_id long, mark long, first int, last int"), "marks")
    # written, so that what follows is a join of two plain tables: Spark splits a
    # frequent mark or window over many tasks only there
    shared = stored(found.groupBy("mark").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                    .where("least < most").select("mark", "least"), "frequent-marks")
    near = stored(
        found.join(shared, "mark").groupBy("doc_id")
        .agg(F.max((F.col("first") == WHOLE) & (F.col("doc_id") > F.col("least"))).alias("copy"),
             F.flatten(F.collect_list(F.when(F.col("first") != WHOLE, F.array("first", "last")))).alias("spans")), "shared-marks")
    # the texts are read twice below; written, only those with shared marks are shuffled, and once
    held = stored(texts.join(near.where("NOT copy AND size(spans) > 0").select("doc_id", "spans"), "doc_id"), "marked-texts")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                ids, spans = batch.doc_id.to_numpy(), batch.spans.to_numpy()
                for part, words, begin in texts_together(batch.text):
                    text = np.repeat(np.arange(len(begin) - 1), [len(s) // 2 for s in spans[part]])
                    first, last = np.concatenate(spans[part]).reshape(-1, 2).T + begin[text]
                    at = windows_near(len(words), first, last, begin[text], begin[text + 1] - 1, window)
                    name = Ranges(words).windows(window)[at]
                    check = Ranges(mix(words, 5)).windows(window)[at] >> np.uint64(33)
                    text = np.searchsorted(begin, at, "right") - 1
                    yield ids[part][text], (at - begin[text]).astype(np.int32), mix(name).view(np.int64), check.astype(np.int32)

        yield from frames(rows(), ("doc_id", "start", "name", "check"))

    compared = held.mapInPandas(compare, "doc_id long, start int, name long, check int")
    earliest = stored(compared.groupBy("name", "check").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                      .where("least < most").select("name", "check", "least"), "repeated-windows")
    later = (compared.join(earliest, ["name", "check"]).where("doc_id > least")
             .groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.lit(False).alias("copy")))
    copies = near.where("copy").select("doc_id", F.expr("CAST(array() AS array<int>)").alias("starts"), "copy")
    return later.union(copies)


def kept_words(size: int, starts: np.ndarray | None, copy: bool | None, window: int = WINDOW) -> np.ndarray:
    """Which of ``size`` words stay once the windows at ``starts`` are removed."""
    if copy:
        return np.zeros(size, bool)
    edge = np.zeros(size + 1, np.int64)
    if starts is not None and len(starts):
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + window, -1)
    return np.cumsum(edge)[:size] == 0


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document ``n_words``, ``n_removed`` and ``kept``, the words that stay,
    joined by one space.

    The copy with the smallest id stays whole. Null and empty texts have no words.
    Rows that share an id are one document and must have the same text.
    """
    found = docs.select("doc_id", "text").join(long_repeats(docs, window), "doc_id", "left")

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def keep(texts: pd.Series, starts: pd.Series, copies: pd.Series) -> pd.DataFrame:
        rows = []
        for text, at, copy in zip(texts, starts, copies):
            words = (text or "").encode("utf-8", "replace").split()
            stay = words
            if at is not None:
                stay = [w for w, k in zip(words, kept_words(len(words), at, copy, window)) if k]
            rows.append((len(words), len(words) - len(stay), b" ".join(stay).decode("utf-8")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return found.select("doc_id", keep("text", "starts", "copy").alias("k")).select("doc_id", "k.*")


def cut_text(text: str, stay: np.ndarray) -> str:
    """``text`` without the words that do not stay, each with the space after it."""
    parts = re.findall(rb"[^ \t-\r]+[ \t-\r]*", text.encode("utf-8", "replace"))
    return b"".join(part for part, keep in zip(parts, stay) if keep).rstrip().decode("utf-8")


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text`` and ``n_chars`` counted
    anew. Texts without repeats are unchanged; documents left without words go."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, copies: pd.Series) -> pd.Series:
        return pd.Series([None if at is None else cut_text(text, kept_words(len(text.encode("utf-8", "replace").split()), at, copy, window))
                          for text, at, copy in zip(texts, starts, copies)], dtype=object)

    # nondeterministic, else Spark cuts every text a second time for the condition on the result
    cut = cut.asNondeterministic()
    found = docs.select("doc_id", F.struct("*").alias("doc")).join(long_repeats(docs, window), "doc_id", "left")
    changed = F.col("starts").isNotNull()
    # texts that stay as they are need not pass through Python
    text = found.select("doc", changed.alias("changed"), cut(F.when(changed, F.col("doc.text")), "starts", "copy").alias("cut"))
    new = F.when(F.col("changed"), F.col("cut")).otherwise(F.col("doc.text"))
    return (text.where("NOT changed OR cut <> ''")
            .select(F.col("doc").withField("text", new).withField("n_chars", F.char_length(new).cast("long")).alias("doc"))
            .select("doc.*"))
