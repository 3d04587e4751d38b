"""Finding benchmark passages in documents by multi-pattern search.

All benchmark windows of the same length are searched at once. A shift table
says, for the last two words of the current position, how far the search may
move without missing a window; most positions are never looked at. Where it may
not move, the windows that end in these two words are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
#: Benchmark bytes sent to the tasks at once. A larger benchmark is searched in
#: several blocks.
BLOCK_BYTES = 16_000_000

#: Lower-cases A-Z and blanks every ASCII character that is no letter or digit.
WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class WindowSearch:
    """Searches for windows that all have ``size`` words."""

    def __init__(self, windows: dict[tuple[bytes, ...], set[int]], size: int):
        self.size, self.step = size, max(size - 1, 1)
        self.shift: dict = {}
        self.ending: dict = defaultdict(list)
        for window, items in windows.items():
            for i in range(size - 1) if size > 1 else (0,):
                key, room = window[i: i + 2], size - 2 - i if size > 1 else 0
                self.shift[key] = min(room, self.shift.get(key, self.step))
            self.ending[window[-2:]].append((window, items))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """Start and items of every occurrence, overlapping ones included."""
        size, shift, step = self.size, self.shift.get, self.step
        pairs = list(zip(words, words[1:])) if size > 1 else [(w,) for w in words]
        at, last = max(size - 2, 0), len(pairs)
        while at < last:
            move = shift(pairs[at], step)
            if move:
                at += move
                continue
            start = at - max(size - 2, 0)
            found = tuple(words[start: start + size])
            for window, items in self.ending[pairs[at]]:
                if window == found:
                    yield start, items
            at += 1


class BenchmarkSearch:
    """Searches for every window of ``WINDOW`` consecutive words of the items;
    an item with fewer words is one window."""

    def __init__(self, items: list[tuple[int, str]]):
        by_size: dict[int, dict] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = words_of(text)
            size = min(WINDOW, len(words))
            for i in range(len(words) - size + 1) if size else ():
                by_size[size][tuple(words[i: i + size])].add(item)
        self.searches = [WindowSearch(windows, size) for size, windows in by_size.items()]

    def find(self, text: str | None) -> tuple[int, list[int], list[int]]:
        """Number of words, positions of the hit words, items found."""
        words = words_of(text)
        hit: set[int] = set()
        found: set[int] = set()
        for search in self.searches:
            for start, items in search.occurrences(words):
                hit.update(range(start, start + search.size))
                found |= items
        return len(words), sorted(hit), sorted(found)


def blocks_of(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items, at most ``block_bytes`` of text at a time or one item."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").dropna().distinct().toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def search_column(docs: DataFrame, items: list[tuple[int, str]]) -> Column:
    """What :meth:`BenchmarkSearch.find` finds in ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf("n_words long, hit array<int>, items array<long>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = BenchmarkSearch(shared.value)
        for texts in batches:
            yield pd.DataFrame([index.find(t) for t in texts], columns=["n_words", "hit", "items"])

    return search("text")


def hits(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Column:
    """For each text ``n_words``, the positions ``hit`` of words inside benchmark
    windows, and the ids ``items`` of the items they belong to, as a struct.

    Null and empty texts have no words and no hits; null items are left out.
    Benchmarks are small beside the corpus. One that exceeds ``block_bytes`` is
    searched block by block and the hits are united.
    """
    found = [search_column(docs, block) for block in blocks_of(benchmark, block_bytes)]
    if len(found) == 1:
        return found[0]
    return F.struct(found[0].n_words.alias("n_words"),
                    *[F.array_sort(F.array_distinct(F.flatten(F.array(*[f[part] for f in found])))).alias(part)
                      for part in ("hit", "items")])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the words hit, the items found and their digest."""
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    found = docs.select("doc_id", hits(docs, benchmark).alias("h")).select("doc_id", "h.*")
    return found.select(
        "doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("hit") > 0).alias("contaminated"), "items")


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, that hold no benchmark window."""
    found = docs.select(F.struct("*").alias("doc"), hits(docs, benchmark).alias("h"))
    return found.where(F.size("h.hit") == 0).select("doc.*")
