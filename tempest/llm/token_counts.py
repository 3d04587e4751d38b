"""Token counts by byte-pair merging, without producing token ids.

A word starts as a linked list of symbols. A heap holds every adjacent pair
that the vocabulary can merge, lowest rank first. Popping a pair joins its two
symbols and queues the pairs that the joined symbol forms with its neighbours.
The number of tokens is the number of initial symbols minus the merges made.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.tables import tokenizer_file

#: Words whose counts a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
#: Longer words are counted each time, so that memory stays bounded.
LONGEST_REMEMBERED = 64


class Merges:
    """The merges of a vocabulary, by rank: which pair they join, and into what."""

    def __init__(self, pairs: list[tuple[str, str]]):
        names: dict[str, int] = {}
        self.symbol = lambda text: names.setdefault(text, len(names))
        self.rank, self.joined = {}, []
        for rank, (left, right) in enumerate(pairs):
            self.rank.setdefault(self.symbol(left) << 32 | self.symbol(right), rank)
            self.joined.append(self.symbol(left + right))

    def count(self, symbols: list[str]) -> int:
        """Symbols left after merging the lowest-ranked adjacent pair, leftmost
        first, until no adjacent pair has a rank."""
        size = left = len(symbols)
        chain = [*map(self.symbol, symbols)]
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        rank_of = self.rank.get
        ranks = [rank_of(a << 32 | b) for a, b in zip(chain, chain[1:])]
        ranks.append(None)  # the last symbol has no right neighbour
        heap = [rank << 32 | i for i, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            first = heapq.heappop(heap)
            rank, i = first >> 32, first & 0xFFFFFFFF
            if ranks[i] != rank:
                continue  # one of the two symbols has been merged since
            left -= 1
            gone = after[i]
            chain[i], ranks[gone] = self.joined[rank], None
            right = after[i] = after[gone]
            if right < size:
                before[right] = i
                rank = ranks[i] = rank_of(chain[i] << 32 | chain[right])
                if rank is not None:
                    heapq.heappush(heap, rank << 32 | i)
            else:
                ranks[i] = None
            i, right = before[i], i
            if i >= 0:
                rank = ranks[i] = rank_of(chain[i] << 32 | chain[right])
                if rank is not None:
                    heapq.heappush(heap, rank << 32 | i)
        return left


#: Text that normalisation only lower-cases: printable ASCII and the letters of Latin-1.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TokenCounter(dict):
    """Maps a run of non-blank text to its number of tokens, for a vocabulary
    in the JSON format of the ``tokenizers`` library whose pre-tokens never
    hold white space. The library normalises and splits; merging is done here.
    """

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(vocabulary.decode("utf-8"))
        spec = json.loads(vocabulary)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        self.merges = Merges([m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        pattern = next((p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if "pattern" in p), "")
        # the same pattern for plain text, where the engine's own classes are fast
        self.plain_split = re.compile(pattern.replace(r"[\p{L}]", "[a-zß-öø-ÿ]").replace(r"[\p{N}]", "[0-9]")
                                      .replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9")).findall
        self.letters = byte_letters()
        self.pieces: dict[str, int] = {}
        self.earlier: dict[str, int] = {}

    def split_letters(self, part: str) -> list[str]:
        """Pre-tokens of normalised ``part``, in byte letters."""
        if PLAIN.fullmatch(part):
            pieces = self.plain_split(part.lower())
            return pieces if part.isascii() else [
                p if p.isascii() else p.encode().decode("latin-1").translate(self.letters) for p in pieces]
        return [p for p, _ in self.split(self.normalize(part))]

    def count_piece(self, piece: str) -> int:
        known = self.pieces.get(piece)
        if known is None:
            known = self.merges.count([*piece[:-1], piece[-1] + self.word_end])
            if len(piece) <= LONGEST_REMEMBERED:
                if len(self.pieces) >= REMEMBERED_WORDS:
                    self.pieces.clear()
                self.pieces[piece] = known
        return known

    def __missing__(self, chunk: str) -> int:
        if chunk in self.earlier:
            found = self[chunk] = self.earlier[chunk]
            return found
        parts, found = [chunk], 0
        if self.special and self.special.search(chunk):
            parts, found = self.special.split(chunk), len(self.special.findall(chunk))
        for part in parts:
            if part:
                found += sum(map(self.count_piece, self.split_letters(part)))
        if len(chunk) <= LONGEST_REMEMBERED:
            self[chunk] = found
        return found

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; none for null or empty text."""
        if not text:
            return 0
        if len(self) >= REMEMBERED_WORDS:  # what stays in use is copied back
            self.earlier = dict(self)
            self.clear()
        # str.split also cuts at four control characters that are no white
        # space to the vocabulary's patterns
        chunks = re.split(r"[^\S\x1c-\x1f]+", text) if re.search("[\x1c-\x1f]", text) else text.split()
        return sum(map(self.__getitem__, chunks))


_counters: dict[bytes, TokenCounter] = {}


def _counter(vocabulary: bytes) -> TokenCounter:
    """The worker's counter, kept from task to task."""
    if vocabulary not in _counters:
        _counters.clear()
        _counters[vocabulary] = TokenCounter(vocabulary)
    return _counters[vocabulary]


def count_tokens(docs: DataFrame, vocabulary: bytes, text: str = "text"):
    """A column with the number of tokens of ``text``.

    Null and empty texts have no tokens. Nothing is shuffled: each text is
    counted where it is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return tokens(F.col(text))


def token_lengths(docs: DataFrame, vocabulary: bytes, limit: int = 2048) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens and whether they exceed ``limit``.

    Other columns of ``docs`` are left out. Repeated rows give repeated results.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          count_tokens(docs, vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def word_bpe_vocabulary(folder: str | None = None) -> bytes:
    return tokenizer_file("word_bpe_49k.json", folder)
