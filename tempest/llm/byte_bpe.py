"""Byte-level BPE encoding and decoding on a sentencepiece model.

The vocabulary is a list of byte strings by rank. It is written as a
sentencepiece BPE model: every byte becomes a printable letter, every piece
scores minus its rank, and normalisation changes nothing, so sentencepiece
merges the pair of lowest rank first. Each pre-token is encoded by itself.
Decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.llm.tables import tokenizer_file
from tempest.llm.token_counts import byte_letters

#: How texts are split before encoding; no token crosses a match.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a Python worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Texts whose words are held in memory together.
TEXTS_AT_ONCE = 200

#: Field numbers and values of sentencepiece's model format.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE, UNKNOWN = 1, 2, 3, 2
MODEL_TYPE, BPE, UNK_ID, BOS_ID, EOS_ID, PAD_ID = 3, 2, 40, 41, 42, 43
ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 3, 4, 5


def read_ranks(vocabulary: bytes) -> list[bytes]:
    """The tokens of a ``.tiktoken`` file by rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


def varint(value: int) -> bytes:
    out = bytearray()
    value &= (1 << 64) - 1
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def number(field: int, value: int) -> bytes:
    return varint(field << 3) + varint(value)


def block(field: int, content: bytes) -> bytes:
    return varint(field << 3 | 2) + varint(len(content)) + content


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """``tokens`` as a serialised model; piece ids are ranks, the last piece is the unknown one."""
    letters = byte_letters()
    pieces = [block(PIECES, block(PIECE_TEXT, token.decode("latin-1").translate(letters).encode())
                    + varint(PIECE_SCORE << 3 | 5) + struct.pack("<f", -rank)) for rank, token in enumerate(tokens)]
    pieces.append(block(PIECES, block(PIECE_TEXT, b"<unk>") + number(PIECE_TYPE, UNKNOWN)))
    trainer = number(MODEL_TYPE, BPE) + number(UNK_ID, len(tokens)) + b"".join(number(i, -1) for i in (BOS_ID, EOS_ID, PAD_ID))
    normalizer = b"".join(number(i, 0) for i in (ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES))
    return b"".join(pieces) + block(TRAINER, trainer) + block(NORMALIZER, block(1, b"identity") + normalizer)


class ByteBpe(dict):
    """Encodes and decodes texts. As a dict it maps a word with the space before
    it to its ids, as the bytes of 32-bit integers."""

    def __init__(self, vocabulary: bytes):
        import regex
        import sentencepiece

        self.tokens = read_ranks(vocabulary)
        self.encode_letters = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens)).encode
        self.split = regex.compile(PATTERN).findall
        # a single space before a visible character always begins a match, so
        # texts without other spaces can be encoded word by word
        self.odd_space = regex.compile(r" (?=\s|$)").search
        self.letters = byte_letters()

    def words(self, text: str) -> list[str]:
        if self.odd_space(text) or "\0" in text:
            return self.split(text)
        return text.replace(" ", "\0 ").split("\0")

    def learn(self, words: set[str]) -> None:
        """Encode the matches in new words, all in one call of the library."""
        new = [w for w in words if w not in self]
        if not new:
            return
        matches = [self.split(w) for w in new]
        letters = [m if m.isascii() and m.isalnum() else m.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
                   for m in chain.from_iterable(matches)]
        ids = self.encode_letters(letters, num_threads=1)
        flat = np.fromiter(chain.from_iterable(ids), np.int32).tobytes()
        ends = np.cumsum([0, *map(len, ids)])[np.cumsum([0, *map(len, matches)])] * 4
        self.update((w, flat[i:j]) for w, i, j in zip(new, ends.tolist(), ends[1:].tolist()))

    def encode_all(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of whole texts; none for null or empty ones."""
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            split = [self.words(t or "") for t in texts[i: i + TEXTS_AT_ONCE]]
            if len(self) > REMEMBERED:
                self.clear()
            self.learn(set().union(*split))
            for words in split:
                yield np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_encoders: dict[bytes, ByteBpe] = {}


def encoder(vocabulary: bytes) -> ByteBpe:
    """The Python worker's encoder, kept from task to task without the words it remembers."""
    if vocabulary not in _encoders:
        _encoders.clear()
        _encoders[vocabulary] = ByteBpe(vocabulary)
    return _encoders[vocabulary]


def encode_text(docs: DataFrame, vocabulary: bytes, text: str = "text") -> Column:
    """``ids``, the ids of ``text``, and ``decoded``, the bytes that they stand for.
    Both are empty for null and empty texts.

    One step does both, so that a task keeps only one encoder in memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("ids array<int>, decoded binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = encoder(shared.value)
        try:
            for texts in batches:
                # the results of a whole batch take several times its memory
                for i in range(0, len(texts), TEXTS_AT_ONCE):
                    ids = list(bpe.encode_all(list(texts[i: i + TEXTS_AT_ONCE])))
                    yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": [bpe.decode(x.tolist()) for x in ids]})
        finally:
            bpe.clear()  # the worker goes on to other tasks, which need the memory

    return encode(F.col(text))


def decode_ids(docs: DataFrame, vocabulary: bytes, ids: str = "ids") -> Column:
    """The bytes that an array of ids stands for; null ids stand for none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = read_ranks(shared.value)
        for lists in batches:
            yield pd.Series([b"" if x is None else b"".join(map(tokens.__getitem__, x.tolist())) for x in lists])

    return decode(F.col(ids))


def round_trip(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Per document the number of ids, a digest of the ids and one of the decoded
    bytes. Repeated rows give repeated results; columns other than ``doc_id`` are left out."""
    encoded = docs.select("doc_id", encode_text(docs, vocabulary).alias("e")).select("doc_id", "e.*")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``intact``: whether the ids decode to the text."""
    both = docs.select("doc_id", "text", encode_text(docs, vocabulary).alias("e")).select("doc_id", "text", "e.*")
    return both.select("doc_id", "ids", F.size("ids").alias("n_tokens"),
                       (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("intact"))


def multilingual_vocabulary(folder: str | None = None) -> bytes:
    return tokenizer_file("byte_bpe_multi_50k.tiktoken", folder)
