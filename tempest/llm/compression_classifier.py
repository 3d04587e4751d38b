"""A text quality classifier made of two compression dictionaries.

One zstandard dictionary is trained on texts labelled good and one on texts
labelled bad. A text resembles the class whose dictionary makes it smaller: the
difference of its two compressed sizes, relative to its length, is turned into
a probability by a logistic curve fitted on labelled texts that trained neither
dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL = 3
#: Texts are compressed in parts of this many bytes, so that the dictionaries
#: matter as much at the end of a long text as at its beginning.
PART = 4096


def compressors(dictionaries: tuple[bytes, ...]) -> list:
    import zstandard

    made = []
    for data in dictionaries:
        shared = zstandard.ZstdCompressionDict(data)
        shared.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=shared, write_content_size=False, write_dict_id=False))
    return made


def signals(texts: list[str | None], packers: list) -> np.ndarray:
    """Per text the normalised difference of the compressed sizes, how well the
    text compresses at all, and a constant. Nothing else about a text is used."""
    rows = np.zeros((len(texts), 4))
    for row, text in zip(rows, texts):
        raw = (text or "").encode("utf-8", "replace")
        parts = [raw[i: i + PART] for i in range(0, len(raw), PART)] or [raw]
        bad, good = (sum(len(p.compress(part)) for part in parts) for p in packers)
        row[:] = (bad - good) / (len(raw) + 50), (bad - good) / max(bad, good), min(bad, good) / (len(raw) + 50), 1
    return rows


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 50) -> np.ndarray:
    """Weights of a logistic curve by Newton's method, both classes weighing the same."""
    share = np.where(y == 1, (y == 1).mean(), (y == 0).mean())
    weight, w = 0.5 / np.maximum(share, 1e-9), np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + ridge * w
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


@dataclass(frozen=True)
class QualityModel:
    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]

    def scores(self, texts: list[str | None], packers: list | None = None) -> np.ndarray:
        x = signals(texts, packers or compressors(self.dictionaries))
        return 1 / (1 + np.exp(-np.clip(x @ np.array(self.weights), -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, longest: int) -> dict[int, list[str]]:
    """At most ``per_class`` different texts of each label, none longer than
    ``longest`` bytes, chosen by a hash of the document id.

    Twice as many ids are drawn as texts are wanted, since some texts are too
    long, repeated or missing. The ids are bounded by the parameter, so they are
    broadcast and the texts are not shuffled.
    """
    drawn = [labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * per_class)
             for label in (0, 1)]
    texts = (docs.select("doc_id", "text").where(F.octet_length("text").between(1, longest))
             .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id"))
    rows = texts.groupBy("text").agg(F.max("label").alias("label"), F.min(F.xxhash64("doc_id")).alias("pick"))
    return {label: [r.text for r in rows.where(F.col("label") == label).orderBy("pick", "text").limit(per_class).collect()]
            for label in (0, 1)}


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 2500, longest: int = 16_000,
        dictionary_bytes: int = 110_000) -> QualityModel:
    """Fit the classifier on the texts of ``docs`` that ``labels`` (doc_id, label) marks 0 or 1.

    The driver gets a sample of fixed size (:func:`labelled_sample`). Half of it
    trains the dictionaries, the other half the curve. With fewer than four texts
    of either label nothing can be learnt, and every text scores 0.5.
    """
    import zstandard

    samples = labelled_sample(docs, labels, per_class, longest)
    if min(map(len, samples.values())) < 4:
        return QualityModel((b" " * 64, b" " * 64), (0.0,) * 4)
    dictionaries = []
    for label in (0, 1):
        parts = [raw[i: i + 2000] for text in samples[label][::2] for raw in [text.encode()] for i in range(0, len(raw), 2000)]
        size = min(dictionary_bytes, max(1024, sum(map(len, parts)) // 8))
        try:
            dictionaries.append(zstandard.train_dictionary(size, parts).as_bytes())
        except zstandard.ZstdError:  # too little text to train on: the texts themselves serve
            dictionaries.append(b"".join(parts)[-size:])
    rest = [(t, label) for label in (0, 1) for t in samples[label][1::2]]
    x = signals([t for t, _ in rest], compressors(tuple(dictionaries)))
    weights = fit_logistic(x, np.array([label for _, label in rest]))
    return QualityModel(tuple(dictionaries), tuple(map(float, weights)))


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """The probability that ``text`` is good. Null counts as empty text, and
    empty text gets the score that its size signals give, like any other."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        packers = compressors(shared.value.dictionaries)
        for texts in batches:
            yield pd.Series(shared.value.scores(list(texts), packers))

    return score(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, fixed by a checksum of their id, never trains."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out; score them all.

    Labels that are null or neither 0 nor 1 teach nothing.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out())
             .groupBy("doc_id").agg(F.max("quality").alias("label")))
    model = fit(docs, known)
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
