"""Classes of near-duplicate documents by order MinHash.

A text is read as five-word shingles, each labelled with how often it has
occurred before. For each of several hash functions the sketch keeps the least
shingles in the order in which they stand in the text, so texts agree on a
sketch only if they share shingles in the same order. Documents that agree on
one are compared: a banded alignment accepts pairs that differ by few edits, and
the share of common shingles decides the others, such as moved paragraphs.

A crowd that agrees on a sketch, for example because of a shared passage, is
first compared only in part. If that leaves it in several classes, its documents
are joined on their rarest shingles, of which similar texts share at least one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.llm.hashing import Ranges, mix, word_names
from tempest.llm.tables import stored

SHINGLE = 5
SIMILARITY = 0.8
#: One odd factor per hash function: names are hashes, which a factor reorders.
FUNCTIONS = mix(np.arange(14, dtype=np.uint64), 21) | np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Names of all runs of five words; a shorter text is one shingle."""
    return mix(Ranges(words).windows(min(SHINGLE, len(words)))) if len(words) else words


def labelled(names: np.ndarray) -> np.ndarray:
    """Names that also tell the first, second, ... occurrence of a shingle apart."""
    order = np.argsort(names, kind="stable")
    ordered = names[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    if new.all():
        return names
    nth = np.arange(len(names)) - np.maximum.accumulate(np.where(new, np.arange(len(names)), 0))
    out = names.copy()
    out[order] += nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return out


def sketch(words: np.ndarray) -> np.ndarray:
    """One name per hash function for its two least shingles in text order."""
    names = labelled(shingles(words))
    values = names * FUNCTIONS[:, None]
    rows = np.arange(len(FUNCTIONS))
    least = values.argmin(axis=1)
    values[rows, least] = np.iinfo(np.uint64).max
    second = values.argmin(axis=1)
    first, last = names[np.minimum(least, second)], names[np.maximum(least, second)]
    return mix(first * np.uint64(3) + mix(last, 1) + FUNCTIONS).view(np.int64)


def aligned(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether at most ``most`` words must be inserted, left out or replaced to
    turn one text into the other. Only diagonals within that distance are read."""
    n, m = len(a), len(b)
    if abs(n - m) > most:
        return False
    breaks: dict[int, np.ndarray] = {}

    def slide(i: int, k: int) -> int:
        """From word ``i`` of ``a`` along diagonal ``k`` to the first difference."""
        if k not in breaks:
            low, high = max(0, -k), min(n, m - k)
            breaks[k] = np.r_[np.flatnonzero(a[low:high] != b[low + k: high + k]) + low, high]
        at = breaks[k]
        return max(i, int(at[min(np.searchsorted(at, i), len(at) - 1)]))

    reach = {0: slide(0, 0)}
    for edits in range(most + 1):
        if reach.get(m - n, -1) >= n:
            return True
        further = {}
        for k in range(-edits - 1, edits + 2):
            i = max(reach.get(k, -2) + 1, reach.get(k - 1, -2), reach.get(k + 1, -2) + 1)
            i = min(i, n, m - k)
            if i >= max(0, -k):
                further[k] = slide(i, k)
        reach = further
    return False


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two texts, as word hashes, share enough of their shingles."""
    size = min(len(a), len(b)) - SHINGLE + 1
    # an edit changes at most five shingles of either text
    few = int(size * (1 - SIMILARITY) / (SHINGLE * (1 + SIMILARITY)))
    if size > 0 and aligned(a, b, few):
        return True
    x, y = np.unique(shingles(a)), np.unique(shingles(b))
    common = len(np.intersect1d(x, y, assume_unique=True))
    return common >= SIMILARITY * (len(x) + len(y) - common)


def named(text: str | None) -> np.ndarray:
    """The words of a text as names."""
    return word_names((text or "").encode("utf-8", "replace"))


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, the digest of its words and its sketches; texts without words are left out."""
    @F.pandas_udf("whole long, check long, n int, sketches array<long>")
    def read(texts: pd.Series) -> pd.DataFrame:
        import xxhash

        rows = []
        for text in texts:
            words = named(text)
            digest = xxhash.xxh3_128_digest(words.tobytes())
            whole = (int.from_bytes(digest[i: i + 8], "little", signed=True) for i in (0, 8))
            rows.append((*whole, len(words), sketch(words) if len(words) else FUNCTIONS[:0].view(np.int64)))
        return pd.DataFrame(rows, columns=["whole", "check", "n", "sketches"])

    # nondeterministic, else Spark reads every text a second time for the condition on n
    read = read.asNondeterministic()
    return docs.where("doc_id IS NOT NULL").select("doc_id", read("text").alias("s")).select("doc_id", "s.*").where("n > 0")


def candidates(heads: DataFrame) -> DataFrame:
    """Pairs (a < b) to compare. Among documents that agree on a sketch, each is
    paired with the smallest id and with the one before it in the order of the
    next two sketches. That order puts near duplicates side by side even in a crowd
    that merely shares a passage. A group of any size gives at most two pairs per
    document."""
    def sketch_after(by: int) -> Column:
        return F.get("sketches", (F.col("band") + by) % F.size("sketches"))

    agreed = (heads.select("doc_id", "sketches", F.posexplode("sketches").alias("band", "name"))
              .select("doc_id", "band", "name", sketch_after(1).alias("second"), sketch_after(2).alias("third")))
    shared = agreed.groupBy("band", "name").agg(F.min("doc_id").alias("least"), F.count("*").alias("size")).where("size > 1")
    crowd = agreed.join(shared.drop("size"), ["band", "name"])

    def before(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for rows in batches:
            if last is not None:
                rows = pd.concat([last, rows], ignore_index=True)
            same = (rows.band.shift() == rows.band) & (rows.name_.shift() == rows.name_)
            pairs = pd.DataFrame({"a": rows.doc_id.shift(fill_value=0)[same], "b": rows.doc_id[same]})
            yield pairs
            last = rows.tail(1)

    # ranges over all of these columns split even a group that holds most documents
    order = ["band", "name_", "second", "third", "doc_id"]
    chain = (crowd.withColumnRenamed("name", "name_").select(order)
             .repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInPandas(before, "a long, b long"))
    star = crowd.where("doc_id > least").select(F.col("least").alias("a"), F.col("doc_id").alias("b"))
    return star.union(chain.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).where("a < b").distinct()


def undecided(heads: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc_id`` and ``class`` of the documents that agree on a sketch with
    documents of other classes and were not compared with all of them."""
    held = (heads.join(classes, heads.doc_id == classes.node, "left")
             .select("doc_id", F.coalesce("least", "doc_id").alias("class"), F.posexplode("sketches").alias("band", "name")))
    mixed = (held.groupBy("band", "name").agg(F.count("*").alias("size"), F.min("class").alias("low"), F.max("class").alias("high"))
             .where("size > 2 AND low < high").select("band", "name"))
    return held.join(mixed, ["band", "name"]).select("doc_id", "class").distinct()


def rare_shingles(texts: DataFrame) -> DataFrame:
    """The rarest shingles of each text, as ``token`` with the number ``n`` of its
    shingles and how many of them (``rest``) are not rarer than this one.

    Texts are similar only if the first shingle that they share, in an order that
    is the same for all, leaves enough others behind it. Any order gives all
    pairs; rare shingles first gives few others. Shingles of one text alone come
    first and pair it with none, so they are only counted.
    """
    @F.pandas_udf("array<long>")
    def distinct(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingles(named(text))).view(np.int64) for text in texts], dtype=object)

    held = stored(texts.select("doc_id", "class", distinct("text").alias("tokens")), "shingles")
    rows = held.select("doc_id", "class", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    counts = rows.groupBy("token").agg(F.count("*").alias("texts")).where("texts > 1")
    # one row per text again: as many entries as it has shingles
    shared = (rows.join(counts, "token").groupBy("doc_id", "class", "n")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "token"))).alias("tokens"))
              .withColumn("alone", F.col("n") - F.size("tokens")))
    first = F.floor(F.col("n") * (1 - SIMILARITY) + 1e-6).cast("int") + 1 - F.col("alone")
    return (shared.where(first > 0).select("doc_id", "class", "n", "alone", F.posexplode(F.slice("tokens", F.lit(1), first)).alias("at", "t"))
            .select("t.token", "doc_id", "class", "n", (F.col("n") - F.col("alone") - F.col("at")).alias("rest")))


def pairs_across(rare: DataFrame) -> DataFrame:
    """Pairs (a < b) of different classes that can be similar by :func:`rare_shingles`."""
    # of two classes at most one is the largest that holds a shingle, so one side leaves it out
    tokens = (rare.groupBy("token", "class").agg(F.count("*").alias("size"))
              .groupBy("token").agg(F.max_by("class", F.struct("size", "class")).alias("largest"), F.count("*").alias("classes"))
              .where("classes > 1").drop("classes"))
    met = stored(rare.join(tokens, "token"), "rare-shingles")
    x, y = met.where("class <> largest").alias("x"), met.alias("y")
    enough = F.least("x.rest", "y.rest") * (1 + SIMILARITY) >= (F.col("x.n") + F.col("y.n")) * SIMILARITY - 1e-6
    return (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.class") != F.col("y.class")) & enough)
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose texts are similar."""
    @F.pandas_udf("boolean")
    def alike(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([similar(named(x), named(y)) for x, y in zip(one, other)], dtype=bool)

    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    texts = ends.join(docs.select("doc_id", "text"), "doc_id")
    both = texts.groupBy("a", "b").agg(F.max(F.when(F.col("doc_id") == F.col("a"), F.col("text"))).alias("x"),
                                       F.max(F.when(F.col("doc_id") == F.col("b"), F.col("text"))).alias("y"))
    return both.where(alike("x", "y")).select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """Connected components: ``node`` and ``least``, the smallest node that it is linked to.

    Every round joins each node's neighbours to the smallest of them, first the
    greater ones, then the smaller ones, until each component is a star. The
    number of rounds grows with the logarithm of a component's size.
    """
    def joined(pairs: DataFrame, keep: Column) -> DataFrame:
        """From (u, v): each kept v and u itself, linked to the least of u and its v."""
        least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        return pairs.where(keep).join(least, "u").select("u", "v", "m")

    edges = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    known = None
    while True:
        both = edges.union(edges.select("v", "u"))
        greater = joined(both, F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        smaller = joined(greater, F.lit(True))
        edges = stored(smaller.select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(smaller.select("u", F.col("m").alias("v"))).where("u > v").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == known:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("least"))
        known = state


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``class_id`` is the smallest id among the documents
    that it is linked to, directly or through others.

    Texts with the same words are one text from the start. Null and empty texts
    and documents with a null id are in no class with others.
    """
    read = stored(sketches(docs), "sketches")
    words = ["whole", "check", "n"]
    heads = read.groupBy(*words).agg(F.min(F.struct("doc_id", "sketches")).alias("head"))
    pairs = candidates(heads.select("head.doc_id", "head.sketches"))
    linked = components(links(docs, pairs))
    crowds = stored(undecided(heads.select("head.doc_id", "head.sketches"), linked), "crowds")
    if not crowds.isEmpty():
        rare = stored(rare_shingles(docs.select("doc_id", "text").join(crowds, "doc_id")), "rare-shingles")
        found = links(docs, pairs_across(rare))
        linked = components(found.union(linked.select(F.col("least").alias("a"), F.col("node").alias("b"))))
    heads = heads.select(*words, F.col("head.doc_id").alias("node")).join(linked, "node", "left")
    classes = (read.select("doc_id", *words).join(heads, words)
               .select("doc_id", F.coalesce("least", "node").alias("class_id")).distinct())
    return docs.select("doc_id").join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, without those whose class holds a smaller id."""
    later = near_duplicates(docs).where("class_id < doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
