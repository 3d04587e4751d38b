"""Quality rules as a ledger of bitmasks.

Every rule is measured once per document. The ledger keeps the measurements
and one integer whose bit ``i`` says that rule ``i`` failed. A policy is a mask
of the rules that reject a document, so a new policy, or the effect of leaving
out one rule, needs only bitwise operations on the ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_caps", "n_lines")
SYMBOLS = b"#*$%&|<>"

#: Rules by bit, lowest first: a name and the condition under which a document fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "10 * n_caps > 3 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return mask(*self.rules)


def mask(*rules: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


BASE = Policy("base", ("few_words", "repeated_phrases"))
STANDARD = Policy("standard-1", tuple(RULES))


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` consecutive words found at least twice."""
    if len(words) <= size:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    key = ids[: 1 - size]
    for i in range(1, size):
        # renumbered after each word, so that keys stay small and exact
        key = np.unique(key * len(numbers) + ids[i: len(ids) - size + 1 + i], return_inverse=True)[1]
    again = np.bincount(key)[key] > 1
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[i: len(again) + i] |= again
    return int(covered.sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text; all are 0 for a null or blank one."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()  # bytes are cut at space and \\t to \\r, and nowhere else
    if not words:
        return (0,) * len(MEASURES)
    joined = b"".join(words)
    chars = len(joined) if joined.isascii() else len(joined.decode("utf-8"))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    caps = sum(map(bytes.isupper, words))
    return (len(words), chars, symbols, len(lines) - len(set(lines)), repeated_window_words(words), caps, len(lines))


def measurements(text: str = "text") -> Column:
    """The measurements of a column of texts as one struct."""
    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure_text(t) for t in texts], columns=list(MEASURES), dtype="int64")

    return measured(F.col(text))


def failed_rules() -> Column:
    """The bits of the rules that the measurements of a row fail."""
    return reduce(Column.bitwiseOR, [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0))
                                     for i, rule in enumerate(RULES.values())])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: measurements and ``failed``, the bits of failed rules.
    Each text is read once."""
    return (docs.select("doc_id", measurements().alias("m")).select("doc_id", "m.*")
            .withColumn("failed", failed_rules()))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """For each rule of a policy, the documents it fails, those that only it
    fails, and those the policy would keep without it. One aggregation of bits."""
    hit = F.col("failed").bitwiseAND(F.lit(policy.mask))
    counts = [F.count("*").alias("n"), F.count_if(hit == 0).alias("kept")]
    for rule in policy.rules:
        bit = mask(rule)
        counts += [F.count_if(hit.bitwiseAND(F.lit(bit)) != 0).alias(f"f_{rule}"), F.count_if(hit == bit).alias(f"o_{rule}")]
    rows = ", ".join(f"struct('{r}' AS rule, f_{r} AS n_failed, o_{r} AS n_only, kept + o_{r} AS n_kept_without)"
                     for r in policy.rules)
    return ledger.agg(*counts).select(F.lit(policy.version).alias("policy"), F.expr(f"inline(array({rows}))"))


def judged(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The ledger with ``base_failed`` and the policy's verdict ``kept``.

    A document that fails the base rules is never kept. Null and blank texts
    have no words and fail. Repeated rows are judged one by one.
    """
    return (rule_ledger(docs)
            .withColumn("base_failed", ~passes(BASE))
            .withColumn("kept", ~F.col("base_failed") & passes(policy)))


def passing(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The rows of ``docs``, unchanged, that pass the base rules and ``policy``."""
    measured = docs.select(F.struct("*").alias("doc"), measurements().alias("m")).select("doc", "m.*")
    return measured.withColumn("failed", failed_rules()).where(passes(BASE) & passes(policy)).select("doc.*")
