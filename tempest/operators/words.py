"""Tokens and word counts over text lines.

Tokens are separated by the single space character only: tabs and other
white space stay inside tokens, case is kept and nothing is normalised.
Leading and inner empty tokens are kept and trailing ones dropped; an empty
line gives one empty token and a line of only spaces gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.operators.keyed import CHUNK, Scan, chunk_width, keyed_scan, rows_per_chunk_for, with_chunk
from tempest.operators.stats import approx_distinct

#: Tokens that one task counts at a time.
TOKENS_PER_CHUNK = 500_000


def tokens(line: Column) -> Column:
    """The array of tokens of a line."""
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))


def tokenize(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token with its 0-based position."""
    return df.select(*keep, F.posexplode(tokens(F.col(line))).alias("pos", "token"))


def word_counts(df: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each token over all lines. Partial counts are combined
    before the shuffle, so frequent words cost one record per task."""
    return (df.select(F.explode(tokens(F.col(line))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def running_word_counts(df: DataFrame, line: str = "line", line_id: str = "line_id",
                        rows_per_chunk: int | None = None) -> DataFrame:
    """For each token, in (line, position) order, how often its word has
    occurred so far, itself included.

    Lines are cut into chunks of consecutive ids. Whole lines are shuffled, which are
    much smaller than one row per token, along with how often each word of a chunk
    occurred before it. Each chunk then counts on from there, so the tokens that a task
    sorts are bounded however large the table or frequent a word is.
    """
    t = tokenize(df, line, (line_id,)).withColumnRenamed("token", "word")
    size = min(rows_per_chunk_for(df, rows_per_chunk), TOKENS_PER_CHUNK)
    chunks = chunk_width(t, line_id, size)
    if chunks is None:
        return keyed_scan(t, ["word"], [line_id, "pos"], [Scan("cnt", "count")], split=None).select(line_id, "pos", "word", "cnt")

    def placed(rows: DataFrame) -> DataFrame:
        # lines without an id come first, as in any ascending order
        return with_chunk(rows, line_id, chunks).withColumn(CHUNK, F.coalesce(CHUNK, F.lit(0)))

    earlier = Window.partitionBy("word").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    before = (placed(t).groupBy("word", CHUNK).agg(F.count(F.lit(1)).alias("n"))
              .select(CHUNK, F.array("word").alias("words"), F.sum("n").over(earlier).alias("before")).where("before IS NOT NULL"))
    lines = placed(df.select(line_id, F.col(line).alias("line")))
    # more parts than chunks, so that few chunks meet in one
    both = lines.unionByName(before, allowMissingColumns=True).repartition(4 * len(chunks.splits), CHUNK)
    words = both.select(CHUNK, line_id, "before", F.posexplode(F.coalesce("words", tokens(F.col("line")))).alias("pos", "word"))
    # sorted by word first: the rows of a part nearly all share their chunk, which settles no comparison
    so_far = (Window.partitionBy("word", CHUNK).orderBy(F.col("before").isNull(), line_id, "pos")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (words.withColumn("cnt", F.sum(F.coalesce("before", F.lit(1))).over(so_far))
            .where("before IS NULL").select(line_id, "pos", "word", "cnt"))


def top_words(df: DataFrame, k: int = 100, line: str = "line") -> DataFrame:
    """The ``k`` most frequent words with their counts.

    The counts come from a combining aggregation (exact) and the top ``k`` from
    a distributed top-k, so nothing but ``k`` rows reaches a single task.
    """
    return (word_counts(df, line).withColumnRenamed("cnt", "est_cnt")
            .orderBy(F.col("est_cnt").desc(), F.col("word")).limit(k))


def distinct_words_per_file(df: DataFrame, line: str = "line",
                            file_name: str = "file_name") -> DataFrame:
    """Estimated number of distinct tokens per file, from mergeable sketches."""
    t = df.select(file_name, F.explode_outer(tokens(F.col(line))).alias("_tok"))
    return t.groupBy(file_name).agg(approx_distinct("_tok").alias("est_distinct"))


def postings(df: DataFrame) -> DataFrame:
    """Per word and file, the number of occurrences and the numbers of the lines that
    hold the word, ascending. Empty tokens are no words.

    Each task merges its own lines first, so a frequent word costs one record per
    task and file.
    """
    words = F.filter(F.split("line", " ", -1), lambda w: w != "")
    return (df.select("file_name", "line_no", F.explode(words).alias("word"))
              .groupBy("word", "file_name")
              .agg(F.count(F.lit(1)).alias("cnt"), F.array_sort(F.collect_set("line_no")).alias("line_nos")))
