"""Word jobs over text lines: tokens, exact and running counts, top words,
distinct words per file and a full-text index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempest.operators import words as Wd
from tempest.plans.common import load
from tempest.session import apply_runtime_conf, new_work_dir
from tempest.sources.lines import read_text_files

#: Tokens of each line with the trailing-empty rule, as a SQL list.
_TOKENS_SQL = """(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END)"""

TOKENIZE_LINES_SQL = f"""
SELECT line_id, CAST(generate_subscripts(_t, 1) - 1 AS INTEGER) AS pos, unnest(_t) AS token
FROM (SELECT line_id, {_TOKENS_SQL} AS _t FROM text_lines)
"""


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line with its 0-based position."""
    return Wd.tokenize(load(spark, folder, "text_lines"))


BATCH_WORD_COUNT_SQL = f"""
SELECT token AS word, count(*) AS cnt FROM ({TOKENIZE_LINES_SQL}) GROUP BY token
"""


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """How often each space-separated word occurs over all lines."""
    return Wd.word_counts(load(spark, folder, "text_lines"))


def write_word_counts(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> str:
    """Write the word counts as a Parquet table at ``out`` (an existing table is
    refused unless ``mode="overwrite"`` is asked for)."""
    batch_word_count(spark, folder).write.mode(mode).parquet(out)
    return out


STREAM_WORD_COUNT_SQL = f"""
SELECT line_id, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS cnt
FROM ({TOKENIZE_LINES_SQL})
"""


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per word, one output per token in (line, position) order."""
    return Wd.running_word_counts(load(spark, folder, "text_lines"))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent words with their counts."""
    return Wd.top_words(load(spark, folder, "text_lines"), 100)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words per source file."""
    return Wd.distinct_words_per_file(load(spark, folder, "text_lines"))


WORD_POSTINGS_SQL = """
SELECT word, file_name, count(*) AS cnt, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT file_name, line_no, unnest(string_split(line, ' ')) AS word FROM text_lines) WHERE word <> '' GROUP BY 1, 2
"""


def _written_index(lines: DataFrame, out: str) -> DataFrame:
    index = Wd.postings(lines)
    index.write.parquet(out)
    return lines.sparkSession.read.schema(index.schema).parquet(out)


def word_postings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """For each word and file, how often and on which lines the word occurs, written
    to ``out`` as the table of a full-text index."""
    return _written_index(load(spark, folder, "text_lines"), out or new_work_dir(spark, "word-index"))


def index_text_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """The same index over text files on disk. Their lines are numbered exactly, also
    where a large file is read in parts."""
    apply_runtime_conf(spark)
    return _written_index(read_text_files(spark, path), out)
