"""Corpus jobs ``(spark, folder) -> DataFrame`` over whole tables.

Each runs one operator with its production settings and returns one row per
document, page or sequence. Digests stand for texts and lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm import byte_bpe, compression_classifier, decontamination, html_text, lexical_search, order_minhash, quality_rules, recompression, suffix_repeats, token_counts, training_order, vector_search, whitening
from tempest.llm.tables import read_corpus, stored
from tempest.session import new_work_dir


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 2048 tokens."""
    return token_counts.token_lengths(read_corpus(spark, folder, "documents"), token_counts.word_bpe_vocabulary())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    return quality_rules.judged(read_corpus(spark, folder, "documents"))


def quality_rule_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """For each quality rule, the documents it fails, those that only it fails, and those
    kept without it. The ledger of failed rules is written once and read for this."""
    ledger = stored(quality_rules.rule_ledger(read_corpus(spark, folder, "documents")), "rule-ledger")
    return quality_rules.ablation(ledger)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document, learnt from two thirds of the labels."""
    return compression_classifier.score_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage, and the items found."""
    return decontamination.contamination(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to ids and decoded again, as digests."""
    return byte_bpe.round_trip(read_corpus(spark, folder, "documents"), byte_bpe.multilingual_vocabulary())


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in fixed-size token records in training order, written as shards."""
    arranged = training_order.arranged(read_corpus(spark, folder, "documents"), byte_bpe.multilingual_vocabulary())
    return training_order.written_records(arranged, new_work_dir(spark, "shards"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    text = html_text.extract_text()
    return (read_corpus(spark, folder, "pages").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word passages that smaller ids already hold."""
    kept = recompression.without_repeats(read_corpus(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 400-byte strings that stand anywhere else."""
    kept = suffix_repeats.without_repeated_strings(read_corpus(spark, folder, "documents"), keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its class of near duplicates."""
    return order_minhash.near_duplicates(read_corpus(spark, folder, "documents"))


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.best_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"), k=10)


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most similar vectors for every vector whose id is divisible by 20."""
    vectors = _embeddings(spark, folder)
    found = vector_search.most_similar(vectors.where("id % 20 = 0"), vectors, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four strongest principal components, scaled to variance
    one. A deviation beyond a long is null."""
    found = whitening.whitened(_embeddings(spark, folder))
    return found.select(F.col("id").alias("vec_id"), "component", "n", F.expr("try_cast(deviation AS BIGINT)").alias("deviation"),
                        "whitened", "explained", "identity_error")
