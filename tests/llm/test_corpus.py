"""Operators on whole tables, against brute force over small made-up rows."""

import glob
import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tempest.llm import byte_bpe, compression_classifier, order_minhash, quality_rules, queries, recompression, suffix_repeats, training_order
from tempest.llm.tables import read_corpus
from tempest.session import work_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, least string"


@pytest.fixture(scope="module")
def rows():
    """Passages of about 50 words among random words, with copies, nulls, blanks
    and a column whose name the operators use themselves."""
    rng = random.Random(3)
    passages = [[rng.choice("abcdefgh") + str(rng.randrange(30)) for _ in range(rng.choice((49, 50, 51, 120)))] for _ in range(20)]
    passages += [["x"] * 50, ["y", "z"] * 30]
    texts = []
    for i in range(250):
        words = []
        for _ in range(rng.randrange(4)):
            words += [rng.choice("abc") + str(rng.randrange(99)) for _ in range(rng.randrange(40))] + rng.choice(passages)
        texts.append(" ".join(words))
    texts += [None, "", " \n", texts[5], texts[5], texts[9]]
    return [(i, t, "en", "s", len(t or ""), "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repeated_passages_go_from_later_documents(docs, rows):
    first = {}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i: i + 50]), doc_id) < doc_id:
                gone[i: i + 50] = [True] * 50
        rows_kept = " ".join(w for w, g in zip(words, gone) if not g)
        first[doc_id] = (len(words), sum(gone), rows_kept)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in recompression.without_repeats(docs).collect()}
    assert got == {i: first[i] for i, *_ in rows}


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_strings_go(docs, rows, keep_first):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    places = defaultdict(list)
    for i, t in texts.items():
        for at in range(len(t) - 399):
            places[t[at: at + 400]].append((i, at))
    want = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for at in range(len(t) - 399):
            found = places[t[at: at + 400]]
            if found[0] != (i, at) or not keep_first and len(found) > 1:
                gone[at: at + 400] = b"\1" * 400
        want[i] = hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()
    got = suffix_repeats.without_repeated_strings(docs, keep_first=keep_first).collect()
    assert {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in got} == want


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(40):
        words = [str(rng.randrange(500)) for _ in range(rng.randrange(3, 200))]
        for _ in range(rng.randrange(1, 4)):
            texts.append(" ".join("new" if rng.random() < 0.015 else w for w in words))
    texts += [None, "", ""]
    sets = [{tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = order_minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(group))


def test_policies_need_only_the_ledger(docs):
    ledger = quality_rules.rule_ledger(docs).cache()
    kept = ledger.where(quality_rules.passes(quality_rules.STANDARD)).count()
    for row in quality_rules.ablation(ledger).collect():
        others = quality_rules.Policy("without", tuple(r for r in quality_rules.RULES if r != row.rule))
        assert row.n_kept_without == ledger.where(quality_rules.passes(others)).count() == kept + row.n_only


def test_ablation_agrees_with_verdicts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    failed = [r.failed for r in queries.quality_verdicts(spark, folder).collect()]
    want = {rule: (sum(f >> i & 1 for f in failed), failed.count(1 << i), failed.count(0) + failed.count(1 << i))
            for i, rule in enumerate(quality_rules.RULES)}
    got = queries.quality_rule_ablation(spark, folder).collect()
    assert {r.rule: (r.n_failed, r.n_only, r.n_kept_without) for r in got} == want


def test_held_out_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = compression_classifier.score_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))
    rows = scores.where("held_out").join(read_corpus(spark, folder, "labels"), "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.93 * len(good) * len(bad)


def test_shards_hold_every_sequence_once(spark, docs, rows, scratch):
    vocabulary = byte_bpe.multilingual_vocabulary()
    ordered = training_order.arranged(docs, vocabulary, length=64, shard_slots=16).cache()
    placed = training_order.training_order(ordered).collect()
    assert sorted(r.slot for r in placed) == list(range(len(placed)))
    written = training_order.write_shards(ordered, f"file://{scratch}/shards").collect()
    assert sum(r.n_records for r in written) == len(placed)
    texts, bpe = defaultdict(dict), byte_bpe.ByteBpe(vocabulary)
    for r in placed:
        with open(f"{scratch}/shards/shard-{r.shard:08d}.bin", "rb") as f:
            f.seek(r.position)
            record = memoryview(f.read(128)).cast("H").tolist()
        assert record[r.n_tokens:] == [len(bpe.tokens)] * (64 - r.n_tokens) and sum(p.n for p in r.pieces) == r.n_tokens
        for p in r.pieces:
            texts[p.doc_id][p.skipped] = record[p.at: p.at + p.n]
    assert sum(r.n_tokens < 64 for r in placed) <= docs.rdd.getNumPartitions()
    for doc_id, text, *_ in rows:
        ids = [i for part in sorted(texts[doc_id]) for i in texts[doc_id][part]]
        assert ids[-1] == len(bpe.tokens) and bpe.decode(ids[:-1]) == (text or "").encode()


def test_shards_of_another_order_are_replaced(docs, scratch):
    vocabulary, folder = byte_bpe.multilingual_vocabulary(), f"{scratch}/shards"
    for seed in (1, 2):
        ordered = training_order.arranged(docs, vocabulary, length=64, shard_slots=16, seed=seed).cache()
        training_order.write_shards(ordered, f"file://{folder}").collect()
    written = b"".join(open(f"{folder}/{name}", "rb").read() for name in sorted(os.listdir(folder)))
    assert written == b"".join(r.record for r in training_order.training_order(ordered).orderBy("slot").collect())
    fewer = training_order.arranged(docs.limit(9), vocabulary, length=64, shard_slots=16)
    with pytest.raises(FileExistsError):
        training_order.write_shards(fewer, f"file://{folder}")


def test_training_sequences_are_written(spark, data_root):
    def shards():
        return set(glob.glob(f"{work_root(spark).removeprefix('file:')}/tempest/shards-*/shard-*.bin"))

    before = shards()
    records = queries.training_sequences(spark, os.path.join(data_root, "sf0.001")).collect()
    assert [r.slot for r in records] == list(range(len(records)))
    written = b"".join(open(name, "rb").read() for name in sorted(shards() - before))
    assert written == b"".join(r.record for r in records)


def test_pipeline_keeps_columns_and_handles_no_rows(spark, docs, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, folder)
            assert kept.columns == rows.columns, name
            assert kept.count() <= rows.count()
    encoded = corpus_pipeline.run(spark, folder)
    assert Counter(r.intact for r in encoded.select("intact").collect()).keys() == {True}


def test_scores_with_few_or_no_labels(spark, docs, data_root):
    labels = read_corpus(spark, os.path.join(data_root, "sf0.001"), "labels")
    few = compression_classifier.score_documents(read_corpus(spark, os.path.join(data_root, "sf0.001"), "documents"), labels)
    assert all(0 <= r.score <= 1 for r in few.collect())
    assert {r.score for r in compression_classifier.score_documents(docs, labels.limit(0)).collect()} == {0.5}


def test_near_duplicates_are_found_within_a_crowd(spark):
    """All texts share most of their words, yet only pairs are near duplicates."""
    rng = random.Random(5)
    common = [str(rng.random()) for _ in range(350)]
    texts = []
    for _ in range(60):
        own = [str(rng.random()) for _ in range(55)]
        texts += [" ".join(common + own), " ".join(common + own[:30] + ["changed"] + own[31:])]
    got = order_minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(len(texts))}


def test_less_similar_pairs_are_found_within_a_crowd(spark):
    """Pairs just above the limit, among texts that are just below it to all others."""
    rng = random.Random(6)
    common = [str(rng.random()) for _ in range(350)]
    texts = []
    for _ in range(300):
        own = [str(rng.random()) for _ in range(55)]
        texts += [" ".join(common + own), " ".join(common + ["changed" if i % 6 == 5 and i < 48 else w for i, w in enumerate(own)])]
    one, other = ({tuple(w[i: i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts[:2]))
    assert 0.8 < len(one & other) / len(one | other) < 0.85
    got = order_minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(len(texts))}


@pytest.mark.parametrize("step", [order_minhash.sketches, recompression.cut_repeats])
def test_each_text_is_read_once(docs, step, capsys):
    step(docs).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1


def test_workers_forget_words_after_a_task(spark, docs):
    byte_bpe.round_trip(docs, byte_bpe.multilingual_vocabulary()).collect()

    def remembered(batches):
        for batch in batches:
            yield batch.assign(id=sum(map(len, byte_bpe._encoders.values())))

    assert {r.id for r in spark.range(0, 64, 1, 16).mapInPandas(remembered, "id long").collect()} == {0}
