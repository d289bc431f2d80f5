"""Test the Kneser-Ney model against a reference implementation of the standard recursive formula."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, read_pandas_table
from tests.support import settings, to_pandas, collect_sorted_tuples
from tickwright.llm import kneser_ney, parcels, perplexity, queries, steps
from tickwright.llm.hashed import KeyIndex, factorize_keys
from tickwright.llm.trigrams import hash_trigrams as hashed_trigrams

START, END = "<s> ", "</s> "


def generate_zipf_text(seed, n_words):
    vocabulary = [f"w{rank}" for rank in range(150)]
    return " ".join(
        random.Random(seed).choices(
            vocabulary, [1 / (rank + 1) for rank in range(150)], k=n_words
        )
    )


def extract_trigrams(text):
    tokens = [START, START, *text.split(), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceKneserNey:
    def __init__(self, texts):
        self.seen = Counter(
            ngram[start:]
            for text in texts
            for ngram in extract_trigrams(text)
            for start in range(3)
        )
        adjusted_counts = Counter(ngram[1:] for ngram in self.seen if len(ngram) > 1)
        adjusted_counts.update(
            {ngram: count for ngram, count in self.seen.items() if len(ngram) == 3}
        )
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in adjusted_counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram)][count] += 1
        self.discounts = {
            order: kneser_ney.discounts(counts)
            for order, counts in counts_of_counts.items()
        }

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        next_word_counts = self.followers[ngram[:-1]]
        total = sum(next_word_counts.values())
        discounted_probs = {
            word: (count - self.discounts[len(ngram)][min(count, 3) - 1]) / total
            for word, count in next_word_counts.items()
        }
        return discounted_probs.get(ngram[-1], 0) + (
            1 - sum(discounted_probs.values())
        ) * self.probability(ngram[1:])

    def perplexity(self, text):
        counts = Counter(extract_trigrams(text))
        return math.exp(
            -sum(n * math.log(self.probability(ngram)) for ngram, n in counts.items())
            / counts.total()
        )


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.discounts({1: 100, 2: 50, 3: 30, 4: 20}) == pytest.approx(
        (0.5, 1.1, 5 / 3)
    )
    assert kneser_ney.discounts({1: 100, 2: 50}) == kneser_ney.FALLBACK_DISCOUNTS
    assert (
        kneser_ney.discounts({1: 100, 2: 1, 3: 50, 4: 1})
        == kneser_ney.FALLBACK_DISCOUNTS
    )


def test_perplexities_and_thresholds_match_reference(spark):
    train_texts = [generate_zipf_text(seed, 5 + seed) for seed in (*range(45), 0)]
    reference = ReferenceKneserNey(train_texts)
    assert (
        reference.seen["w0", "w0"] > 16
        and kneser_ney.FALLBACK_DISCOUNTS not in reference.discounts.values()
    )
    words = [*reference.followers[()], "unseen"]
    assert sum(
        reference.probability(("w0", "w0", word)) for word in words
    ) == pytest.approx(1)

    texts = [
        train_texts[30],
        generate_zipf_text(100, 30),
        "never seen before",
        "w0",
        generate_zipf_text(101, 80_000),
        generate_zipf_text(102, 9),
    ]
    rows = [
        (doc_id, text, "xx" if doc_id < 4 else None)
        for doc_id, text in enumerate(texts)
    ]
    rows = [
        (None, texts[0], "alone"),
        *rows,
        (6, None, "xx"),
        (7, " ", "silent"),
        *[(8, "w1 w0", "tie")] * 2,
    ]
    model = kneser_ney.train_kneser_ney(
        documents(spark, enumerate([*train_texts, None, ""])), passes=2
    )
    result_df = perplexity.evaluate_perplexity(
        documents(spark, rows), model, keep_quantile=0.75, passes=2
    )
    assert collect_sorted_tuples(result_df, "doc_id", "perplexity", "kept") == [
        (
            (doc_id, pytest.approx(reference.perplexity(text)), doc_id != 2)
            if (text or "").split()
            else (doc_id, None, False)
        )
        for doc_id, text, _ in rows
    ]


def test_model_includes_singleton_ngrams(spark):
    text = "each word comes only once"
    docs = documents(spark, [(1, text)])
    reference = ReferenceKneserNey([text])
    model = kneser_ney.train_kneser_ney(docs, passes=3)
    assert model.weights.count() == len({*reference.seen, (START,), (START, START)})
    scored_df = perplexity.compute_perplexities(docs, model, passes=1)
    assert collect_sorted_tuples(scored_df, "perplexity") == [
        (pytest.approx(reference.perplexity(text)),)
    ]


def test_handles_empty_model_and_empty_corpus(spark):
    empty_df = documents(spark, [])
    model = kneser_ney.train_kneser_ney(empty_df, passes=1)
    assert perplexity.evaluate_perplexity(empty_df, model, passes=1).isEmpty()
    assert collect_sorted_tuples(
        perplexity.compute_perplexities(
            documents(spark, [(1, "a b")]), model, passes=1
        ),
        "perplexity",
    ) == [(1,)]


def test_separates_held_out_documents_by_quality(spark, medium_tables):
    docs, labels = (
        queries.read_corpus_table(spark, medium_tables, name)
        for name in ("documents", "labels")
    )
    train_df = perplexity.select_trusted_texts(
        docs, labels.where("quality = 1 AND doc_id % 2 = 0")
    )
    model = kneser_ney.train_kneser_ney(train_df, passes=1)
    result_pdf = to_pandas(perplexity.evaluate_perplexity(docs, model, passes=1)).merge(
        read_pandas_table(medium_tables, "labels")
    )
    assert (
        result_pdf.kept[(result_pdf.quality == 1) & (result_pdf.doc_id % 2 == 1)].mean()
        > 0.97
    )
    assert result_pdf.kept[result_pdf.quality == 0].mean() < 0.4


def test_scoring_uses_full_model_without_materializing_it_at_once(spark, monkeypatch):
    texts = [
        generate_zipf_text(seed, 600).replace("w1", "a_word_of_several_blocks_")
        for seed in range(10)
    ]
    scratch_tables = []
    live_row_counts = []
    original_store = steps.store

    def spy_store(df):
        stored = original_store(df)
        scratch_tables.append((stored.folder, stored.rows.count()))
        live_row_counts.append(
            sum(size for path, size in scratch_tables if path.exists())
        )
        return stored

    monkeypatch.setattr(steps, "store", spy_store)
    docs = documents(spark, enumerate(texts))
    reference = ReferenceKneserNey(texts)
    scored_df = perplexity.compute_perplexities(
        docs, kneser_ney.train_kneser_ney(docs, passes=1), passes=3
    )
    expected = [
        (doc_id, pytest.approx(reference.perplexity(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(scored_df, "doc_id", "perplexity") == expected
    assert max(live_row_counts) < len(reference.seen)


def test_parcel_count_does_not_grow_with_shuffle_partitions(spark, monkeypatch, folder):
    texts = [generate_zipf_text(seed, 600) for seed in (*range(20), *[0] * 20)]
    documents(spark, enumerate(texts)).write.parquet(f"{folder}/docs")
    docs = spark.read.parquet(f"{folder}/docs")
    reference = ReferenceKneserNey(texts)
    parcel_counts = []
    original_deliver = parcels.deliver
    expected = [
        (doc_id, pytest.approx(reference.perplexity(text)))
        for doc_id, text in enumerate(texts)
    ]

    def spy_deliver(parcels_df, *shards):
        parcel_counts[-1] += parcels_df.count()
        return original_deliver(parcels_df, *shards)

    monkeypatch.setattr(parcels, "deliver", spy_deliver)
    for partitions_per_core in (1, 4):
        parcel_counts.append(0)
        with settings(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    partitions_per_core * spark.sparkContext.defaultParallelism
                )
            },
        ):
            scored_df = perplexity.compute_perplexities(
                docs, kneser_ney.train_kneser_ney(docs, passes=1), passes=1
            )
            assert collect_sorted_tuples(scored_df, "doc_id", "perplexity") == expected
    assert parcel_counts[0] == parcel_counts[1]


def test_weights_are_packed_and_materialized_incrementally(spark, monkeypatch):
    texts = [generate_zipf_text(seed, 3000) for seed in range(10)]
    scratch_tables = []
    stored_row_counts = []
    live_weight_counts = []
    original_store = steps.store

    def spy_store(df):
        stored = original_store(df)
        stored_row_counts.append(stored.rows.count())
        if "frequent" in df.columns:
            scratch_tables.append(
                (
                    stored.folder,
                    stored.rows.selectExpr("sum(length(parcel)) / 16").first()[0],
                )
            )
            live_weight_counts.append(
                sum(size for path, size in scratch_tables if path.exists())
            )
        return stored

    docs = documents(spark, enumerate(texts))
    reference = ReferenceKneserNey(texts)
    model = kneser_ney.train_kneser_ney(docs, passes=1)
    monkeypatch.setattr(steps, "store", spy_store)
    monkeypatch.setattr(perplexity, "MAX_RESIDENT", 100)
    scored_df = perplexity.compute_perplexities(docs, model, passes=3)
    assert collect_sorted_tuples(scored_df, "doc_id", "perplexity") == [
        (doc_id, pytest.approx(reference.perplexity(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert sum(stored_row_counts) < len(reference.seen) / 10
    assert (
        max(live_weight_counts)
        < len(reference.seen)
        < sum(size for _, size in scratch_tables)
    )


@pytest.mark.parametrize("passes", [1, 3, 10])
def test_passes_cover_each_trigram_exactly_once(passes):
    # The control characters are synthetic test data.
    edge_cases = [" \t\n", "\ta\x0bb\r\nc \x08 \x0e\x00 d\n", "é\u00a0語 " + "long" * 9]
    texts = [None, "a", "", *edge_cases, generate_zipf_text(0, 50), None]
    sliced_array = pa.array(["left out", *texts])[1:]
    actual = Counter()
    for pass_idx in range(passes):
        actual.update(zip(*hashed_trigrams(sliced_array, pass_idx, passes)))
    expected = Counter()
    for text_idx, text in enumerate(texts):
        hashes = [
            hashed_trigrams(pa.array([word]))[3][0]
            for word in (text or "").encode().split()
        ]
        padded = (
            [kneser_ney.BEGIN, kneser_ney.BEGIN, *hashes, kneser_ney.END]
            if hashes
            else []
        )
        expected.update(
            (text_idx, *ngram) for ngram in zip(padded, padded[1:], padded[2:])
        )
    assert actual == expected


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_key_factorization_and_lookup_are_exact(size):
    rng = np.random.default_rng(size)
    key_pool = np.append(
        np.array([0, 2**64 - 1], np.uint64), rng.integers(0, 2**64, 2 * size, np.uint64)
    )
    keys = rng.choice(key_pool, 3 * size)
    unique_indices, group_ids = factorize_keys(keys)
    assert sorted(keys[unique_indices]) == sorted(set(keys)) and np.array_equal(
        keys[unique_indices][group_ids], keys
    )
    index_by_key = {key: i for i, key in enumerate(key_pool[:size])}
    assert KeyIndex(key_pool[:size]).places(key_pool).tolist() == [
        index_by_key.get(key, -1) for key in key_pool
    ]
