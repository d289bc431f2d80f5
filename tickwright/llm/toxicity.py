"""Toxicity scoring with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderators label toxic texts far more reliably than non-toxic ones, so the classifier is trained on confirmed
positives and the unlabelled corpus. The class prior, the fraction of the corpus that is toxic, corrects for
the toxic texts in the unlabelled data.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.steps import drop_scratch_tables, settle
from tickwright.llm.texts import (
    find_sorted,
    map_each_text,
    run_starts,
    splitmix64,
    filter_by_text,
)
from tickwright.plans.scratch import ScratchTable

FEATURE_BITS = 22

# Word prefixes of these byte lengths serve as stems, so the model generalises across inflections of a toxic word.
STEM_BYTES = (4, 5, 6, 7)

# Feature selection thresholds: the number of confirmed examples that contain the feature, and the fraction of
# texts containing it that are toxic, as estimated from the prior.
MIN_DOC_FREQUENCY = 3
MIN_PRECISION = 1 / 2

# Score only the highest-weighted features, or a long non-toxic text would accumulate enough weak ones to be rejected.
TOP_K_FEATURES = 8

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over a text's highest-weighted hashed words and stems."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_examples: int = 10_000,
    max_bytes: int = 2**25,
    max_features: int = 4096,
) -> ToxicityModel:
    """Fit a model on `docs` (`doc_id`, `text`), using the ids in `confirmed` as positives and all rows as unlabelled.

    Each set is a deterministic random sample of at most `max_examples` whole texts and `max_bytes` bytes, with
    duplicate texts counted once. If either sample is empty, or the prior is 0 or 1, the model predicts the prior
    for every text. Features are counted and selected on the cluster, and only the selected ones are collected.
    """
    texts = docs.select("doc_id", "text")
    populations = confirmed.join(texts, "doc_id", "left_semi"), texts
    samples = [
        _sample_features(texts, population, max_examples, max_bytes)
        for population in populations
    ]
    positive, unlabelled = (sample.rows for sample in samples)
    try:
        if not 0 < prior < 1 or positive.isEmpty() or unlabelled.isEmpty():
            return ToxicityModel(
                np.empty(0, np.int32),
                np.empty(0),
                _logit(min(max(prior, 1e-9), 1 - 1e-9)),
            )
        features = _select_features(positive, unlabelled, prior, max_features)
        examples = _collect_examples(positive, features), _collect_examples(
            unlabelled, features
        )
    finally:
        drop_scratch_tables(*samples)
    return ToxicityModel(features, *_minimise_risk(*examples, prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the whole text is toxic, for every row of `docs`.

    A null or empty text scores the same as a text with no known words. Does not trigger a shuffle.
    """
    scorer = _Scorer(model)
    return map_each_text(
        docs.select("doc_id", "text"), lambda text: (scorer(text),), "score double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, with all columns."""
    scorer = _Scorer(model)
    return filter_by_text(docs, lambda text: scorer(text) < threshold)


def _extract_features(text: bytes) -> np.ndarray:
    """Return a text's sorted, distinct feature ids: one per word and stem, plus another for each repeated term.

    The repeat feature distinguishes a single use of an ambiguous word from repeated use.
    """
    word_counts = Counter(
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACES)
        .split()
    )
    term_hashes = np.sort(
        _hash_terms(
            [*word_counts, *(word for word, count in word_counts.items() if count > 1)]
        )
    )
    repeat_hashes = splitmix64(term_hashes[1:][term_hashes[1:] == term_hashes[:-1]])
    features = np.sort(
        (np.concatenate([term_hashes, repeat_hashes]) >> (64 - FEATURE_BITS)).astype(
            np.int32
        )
    )
    return features[run_starts(features)]


def _hash_terms(words: list[bytes]) -> np.ndarray:
    """Hash each word and its stems, skipping stem lengths that exceed the word's length."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    prefixes = np.array(words, "S8").view("<u8")
    stems = [
        prefixes[prefixes >= 256 ** (size - 1)] & np.uint64(256**size - 1)
        for size in STEM_BYTES
    ]
    return np.concatenate([word_hashes, splitmix64(np.concatenate(stems))])


class _Scorer:
    """Scores texts inside a task, lazily expanding the model's sparse weights into a dense lookup table."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._weights: np.ndarray | None = None

    def __call__(self, text: bytes) -> float:
        if self._weights is None:
            self._weights = np.zeros(2**FEATURE_BITS, np.float32)
            self._weights[self._model.features] = self._model.weights
        top_k_sum = np.sort(self._weights[_extract_features(text)])[
            -TOP_K_FEATURES:
        ].sum(dtype=float)
        return float(_sigmoid(top_k_sum + self._model.bias))


@dataclass(frozen=True)
class _Examples:
    """A sparse binary matrix in COO format, with one row per example and `width` features."""

    size: int
    width: int
    rows: np.ndarray
    columns: np.ndarray

    def strongest(self, parameters: np.ndarray) -> "_Examples":
        """Keep only each example's `TOP_K_FEATURES` highest-weighted features, which determine its score."""
        order = np.lexsort((-parameters[self.columns], self.rows))
        top_indices = order[
            np.arange(len(order)) - np.searchsorted(self.rows, self.rows)
            < TOP_K_FEATURES
        ]
        return _Examples(
            self.size, self.width, self.rows[top_indices], self.columns[top_indices]
        )

    def margins(self, parameters: np.ndarray) -> np.ndarray:
        """Compute the linear score of each example. The last parameter is the bias."""
        return (
            np.bincount(self.rows, parameters[self.columns], self.size) + parameters[-1]
        )

    def mean_gradient(self, margin_grads: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean loss from the loss derivative at each example's margin."""
        return (
            np.append(
                np.bincount(self.columns, margin_grads[self.rows], self.width),
                margin_grads.sum(),
            )
            / self.size
        )


def _sample_features(
    texts: DataFrame, population: DataFrame, max_examples: int, max_bytes: int
) -> ScratchTable:
    ids = (
        population.select("doc_id", F.xxhash64("doc_id").alias("draw"))
        .dropna()
        .distinct()
    )
    sampled_ids = F.broadcast(ids.orderBy("draw").limit(max_examples))
    sample = texts.join(sampled_ids, "doc_id").select(
        "draw", F.zeroifnull(F.octet_length("text")).alias("bytes"), "text"
    )
    # Drop oversized texts so that a single one can't exhaust the byte budget and exclude all later examples.
    sample = sample.filter(F.col("bytes") <= max_bytes // 16)
    hashed = settle(
        map_each_text(
            sample, lambda text: (_extract_features(text),), "features array<int>"
        )
    )
    sizes = (
        hashed.rows.groupBy("draw")
        .agg(F.sum("bytes").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    in_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes
    ]
    sample = (
        hashed.rows.filter(F.col("draw") <= int(in_budget[-1]))
        if len(in_budget)
        else hashed.rows.limit(0)
    )
    deduplicated = settle(sample.groupBy("features").agg(F.min("draw").alias("draw")))
    drop_scratch_tables(hashed)
    return deduplicated


def _select_features(
    positive: DataFrame, unlabelled: DataFrame, prior: float, max_features: int
) -> np.ndarray:
    """Select the features that are clearly more frequent in toxic texts. Using every feature would overfit."""
    occurrences = positive.selectExpr(
        "explode(features) AS feature", "true AS confirmed"
    ).union(unlabelled.selectExpr("explode(features)", "false"))
    counts = occurrences.groupBy("feature").agg(
        F.count_if("confirmed").alias("toxic"), F.count("*").alias("total")
    )
    toxic = F.col("toxic")
    total = F.col("total")
    n_positive = positive.count()
    n_unlabelled = unlabelled.count()
    positive_rate = n_positive / (n_positive + n_unlabelled)
    z_score = (toxic - total * positive_rate) / F.sqrt(
        total * positive_rate * (1 - positive_rate)
    )
    is_predictive = (toxic >= MIN_DOC_FREQUENCY) & (
        prior * toxic / n_positive > MIN_PRECISION * (total - toxic) / n_unlabelled
    )
    selected = settle(
        counts.filter(is_predictive)
        .orderBy(z_score.desc(), "feature")
        .limit(max_features)
        .select("feature")
    )
    features = np.sort(selected.rows.toArrow()["feature"].to_numpy())
    drop_scratch_tables(selected)
    return features


def _collect_examples(sample: DataFrame, features: np.ndarray) -> _Examples:
    """Collect the sample as a sparse matrix, with rows in sampling order and one column per entry of `features`."""

    @F.arrow_udf("array<int>")
    def index_features(examples: pa.Array) -> pa.Array:
        matches = (
            find_sorted(features, example.values.to_numpy())[1] for example in examples
        )
        return pa.array(
            [indices.astype(np.int32) for indices in matches], pa.list_(pa.int32())
        )

    indexed = (
        sample.select("draw", index_features("features").alias("places"))
        .toArrow()
        .sort_by("draw")
    )
    columns = indexed["places"].combine_chunks()
    rows = columns.value_parent_indices().to_numpy().astype(np.int32)
    return _Examples(len(columns), len(features), rows, columns.flatten().to_numpy())


def _minimise_risk(
    positive: _Examples, unlabelled: _Examples, prior: float, n_steps: int = 600
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise `prior * R+(P) + max(0, R-(U) - prior * R-(P))` under the logistic loss.

    The second term estimates the risk on the negative (non-toxic) class. It only drops below zero when the model
    overfits, in which case the step performs gradient ascent on it instead. Weights have a small L1 penalty and
    are kept non-negative: a word can raise the toxicity score, but no amount of non-toxic text can offset it.
    """
    parameters = np.append(np.zeros(positive.width), _logit(prior))
    velocity = np.zeros_like(parameters)
    l1_penalty = np.append(np.full(positive.width, 0.25 * prior / positive.size), 0)
    unpruned = positive, unlabelled
    for step in range(1, n_steps + 1):
        if step % 50 == 0:
            positive, unlabelled = (
                examples.strongest(parameters) for examples in unpruned
            )
        p_margins = positive.margins(parameters)
        u_margins = unlabelled.margins(parameters)
        neg_risk = (
            np.logaddexp(0, u_margins).mean()
            - prior * np.logaddexp(0, p_margins).mean()
        )
        neg_grad = unlabelled.mean_gradient(
            _sigmoid(u_margins)
        ) - prior * positive.mean_gradient(_sigmoid(p_margins))
        pos_grad = prior * positive.mean_gradient(-_sigmoid(-p_margins))
        velocity = (
            0.9 * velocity
            - (pos_grad + neg_grad if neg_risk >= 0 else -neg_grad)
            - l1_penalty
        )
        parameters += velocity
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
