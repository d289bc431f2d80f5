"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) that scales to any corpus size.

The model is a table with one weight per n-gram: the log probability gain of its last word relative to backing
off, plus its log backoff weight as a context. A text's log probability is then a constant per word plus the
weights of all its n-grams, so each n-gram can be looked up independently.

Rare n-grams are not pruned. The full table is several times the size of the training text, so it is never
materialized at once. Training keeps only global statistics: word counts, discounts, and aggregates for the hot
(most frequent) n-grams. Given those, all weights for a word can be derived from the trigrams that have it as
their middle word, so the table can be built and used in passes, each over a subset (`share`) of the vocabulary:

1. Shard trigrams by last word and compute each bigram's continuation count (distinct preceding words).
2. Reshard them by middle word, aggregate the contexts, and compute the weights of all n-grams.

To avoid skew, both steps shard a hot word's trigrams by two words instead, and a hot bigram's by all three.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm import parcels
from tickwright.llm.hashed import KeyIndex, factorize_keys
from tickwright.llm.steps import drop_scratch_tables, settle, small_arrow_batches
from tickwright.llm.texts import Columns, map_texts
from tickwright.llm.trigrams import (
    BEGIN,
    END,
    extend_ngram_hashes,
    split_batches_for_pass,
    text_column,
    hash_trigrams,
)

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Weights are fixed-point integers in this unit, so their sums don't depend on summation order.
WEIGHT_UNIT = 1e-9

# Maximum number of words and bigrams selected as hot keys. Their aggregates are sent to every task.
MAX_HOT_NGRAMS = 4096
_HOT_CHUNK_THRESHOLD = 16

# Shards with fewer trigrams than this are not worth the overhead.
_TRIGRAMS_PER_SHARD = 2**18
_SHARDS_PER_WORD_TASK = 10

# `n` is the Kneser-Ney count: the raw count for trigrams and the continuation count for lower orders.
# `seen` is the raw count. A bigram's raw count is stored on just one of the trigrams that end in it.
_WORD_FIELDS = [("first", "<u8"), ("middle", "<u8"), ("last", "<u8")]
_TRIGRAM_DTYPE = np.dtype([*_WORD_FIELDS, ("n", "<i8")])
_BACKOFF_DTYPE = np.dtype(
    [
        *_WORD_FIELDS,
        ("n_last", "<i8"),
        ("n", "<i8"),
        ("n_suffix", "<i8"),
        ("seen_suffix", "<i8"),
    ]
)
_WORD_DTYPE = np.dtype([("gram", "<u8"), ("n", "<i8")])

# Aggregates of the n-grams grouped under one `gram`: the sum of `n`, the number of n-grams, and counts of counts.
_SUM_COLUMNS = ("n", "size", "n1", "n2", "n3", "n4")
_COUNT_KEYS = ("kind", "gram", "middle")
_SPREAD_BIGRAM, _BEFORE_WORD, _AFTER_WORD, _AFTER_BIGRAM = range(4)

_WEIGHTS_SCHEMA = "gram long, weight long, seen long, is_context boolean"


@dataclass(frozen=True)
class _GlobalStats:
    """Corpus-wide statistics that cannot be computed from a single shard.

    Attributes:
        hot: index of the hot words and bigrams.
        tallies: their aggregates by kind, in columnar form.
        cuts: the discounts for each kind of aggregate.
        size: the number of distinct bigrams.
        floor: the probability of an out-of-vocabulary word.
    """

    hot: KeyIndex
    tallies: dict[int, Columns]
    cuts: dict[int, np.ndarray]
    size: int
    floor: float

    def completed(self, kind: int, ngrams: np.ndarray, local_stats: Columns) -> Columns:
        """Return a shard's aggregates for `ngrams`, replacing the partial values of hot keys with global ones."""
        hot_stats = self.tallies[kind]
        indices = KeyIndex(hot_stats["gram"]).places(ngrams)
        hot_rows = np.flatnonzero(indices >= 0)
        merged = {name: np.full(len(ngrams), local_stats[name]) for name in local_stats}
        for name, values in merged.items():
            values[hot_rows] = hot_stats[name][indices[hot_rows]]
        return merged

    def discounted(self, kind: int, n: np.ndarray) -> np.ndarray:
        return n - self.cuts[kind].take(n, mode="clip")

    def spare(self, kind: int, stats: Columns) -> np.ndarray:
        """Return each context's backoff weight, or 1 if the context has no continuations."""
        _, d1, d2, d3_plus = self.cuts[kind]
        total_discount = (
            d1 * stats["n1"]
            + d2 * stats["n2"]
            + d3_plus * (stats["size"] - stats["n1"] - stats["n2"])
        )
        return np.divide(
            total_discount,
            stats["n"],
            out=np.ones(len(total_discount)),
            where=stats["n"] > 0,
        )

    def word_probability(self, n: np.ndarray) -> np.ndarray:
        return self.discounted(_BEFORE_WORD, n) / (self.size or 1) + self.floor


@dataclass(frozen=True)
class KneserNeyModel:
    """The training `texts` and their global statistics. The texts must not change while the model is in use."""

    texts: DataFrame
    n_trigrams: int
    words: DataFrame
    totals: _GlobalStats

    @property
    def unknown(self) -> float:
        """The log probability of an out-of-vocabulary word."""
        return math.log(self.totals.floor)

    @property
    def weights(self) -> DataFrame:
        """The full weight table, with columns `gram` (a hash) and `weight`."""
        ngram_col = F.expr("if(is_context, ~gram, gram) AS gram")
        partial_weights = self.weights_around().union(
            self.texts.sparkSession.createDataFrame(self.frequent_weights())
        )
        return partial_weights.groupBy(ngram_col).agg(F.sum("weight").alias("weight"))

    def weights_around(self, share: int = 0, passes: int = 1) -> DataFrame:
        """Return `gram`, `weight` and `seen` for a pass's known `build_ngram_lookups` keys, except `frequent_weights`."""
        return self.map_weights(lambda weights: weights, _WEIGHTS_SCHEMA, share, passes)

    def map_weights(
        self,
        transform: Callable[[pa.Table], pa.Table],
        schema: str,
        share: int,
        passes: int,
    ) -> DataFrame:
        """Apply `transform` to each shard's `weights_around` in Arrow, without converting the weights to Spark rows."""
        spark = self.texts.sparkSession
        totals = self.totals
        shards = parcels.capped_shard_count(
            spark, self.n_trigrams / passes, _TRIGRAMS_PER_SHARD
        )
        words = self.words.filter("n > 1").coalesce(
            math.ceil(shards / _SHARDS_PER_WORD_TASK)
        )
        words = words.mapInArrow(
            partial(_emit_words, shards=shards), parcels.PACKED_SCHEMA
        )

        def cogroup_with_words(
            sent: DataFrame, shard_fn: Callable[..., pa.Table], schema: str
        ) -> DataFrame:
            combined = sent.withColumn("is_word", F.lit(False)).union(
                words.withColumn("is_word", F.lit(True))
            )
            by_shard = parcels.deliver(combined, shards).groupBy("shard")
            return by_shard.applyInArrow(
                lambda shard: shard_fn(*_unpack_shard(shard)), schema
            )

        trigrams = _shard_trigrams(self.texts, share, passes, totals.hot, shards)
        with_backoff = cogroup_with_words(
            trigrams,
            partial(_attach_backoff_counts, totals=totals, shards=shards),
            parcels.PACKED_SCHEMA,
        )
        return cogroup_with_words(
            with_backoff,
            lambda *shard: transform(_compute_shard_weights(*shard, totals)),
            schema,
        )

    def frequent_weights(self) -> pa.Table:
        """Return the weights of the hot n-grams, which span shards. There are at most twice `MAX_HOT_NGRAMS`."""
        totals = self.totals
        bigrams, words, word_contexts, bigram_contexts = (
            totals.tallies[kind] for kind in sorted(totals.tallies)
        )

        def lookup_stats(kind: int, ngrams: np.ndarray) -> Columns:
            return totals.completed(kind, ngrams, dict.fromkeys(_SUM_COLUMNS, 0))

        def get_unigram_prob(ngrams: np.ndarray) -> np.ndarray:
            return totals.word_probability(lookup_stats(_BEFORE_WORD, ngrams)["n"])

        words = np.union1d(words["gram"], word_contexts["gram"])
        prefix_stats = lookup_stats(_AFTER_WORD, bigrams["middle"])
        backoff_weight = totals.spare(_AFTER_WORD, lookup_stats(_AFTER_WORD, words))
        discounted_prob = (
            totals.discounted(_AFTER_WORD, bigrams["n"]) / prefix_stats["n"]
        )
        backoff_prob = totals.spare(_AFTER_WORD, prefix_stats) * get_unigram_prob(
            _extract_last_words(bigrams)
        )
        tables = [
            _build_weight_rows(
                words,
                _quantize_weights(np.log(get_unigram_prob(words) / totals.floor))
                + _quantize_weights(np.log(backoff_weight)),
            ),
            _build_weight_rows(
                bigrams["gram"],
                _quantize_weights(np.log1p(discounted_prob / backoff_prob)),
            ),
            _build_weight_rows(
                ~bigram_contexts["gram"],
                _quantize_weights(np.log(totals.spare(_AFTER_BIGRAM, bigram_contexts))),
                is_context=True,
            ),
        ]
        # Combine chunks because Spark stops reading a table at its first empty chunk.
        return pa.concat_tables(tables).combine_chunks()


def train_kneser_ney(texts: DataFrame, passes: int = 4) -> KneserNeyModel:
    """Train the model on the full `text` of every row, preserving case and punctuation.

    Texts without words are ignored, and duplicates are counted each time. If the corpus is empty, every text has
    probability 1. N-grams are several times the size of their text, so they are counted in `passes`, each over a
    subset of them. The number of passes affects disk usage but not the result.
    """
    spark = texts.sparkSession
    texts = parcels.coalesce_small_partitions(texts.select(text_column(texts)))
    candidates = (
        map_texts(texts, _find_frequent_ngrams, "gram long, length int, n long")
        .groupBy("gram", "length")
        .sum("n")
    )
    with small_arrow_batches(spark):
        hot_counts = {
            ngram: n
            for ngram, _, n in candidates.orderBy(
                F.desc("sum(n)"), "length", "gram"
            ).take(MAX_HOT_NGRAMS + 1)
        }
    n_trigrams = hot_counts.pop(None, 0)
    hot_ngrams = np.union1d(
        np.array(list(hot_counts), np.int64).view(np.uint64),
        [BEGIN, END, extend_ngram_hashes(BEGIN, BEGIN)],
    )
    hot_keys = KeyIndex(hot_ngrams)

    shards = parcels.capped_shard_count(spark, n_trigrams / passes, _TRIGRAMS_PER_SHARD)
    pass_results = []
    schema = " long, ".join([*_COUNT_KEYS, *_SUM_COLUMNS]) + " long"
    sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    for share in range(passes):
        by_shard = parcels.deliver(
            _shard_trigrams(texts, share, passes, hot_keys, shards), shards
        ).groupBy("shard")
        with small_arrow_batches(spark):
            pass_results.append(
                settle(
                    by_shard.applyInArrow(
                        lambda shard: _aggregate_shard_counts(shard, hot_keys), schema
                    )
                )
            )
    partial_stats = reduce(DataFrame.union, (result.rows for result in pass_results))
    kind = F.col("kind")
    hot_bigrams = _to_numpy_columns(
        partial_stats.filter(kind == _SPREAD_BIGRAM)
        .groupBy(*_COUNT_KEYS)
        .agg(*sum_exprs)
        .toArrow()
    )
    partial_stats = partial_stats.union(
        spark.createDataFrame(
            _aggregate_bigram_counts(
                hot_bigrams["middle"],
                _extract_last_words(hot_bigrams),
                hot_bigrams["n"],
                hot_keys,
            )
        )
    )
    words = settle(
        partial_stats.filter(kind == _BEFORE_WORD)
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    ).rows
    hot_keys_df = F.broadcast(
        spark.createDataFrame(
            pa.table({"gram": np.append(hot_ngrams.view(np.int64), 0)})
        )
    )
    aggregates = (
        partial_stats.join(hot_keys_df, "gram", "left_semi")
        .groupBy(*_COUNT_KEYS)
        .agg(*sum_exprs)
        .toArrow()
    )
    drop_scratch_tables(*pass_results)
    return KneserNeyModel(
        texts, n_trigrams, words, _build_global_stats(hot_keys, aggregates, words)
    )


def build_ngram_lookups(
    texts: pa.Array,
    share: int,
    passes: int,
    might_contain: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram keys to look up in one pass, each key's text index, and each text's trigram count.

    `might_contain` must have no false negatives for the pass's n-grams. A trigram can only be present if both of
    its bigrams are.
    """
    text_indices, first, middle, last = hash_trigrams(texts, share, passes)
    context = extend_ngram_hashes(first, middle)
    suffix = extend_ngram_hashes(middle, last)
    has_context = might_contain(~context)
    has_suffix = might_contain(suffix)
    trigram_rows = np.flatnonzero(has_context & has_suffix)
    trigrams = extend_ngram_hashes(context.take(trigram_rows), last.take(trigram_rows))
    candidates = [
        (middle, text_indices, might_contain(middle)),
        (suffix, text_indices, has_suffix),
        (~context, text_indices, has_context),
        (trigrams, text_indices.take(trigram_rows), might_contain(trigrams)),
        # The end token is never a middle word, so it is counted with the start token.
        (np.full(len(text_indices), END), text_indices, middle == BEGIN),
    ]
    selected = [
        (ngrams, indices, np.flatnonzero(mask)) for ngrams, indices, mask in candidates
    ]
    all_ngrams = np.concatenate([ngrams.take(rows) for ngrams, _, rows in selected])
    all_text_indices = np.concatenate(
        [indices.take(rows) for _, indices, rows in selected]
    )
    return all_ngrams, all_text_indices, np.bincount(text_indices, minlength=len(texts))


def discounts(counts_of_counts: dict[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _build_global_stats(
    hot_keys: KeyIndex, aggregates: pa.Table, words: DataFrame
) -> _GlobalStats:
    counts_of_counts = (F.count_if(F.col("n") == count) for count in range(1, 5))
    word_stats = (
        words.agg(F.zeroifnull(F.sum("n")), F.count("*"), *counts_of_counts)
        .toDF(*_SUM_COLUMNS)
        .toArrow()
    )
    by_kind = {kind: aggregates.filter(pc.field("kind") == kind) for kind in range(4)}
    discounts_by_kind = {}
    for kind, table in (by_kind | {_BEFORE_WORD: word_stats}).items():
        stats = _to_numpy_columns(table)
        discounts_by_kind[kind] = np.array(
            [
                0,
                *discounts(
                    {count: int(stats[f"n{count}"].sum()) for count in range(1, 5)}
                ),
            ]
        )
    hot_stats = {
        kind: _to_numpy_columns(table.filter(pc.field("gram") != 0))
        for kind, table in by_kind.items()
    }
    vocabulary = _to_numpy_columns(word_stats)
    totals = _GlobalStats(
        hot_keys, hot_stats, discounts_by_kind, vocabulary["n"].item(), floor=1
    )
    return replace(
        totals,
        floor=totals.spare(_BEFORE_WORD, vocabulary).item()
        / (vocabulary["size"].item() + 1),
    )


def _find_frequent_ngrams(texts: list[bytes]) -> Columns:
    """Count the frequent words and bigrams in `texts`. The row with a null `gram` holds the total trigram count."""
    _, _, middle, last = hash_trigrams(pa.array(texts, pa.large_binary()))
    rows = [(None, 0, len(last))]
    for length, all_ngrams in enumerate([last, extend_ngram_hashes(middle, last)], 1):
        ngrams, counts = np.unique(all_ngrams.view(np.int64), return_counts=True)
        is_frequent = counts >= _HOT_CHUNK_THRESHOLD
        rows += (
            (ngram, length, n)
            for ngram, n in zip(
                ngrams[is_frequent].tolist(), counts[is_frequent].tolist()
            )
        )
    return dict(zip(("gram", "length", "n"), zip(*rows)))


def _shard_trigrams(
    texts: DataFrame, share: int, passes: int, hot_keys: KeyIndex, shards: int
) -> DataFrame:
    def extract_trigrams(batch: pa.RecordBatch) -> np.ndarray:
        text_indices, *words = hash_trigrams(batch["text"], share, passes)
        return _to_records(_TRIGRAM_DTYPE, *words, np.ones_like(text_indices))

    def count_and_pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trigram_counts in map(
            _merge_duplicate_counts,
            parcels.rebatch_arrays(
                map(extract_trigrams, split_batches_for_pass(batches, passes))
            ),
        ):
            trigram, _, suffix = _keys(trigram_counts)
            yield parcels.pack(
                trigram_counts,
                _select_shard_keys(trigram_counts["last"], suffix, trigram, hot_keys),
                shards,
            )

    return texts.mapInArrow(count_and_pack, parcels.PACKED_SCHEMA)


def _emit_words(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for words in parcels.rebatch_arrays(
        _to_records(_WORD_DTYPE, *batch.columns) for batch in batches
    ):
        yield parcels.pack(words, words["gram"], shards)


def _select_shard_keys(
    word: np.ndarray, bigram: np.ndarray, trigram: np.ndarray, hot_keys: KeyIndex
) -> np.ndarray:
    """Select the shortest n-gram that is not a hot key. The words of a hot bigram are always hot too."""
    keys = word.copy()
    hot_rows = np.flatnonzero(hot_keys.has(word))
    keys[hot_rows] = np.where(
        hot_keys.has(bigram[hot_rows]), trigram[hot_rows], bigram[hot_rows]
    )
    return keys


def _aggregate_shard_counts(shard: pa.Table, hot_keys: KeyIndex) -> pa.Table:
    """Aggregate the counts of a shard keyed by last word. Contexts that are not hot are grouped under key 0."""
    trigram_counts = _merge_duplicate_counts(
        parcels.unpack(shard["parcel"].to_pylist(), _TRIGRAM_DTYPE)
    )
    _, context, suffix = _keys(trigram_counts)
    unique_rows, group_ids = factorize_keys(suffix)
    bigram = suffix[unique_rows]
    middle = trigram_counts["middle"][unique_rows]
    last = trigram_counts["last"][unique_rows]
    n = np.bincount(group_ids)
    is_hot = hot_keys.has(bigram)
    tables = [
        _aggregate_counts(
            _AFTER_BIGRAM, context * hot_keys.has(context), trigram_counts["n"]
        ),
        _aggregate_counts(_SPREAD_BIGRAM, bigram[is_hot], n[is_hot], middle[is_hot]),
        _aggregate_bigram_counts(middle[~is_hot], last[~is_hot], n[~is_hot], hot_keys),
    ]
    return pa.concat_tables(tables)


def _aggregate_bigram_counts(
    middle: np.ndarray, last: np.ndarray, n: np.ndarray, hot_keys: KeyIndex
) -> pa.Table:
    context_stats = _aggregate_counts(_AFTER_WORD, middle * hot_keys.has(middle), n)
    return pa.concat_tables(
        [context_stats, _aggregate_counts(_BEFORE_WORD, last, np.ones_like(n))]
    )


def _aggregate_counts(
    kind: int, ngrams: np.ndarray, n: np.ndarray, middle: np.ndarray | None = None
) -> pa.Table:
    unique_rows, group_ids = factorize_keys(ngrams)
    middle = (
        np.zeros_like(unique_rows)
        if middle is None
        else middle[unique_rows].view(np.int64)
    )
    keys = np.full(len(unique_rows), kind), ngrams[unique_rows].view(np.int64), middle
    return pa.table(dict(zip(_COUNT_KEYS, keys)) | _compute_group_stats(group_ids, n))


def _attach_backoff_counts(
    sent: bytes, words: np.ndarray, totals: _GlobalStats, shards: int
) -> pa.Table:
    """Attach the counts of each trigram's last word and suffix bigram, then reshard by middle word."""
    trigram_counts = _merge_duplicate_counts(np.frombuffer(sent, _TRIGRAM_DTYPE))
    trigram, context, suffix = _keys(trigram_counts)
    unique_rows, group_ids = factorize_keys(suffix)
    n_suffix = totals.completed(
        _SPREAD_BIGRAM, suffix[unique_rows], {"n": np.bincount(group_ids)}
    )["n"]
    n_last = _lookup_word_counts(trigram_counts["last"][unique_rows], words, totals)
    seen_suffix = np.zeros(len(trigram_counts), np.int64)
    seen_suffix[unique_rows] = _sum_by_group(group_ids, trigram_counts["n"])
    counts = n_last[group_ids], trigram_counts["n"], n_suffix[group_ids], seen_suffix
    records = _to_records(
        _BACKOFF_DTYPE, *(trigram_counts[name] for name, _ in _WORD_FIELDS), *counts
    )
    return pa.table(
        parcels.pack(
            records,
            _select_shard_keys(trigram_counts["middle"], context, trigram, totals.hot),
            shards,
        )
    )


def _compute_shard_weights(
    sent: bytes, words: np.ndarray, totals: _GlobalStats
) -> pa.Table:
    """Compute the weights of a shard keyed by middle word, excluding hot n-grams."""
    records = np.frombuffer(sent, _BACKOFF_DTYPE)
    (trigram, context, suffix), n, has_suffix_count = (
        _keys(records),
        records["n"].copy(),
        records["seen_suffix"] > 0,
    )

    unique_rows, group_ids = factorize_keys(records["middle"])
    word = records["middle"][unique_rows]
    raw_counts = _sum_by_group(group_ids, n)
    stats = totals.completed(
        _AFTER_WORD,
        word,
        _compute_group_stats(group_ids, records["n_suffix"] * has_suffix_count),
    )
    backoff_weight = totals.spare(_AFTER_WORD, stats)
    unigram_prob = totals.word_probability(_lookup_word_counts(word, words, totals))
    discounted_prob = (
        totals.discounted(_AFTER_WORD, records["n_suffix"]) / stats["n"][group_ids]
    )
    backoff_prob = backoff_weight[group_ids] * totals.word_probability(
        records["n_last"]
    )
    word_weights = _build_weight_rows(
        word,
        _quantize_weights(np.log(unigram_prob / totals.floor))
        + _quantize_weights(np.log(backoff_weight)),
        raw_counts,
    )
    bigram_weights = _build_weight_rows(
        suffix,
        _quantize_weights(np.log1p(discounted_prob / backoff_prob)),
        records["seen_suffix"],
    )

    unique_rows, group_ids = factorize_keys(context)
    stats = totals.completed(
        _AFTER_BIGRAM, context[unique_rows], _compute_group_stats(group_ids, n)
    )
    backoff_weight = totals.spare(_AFTER_BIGRAM, stats)
    discounted_prob, backoff_prob = totals.discounted(_AFTER_BIGRAM, n) / stats["n"][
        group_ids
    ], backoff_weight[group_ids] * (discounted_prob + backoff_prob)
    context_weights = _build_weight_rows(
        ~context[unique_rows],
        _quantize_weights(np.log(backoff_weight)),
        stats["n"],
        is_context=True,
    )
    tables = [
        word_weights.filter(~totals.hot.has(word)),
        bigram_weights.filter(has_suffix_count & ~totals.hot.has(suffix)),
        context_weights.filter(~totals.hot.has(context[unique_rows])),
        _build_weight_rows(
            trigram, _quantize_weights(np.log1p(discounted_prob / backoff_prob)), n
        ),
    ]
    return pa.concat_tables(tables)


def _unpack_shard(shard: pa.Table) -> tuple[bytes, np.ndarray]:
    """Split a shard into its packed trigrams and its unpacked word counts."""
    trigram_parcels, word_parcels = (
        shard.filter(pc.field("is_word") == flag)["parcel"].to_pylist()
        for flag in (False, True)
    )
    return b"".join(trigram_parcels), parcels.unpack(word_parcels, _WORD_DTYPE)


def _lookup_word_counts(
    keys: np.ndarray, words: np.ndarray, totals: _GlobalStats
) -> np.ndarray:
    """Look up continuation counts. Most are 1, so `words` omits those. The start token's count is 0."""
    local_counts = np.append(words["n"], 1)[KeyIndex(words["gram"]).places(keys)] * (
        keys != BEGIN
    )
    return totals.completed(_BEFORE_WORD, keys, {"n": local_counts})["n"]


def _build_weight_rows(
    ngrams: np.ndarray,
    weights: np.ndarray,
    raw_counts: np.ndarray | int = 0,
    is_context: bool = False,
) -> pa.Table:
    """Build `_WEIGHTS_SCHEMA` rows. A bigram's context row belongs to another pass, so it uses the inverted hash."""
    columns = (
        ngrams.view(np.int64),
        weights,
        np.full(len(ngrams), raw_counts),
        np.full(len(ngrams), is_context),
    )
    return pa.table(list(columns), ["gram", "weight", "seen", "is_context"])


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights / WEIGHT_UNIT).astype(np.int64)


def _keys(counted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of each trigram, its context (first two words) and its suffix (last two words)."""
    context = extend_ngram_hashes(counted["first"], counted["middle"])
    return (
        extend_ngram_hashes(context, counted["last"]),
        context,
        extend_ngram_hashes(counted["middle"], counted["last"]),
    )


def _extract_last_words(bigrams: Columns) -> np.ndarray:
    """Recover each bigram's last word. For a fixed first word, hash extension is its own inverse."""
    return extend_ngram_hashes(bigrams["middle"], bigrams["gram"])


def _sum_by_group(group_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids, counts).astype(np.int64)


def _compute_group_stats(group_ids: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
    """Compute `_SUM_COLUMNS` for each group, ignoring entries whose `n` is zero."""
    return {
        name: _sum_by_group(group_ids, values)
        for name, values in zip(
            _SUM_COLUMNS, (n, n > 0, n == 1, n == 2, n == 3, n == 4)
        )
    }


def _merge_duplicate_counts(counted: np.ndarray) -> np.ndarray:
    unique_rows, group_ids = factorize_keys(_keys(counted)[0])
    distinct = counted.take(unique_rows)
    distinct["n"] = _sum_by_group(group_ids, counted["n"])
    return distinct


def _to_records(dtype: np.dtype, *columns: np.ndarray | pa.Array) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, dtype))


def _to_numpy_columns(table: pa.Table) -> Columns:
    unsigned_columns = ("gram", "middle")
    return {
        name: table[name].to_numpy().view("u8" if name in unsigned_columns else "i8")
        for name in table.column_names
    }
