"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the top n-grams in descending order of frequency. A text is assigned the language whose profile
has the smallest out-of-place distance to its own.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.texts import TextNormalizer, find_sorted, map_each_text, run_starts
from tickwright.plans.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# N-grams have one to three characters, so their code points pack losslessly into one integer.
_CODE_POINT_BITS = 21

# A task flushes its per-language counts once it has buffered this many n-grams.
_MAX_BUFFERED_NGRAMS = 2**22


@dataclass(frozen=True)
class LanguageProfiles:
    """`ranks[g, l]` is the rank of `grams[g]` in the profile of `languages[l]`, or -1 if it is absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def train_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile of the top `size` n-grams per `lang` from each full `text`; ties go to the smaller n-gram.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time. More than
    `MAX_LANGUAGES` languages raises `ValueError`, which bounds the cost of collecting and broadcasting profiles.
    """
    texts = docs.filter(F.col("lang").isNotNull()).select(
        "lang", F.col("text").cast("binary")
    )
    counts = (
        texts.mapInArrow(_count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .sum("n")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("sum(n)"), "gram")
    )
    top_ngrams = materialize(
        counts.select("lang", "gram", rank.alias("rank")).filter(F.col("rank") <= size)
    )
    if top_ngrams.filter("rank = 1").count() > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values.")
    entries = top_ngrams.toArrow()
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_indices = np.unique(entries["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[ngram_indices, language_indices] = entries["rank"].to_numpy() - 1
    return LanguageProfiles(list(languages), ngrams, ranks, size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row of `docs` (`doc_id`, `text`), without a shuffle.

    An n-gram missing from a language's profile gets a penalty equal to the profile size. The score is 1 for
    identical profiles and 0 for disjoint ones. Ties go to the first language in code point order.
    The prediction is `und` with score 0 if the text is null or has no letters, or if `profiles` is empty.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        (profiles.grams, profiles.ranks)
    )
    languages = profiles.languages
    size = profiles.size
    normalizer = TextNormalizer(str.isalpha)

    def predict_language(text: bytes) -> tuple[str, float]:
        ngrams, counts = _unique_with_counts(
            _extract_ngrams(normalizer.code_points(text))
        )
        if not (len(ngrams) and languages):
            return UNDETERMINED, 0.0
        # Pack count and index into one sort key to order by descending count, then by n-gram.
        profile = ngrams[
            np.sort(np.arange(len(ngrams)) - (counts << 32))[:size] & 0xFFFFFFFF
        ]
        vocabulary, ranks = broadcast_profiles.value
        found, indices = find_sorted(vocabulary, profile)
        language_ranks = ranks[indices]
        text_ranks = np.flatnonzero(found)[:, None]
        similarity = np.where(
            language_ranks < 0, 0, size - np.abs(language_ranks - text_ranks)
        ).sum(axis=0)
        best = similarity.argmax()
        return languages[best], similarity[best] / (size * len(profile))

    return map_each_text(
        docs.select("doc_id", "text"),
        predict_language,
        "lang_pred string, score double",
    )


def _extract_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Extract the character n-grams of each word in a normalized text, including the word's surrounding spaces."""
    code_points = code_points.astype(np.int64)
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    in_word = code_points[1:-1] != TextNormalizer.BLANK
    return np.concatenate([code_points[1:-1][in_word], bigrams, trigrams[in_word]])


def _unique_with_counts(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ngrams.sort()
    starts = run_starts(ngrams)
    return ngrams[starts], np.append(starts[1:], len(ngrams))[: len(starts)] - starts


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    normalizer = TextNormalizer(str.isalpha)
    buffers = defaultdict(list)
    buffered_size = 0

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffers:
            lang, arrays = buffers.popitem()
            ngrams, counts = _unique_with_counts(np.concatenate(arrays))
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            buffers[lang].append(
                ngrams := _extract_ngrams(normalizer.code_points(text.as_py() or b""))
            )
            buffered_size += len(ngrams) + 16
            if buffered_size >= _MAX_BUFFERED_NGRAMS:
                yield from flush_counts()
                buffered_size = 0
    yield from flush_counts()
