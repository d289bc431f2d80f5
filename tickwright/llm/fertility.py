"""Text quality rules based on word counts, repetition and the fertility of public tokenizers.

Prose in a given language tokenizes consistently. All-caps text, markup, mojibake and gibberish need more tokens per
character, trigger byte fallback, or repeat a few tokens, so they fall outside the bounds derived from the corpus.
"""

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.quantiles import binned_quantiles
from tickwright.llm.steps import settle
from tickwright.llm.texts import map_each_text, run_starts
from tickwright.llm.vocabularies import Vocabulary, WordEncoder
from tickwright.plans.joins import lookup_join

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

# Entropy is averaged over windows of at most this many tokens, so that it doesn't grow with the text's length.
ENTROPY_WINDOW_TOKENS = 128

# Minimum interquartile range used to compute each metric's bounds. Without this floor, a single emoji could get a
# text rejected in a language where most texts have no byte fallback.
MIN_SPREADS = {"chars_per_token": 0.1, "fallback_share": 0.02, "token_entropy": 0.015}

# Short prose has fewer repeats than long prose, so high entropy alone does not indicate low quality.
METRICS_WITHOUT_UPPER_BOUND = {"token_entropy"}

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string,
    n_tokens long, chars_per_token double, fallback_share double, token_entropy double
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a text."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # Tukey fence multiplier: the bounds extend this many interquartile ranges beyond the quartiles.
    fence: float = 3.0
    # Minimum number of usable texts a language needs to get its own bounds.
    min_band_texts: int = 30


def evaluate_quality(
    docs: DataFrame, vocabulary: Vocabulary, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the `compute_text_metrics` columns plus `base_failed`, `band`, `outside` and `kept` for each row.

    A text fails the base rules if it is too short or too repetitive. The remaining texts determine the corpus-wide
    bounds and are kept if all their metrics are within them (inclusive). `outside` lists the out-of-bounds metrics.
    A text is checked against the bounds for its `lang`, falling back to those for its script if the language is
    null or rare. If the script is also rare, `band` is null and only the base rules apply.
    A null text has no words and fails. Duplicate rows each count towards the bounds and appear in the output.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    metrics = settle(
        compute_text_metrics(docs, vocabulary).withColumn("base_failed", base_failed)
    ).rows
    bounds = settle(
        compute_rejection_bounds(metrics.filter("NOT base_failed"), rules)
    ).rows
    metrics_with_bounds = metrics
    for scope in ("lang", "script"):
        scope_bounds = bounds.filter(F.col("scope") == scope).select(
            F.col("name").alias(scope), F.struct("*").alias(f"{scope}_bands")
        )
        metrics_with_bounds = lookup_join(
            metrics_with_bounds, scope_bounds, [scope], "left"
        )
    band = F.coalesce("lang_bands", "script_bands")
    violations = [
        F.when(
            ~F.col(metric).between(band[f"{metric}_low"], band[f"{metric}_high"]),
            metric,
        )
        for metric in MIN_SPREADS
    ]
    failed_metrics = F.concat_ws(",", *violations)
    return metrics_with_bounds.select(
        *metrics.columns,
        F.concat(band["scope"], F.lit(":"), band["name"]).alias("band"),
        failed_metrics.alias("outside"),
        (~F.col("base_failed") & (failed_metrics == "")).alias("kept"),
    )


def compute_rejection_bounds(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute `<metric>_low` and `<metric>_high` for each `scope` (lang or script) and `name` with enough texts."""
    scoped = metrics.unpivot(
        list(MIN_SPREADS), ["lang", "script"], "scope", "name"
    ).dropna(subset="name")
    values = scoped.unpivot(["scope", "name"], list(MIN_SPREADS), "measure", "value")
    quartiles = binned_quantiles(
        values, ["scope", "name", "measure"], "value", {"q1": 0.25, "q3": 0.75}
    )
    bound_aggs = []
    for metric, min_spread in MIN_SPREADS.items():
        margin = F.when(
            F.col("measure") == metric,
            rules.fence * F.greatest(F.expr("q3 - q1"), F.lit(min_spread)),
        )
        upper_bound = (
            F.lit(math.inf)
            if metric in METRICS_WITHOUT_UPPER_BOUND
            else F.max(F.col("q3") + margin)
        )
        bound_aggs += [
            F.max(F.col("q1") - margin).alias(f"{metric}_low"),
            upper_bound.alias(f"{metric}_high"),
        ]
    return (
        quartiles.filter(F.col("n_values") >= rules.min_band_texts)
        .groupBy("scope", "name")
        .agg(*bound_aggs)
    )


def compute_text_metrics(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `lang` and the following metrics over each full `text`, without a shuffle:

    * `n_words`, `word_chars` (code points in words) and `n_symbols`;
    * `n_dup_lines`: non-blank lines that duplicate an earlier line;
    * `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text;
    * `script`: the most common script among its letters, or null;
    * `n_tokens`, `chars_per_token`, `fallback_share` (fraction of byte-fallback tokens) and `token_entropy` (1 if no
      token repeats within its window, 0 if there is only one distinct token). The last three are null without tokens.
    """
    encoder = WordEncoder(docs.sparkSession, vocabulary)

    def compute_metrics(text: bytes) -> tuple:
        words = text.split()
        characters = b"".join(words).decode(errors="replace")
        lines = [line for line in text.split(b"\n") if line.strip()]
        num_symbols = len(text) - len(text.translate(None, SYMBOLS))
        base_metrics = (
            len(words),
            len(characters),
            num_symbols,
            len(lines) - len(set(lines)),
            _count_repeated_words(words),
        )
        tokens = encoder.encode(words)
        if not len(tokens):
            return *base_metrics, None, 0, None, None, None
        token_metrics = (
            len(characters) / len(tokens),
            encoder.count_fallbacks(tokens) / len(tokens),
            _normalized_token_entropy(tokens),
        )
        return (
            *base_metrics,
            _detect_dominant_script(characters),
            len(tokens),
            *token_metrics,
        )

    return map_each_text(
        docs.select("doc_id", "lang", "text"), compute_metrics, _METRICS_SCHEMA
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[start:] for start in range(REPEAT_WINDOW_WORDS))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(Counter(ngrams).__getitem__, ngrams), np.int64) > 1
    return int(
        np.count_nonzero(
            np.convolve(is_repeated, np.ones(REPEAT_WINDOW_WORDS, np.int64))
        )
    )


def _normalized_token_entropy(tokens: np.ndarray) -> float:
    """Return the mean token entropy over equal-sized windows, normalized by the maximum for that window size."""
    num_windows = math.ceil(len(tokens) / ENTROPY_WINDOW_TOKENS)
    keys = np.sort(np.arange(len(tokens)) * num_windows // len(tokens) << 32 | tokens)
    counts = np.diff(np.append(run_starts(keys), len(keys)))
    max_entropy = math.log2(len(tokens) / num_windows)
    return (
        max(0.0, 1 - float(counts @ np.log2(counts)) / len(tokens) / max_entropy)
        if max_entropy
        else 0.0
    )


def _detect_dominant_script(characters: str) -> str | None:
    """Return the most common Unicode name prefix of the letters, such as LATIN or CJK. Break ties alphabetically."""
    counts = np.bincount(
        np.frombuffer(characters.encode("utf-32-le"), np.uint32), minlength=128
    )
    script_counts = Counter(LATIN=int(counts[65:91].sum() + counts[97:123].sum()))
    for code_point in np.flatnonzero(counts[128:]) + 128:
        if chr(code_point).isalpha():
            script_counts[
                unicodedata.name(chr(code_point), "UNNAMED").split()[0]
            ] += counts[code_point]
    return min(
        +script_counts,
        key=lambda script: (-script_counts[script], script),
        default=None,
    )
