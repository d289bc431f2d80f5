"""Predefined corpus queries over a directory with the tables `documents`, `labels`, `pages` and `benchmark`."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import (
    decontamination,
    fertility,
    language,
    mixing,
    perplexity,
    repeats,
    simhash,
    toxicity,
    url_filter,
)
from tickwright.llm.kneser_ney import train_kneser_ney
from tickwright.llm.url_filter import ALLOW, BLOCK, Rule
from tickwright.llm.vocabularies import Vocabulary
from tickwright.plans.joins import lookup_join

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_from_labels(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train a toxicity model with documents labelled toxic as positives and their fraction of `labels` as the class prior."""
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    return toxicity.train_toxicity(
        docs, labels.filter("toxic = 1").select("doc_id"), prior
    )


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mixing.plan_mix(
        docs, lambda sources: cycle((3, 1, 2)), total_share=1.5, max_epochs=2
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth of the documents are held out of training to measure accuracy."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _fold(5) == 0
    scores = toxicity.score_toxicity(
        docs,
        train_toxicity_from_labels(docs.filter(~held_out), labels.filter(~held_out)),
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using `URL_RULES`, falling back to its host's path templates.

    A page whose path ends in the id of a labelled document inherits that label: bad if low quality or toxic.
    """
    doc_id = F.regexp_extract(
        "url", r"://[^?#]*/([0-9]+)(\.html?|/)?([?#]|$)", 1
    ).try_cast("long")
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS bad"
    )
    return url_filter.filter_urls(
        lookup_join(pages, labels, ["doc_id"], "left"), URL_RULES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    mix = plan_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    sampled_counts = mix.pieces.groupBy("row_key").agg(F.sum("n_words").alias("taken"))
    documents = mix.documents.join(sampled_counts, "row_key", "left").fillna(0, "taken")
    return documents.select(
        "row_key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, using a trigram model trained on all high-quality documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    trusted = perplexity.select_trusted_texts(docs, labels.filter("quality = 1"))
    return perplexity.evaluate_perplexity(docs, train_kneser_ney(trusted))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing repeated 400-byte substrings, and a digest of the remaining text.

    Passages of over 50 words are often shorter than 400 bytes. The last two columns report those that repeat.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    span_bytes_sql = "aggregate({}, 0L, (sum, span) -> sum + span.stop - span.start)"
    return repeats.find_repeated_spans(docs, length=400, words=51).selectExpr(
        "doc_id",
        "n_bytes",
        f"{span_bytes_sql.format('spans')} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        f"{span_bytes_sql.format('passages')} AS n_passage_bytes",
        "size(passages) > 0 AS has_repeated_passage",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate cluster."""
    clusters = simhash.near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    predictions = language.identify_language(
        docs, language.train_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, allowing at most one edit per ten characters."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, items)


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using a vocabulary with byte fallback."""
    docs = read_corpus_table(spark, data_dir, "documents")
    evaluated = fertility.evaluate_quality(docs, Vocabulary.load("piece_bpe_32k.model"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
