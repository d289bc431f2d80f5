"""From raw documents to a training mix: drop toxic texts, near duplicates, repeated passages and benchmark leaks.

Each stage takes a Spark session, the output of the previous stage, and the directory of the corpus tables.
Run it as `python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import decontamination, mixing, repeats, simhash, toxicity
from tickwright.llm.queries import (
    read_corpus_table,
    plan_standard_mix,
    train_toxicity_from_labels,
)
from tickwright.llm.steps import drop_scratch_tables, settle
from tickwright.session import build_session

# A repeated passage is removed if it meets either threshold. The byte threshold is about 50 words of prose.
MIN_PASSAGE_WORDS = 51
MIN_PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on confirmed toxic examples. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs,
        train_toxicity_from_labels(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id (nulls last). Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages, drop documents that become empty, and recompute `n_chars`."""
    deduped_df = repeats.remove_repeats(
        docs, MIN_PASSAGE_BYTES, words=MIN_PASSAGE_WORDS
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the sharded training mix, with one row per document chunk. Texts with no words produce no rows."""
    return mixing.materialize_mix(docs, plan_standard_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_tables = []
    for _, stage in STAGES:
        result = settle(stage(spark, docs, sf_dir))
        drop_scratch_tables(*scratch_tables)
        docs, scratch_tables = result.rows, [result]
    return docs


def main() -> None:
    """Run the pipeline and write the mix as Parquet, partitioned by shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    mix = run(build_session("corpus pipeline"), args.data)
    mix.sortWithinPartitions("shard", "position").write.partitionBy("shard").parquet(
        args.output
    )


if __name__ == "__main__":
    main()
