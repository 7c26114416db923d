"""From raw documents to packed training sequences: language, quality, near duplicates, mixing and packing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the last
filters rows and leaves all columns unchanged, including extra ones. All stages accept an empty DataFrame.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwatch.llm.jobs import build_balanced_mixer, join_text_labels, read_table
from keepwatch.llm.language import fit_language_identifier
from keepwatch.llm.mixing import keyword_topic, word_count
from keepwatch.llm.near_duplicates import NearDuplicateDetector
from keepwatch.llm.packing import SequencePacker
from keepwatch.llm.quality import fit_quality_classifier
from keepwatch.llm.tokenizer import BytePairTokenizer
from keepwatch.runtime import materialize

MIN_LANGUAGE_SCORE = 0.4


def _filter_by_score(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents on the columns added by ``score_fn``, returning only the original columns, unchanged."""
    wrapped_df = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("document")
    )
    return score_fn(wrapped_df).where(condition).select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the ``lang`` column.

    If that column is empty, there are no labels to train on and all rows are kept.
    """
    model = fit_language_identifier(docs)
    return (
        _filter_by_score(docs, model.predict, F.col("score") >= MIN_LANGUAGE_SCORE)
        if model.families
        else docs
    )


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. Without labels, keep all rows."""
    model = fit_quality_classifier(
        join_text_labels(docs, read_table(spark, sf_dir, "labels"), "quality")
    )
    return _filter_by_score(docs, model.predict, F.col("predicted") == 1)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID in each cluster. Rows with a null ID are dropped."""
    return NearDuplicateDetector().drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balanced by source, language and topic. A null source or language is its own group."""
    mixer = build_balanced_mixer(keyword_topic())
    return _filter_by_score(
        docs, lambda df: mixer.draw(df, word_count()), F.col("sampled")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null and empty texts are skipped."""
    return SequencePacker(BytePairTokenizer.from_file()).placements(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_texts),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder of the documents and labels tables")
    parser.add_argument("output", help="a new folder for the placements")
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), options.data
    ).write.parquet(options.output)
