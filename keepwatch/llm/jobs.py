"""Jobs that run the corpus operators on a directory of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``. ``labels`` has ``doc_id`` and the 0/1 labels
``quality`` and ``toxic`` for a subset of the documents. ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwatch import files
from keepwatch.llm.binary_codes import (
    BinaryEncoder,
    most_common_length,
    filter_valid_vectors,
)
from keepwatch.llm.hamming_search import find_nearest_codes
from keepwatch.llm.language import fit_language_identifier
from keepwatch.llm.licenses import LicenseScanner
from keepwatch.llm.masked_model import MaskedModelTrainer
from keepwatch.llm.mixing import (
    Marginal,
    Mixer,
    TemperatureTarget,
    keyword_topic,
    word_count,
)
from keepwatch.llm.near_duplicates import NearDuplicateDetector
from keepwatch.llm.packing import SequencePacker
from keepwatch.llm.quality import fit_quality_classifier
from keepwatch.llm.tokenizer import BytePairTokenizer
from keepwatch.llm.toxicity import fit_toxicity_classifier
from keepwatch.llm.vector_search import build_vector_index
from keepwatch.operators.joins import lookup
from keepwatch.runtime import materialize

# Brute-force DuckDB reference query for ``nearest_sign_codes``.
NEAREST_SIGN_CODES_SQL = """
WITH usable AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), codes AS (
    SELECT vec_id, array_to_string(list_transform(embedding, lambda x: if(x > 0, '1', '0')), '')::BIT AS code
    FROM usable
    WHERE len(embedding) = (SELECT len(embedding) FROM usable GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
), pairs AS (
    SELECT query.vec_id AS query_id, other.vec_id, bit_count(xor(query.code, other.code))::INTEGER AS distance
    FROM codes AS query JOIN codes AS other ON other.vec_id != query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INTEGER AS rank, vec_id, distance
FROM pairs
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def join_text_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Join texts to their non-null labels. The result is materialized because fitting reads it several times."""
    non_null_labels = labels.select("doc_id", label_col).where(
        F.col(label_col).isNotNull()
    )
    return materialize(
        lookup(docs.select("doc_id", "text"), non_null_labels, "doc_id", "inner").drop(
            "doc_id"
        )
    )


def build_balanced_mixer(topic: str | Column) -> Mixer:
    """Build a mixer that samples half the tokens, downweighting large sources most, then languages, then topics."""
    return Mixer(
        [
            Marginal("source", TemperatureTarget(0.5)),
            Marginal("lang", TemperatureTarget(0.7)),
            Marginal(topic, TemperatureTarget(0.9)),
        ]
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(3, 1)
    )
    model = fit_language_identifier(docs.where("NOT held_out"))
    return model.predict(docs.select("doc_id", "held_out", "text")).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours by Euclidean distance for each embedding with an id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return (
        build_vector_index(embeddings)
        .search(embeddings.where("vec_id % 100 = 0"))
        .orderBy("query_id", "rank")
    )


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 10 nearest binary-quantised embeddings by Hamming distance for each id divisible by 50."""
    embeddings = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    encoder = BinaryEncoder.signs(
        most_common_length(embeddings, F.array_size("embedding"))
    )
    codes = materialize(encoder.with_codes(embeddings).drop("embedding"))
    return find_nearest_codes(codes, codes.where("vec_id % 50 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on labels from the three quarters that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(4, 2).alias("held_out"), "text"
    )
    train_docs = join_text_labels(
        docs.where("NOT held_out"), read_table(spark, data_dir, "labels"), "toxic"
    )
    scored = fit_toxicity_classifier(train_docs).predict(docs)
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        "predicted",
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a weighted Jaccard similarity threshold of 0.8 on five-word shingles."""
    return NearDuplicateDetector().classes(read_table(spark, data_dir, "documents"))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-log-likelihood and perplexity under a masked model trained on all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return MaskedModelTrainer().fit(docs).score(docs).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on labels from the four fifths that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(5, 0).alias("held_out"), "text"
    )
    train_docs = join_text_labels(
        docs.where("NOT held_out"), read_table(spark, data_dir, "labels"), "quality"
    )
    return (
        fit_quality_classifier(train_docs)
        .predict(docs)
        .select("doc_id", "held_out", "score", "predicted", "margin")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a sample balanced by source, language and topic."""
    docs = read_table(spark, data_dir, "documents")
    doc_metadata = docs.select(
        "doc_id",
        "source",
        "lang",
        keyword_topic().alias("topic"),
        word_count().alias("n_tokens"),
    )
    return build_balanced_mixer("topic").draw(materialize(doc_metadata), "n_tokens")


def sequence_placements(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 tokens and return the placement of each chunk."""
    return SequencePacker(BytePairTokenizer.from_file(tokenizer_file)).placements(
        read_table(spark, data_dir, "documents")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per licence notice. A document without notices gets one row with null notice fields."""
    scanned = LicenseScanner().scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.select("doc_id", F.inline_outer("notices"))
