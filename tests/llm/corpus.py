"""Small synthetic test corpora with invented words, languages and insults, plus edge-case rows."""

import random
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwatch.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score predicted margin label key id class_id bucket size count tokens total factor probability sampled n n_tokens "
    "shard notices family document col code rank"
).split()


def generate_words(
    syllables: str = "ka lo mi nu pe ra si tu vo ze", count: int = 400, seed: int = 0
) -> list[str]:
    """Generate distinct words, each made of two to four of the given syllables."""
    rng, words = random.Random(seed), {}
    while len(words) < count:
        words["".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))] = None
    return list(words)


WORDS = generate_words()


def prose(seed: int, length: int = 60, words: Sequence[str] = WORDS) -> str:
    """Generate random sentences, sampling earlier entries of ``words`` more often."""
    sampled_words = random.Random(seed).choices(
        words, [1 / (rank + 8) for rank in range(len(words))], k=length
    )
    return " ".join(
        f"{' '.join(sampled_words[start : start + 9]).capitalize()}."
        for start in range(0, length, 9)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


NULL, EMPTY, BLANK, SYMBOLS, ONE_WORD, MIXED_SCRIPTS, LONG, REPEATED = range(1000, 1008)
EDGE_CASE_ROWS = [
    (NULL, None, None, None),
    (EMPTY, "", "en", "web"),
    (BLANK, " \n\t ", None, "web"),
    (SYMBOLS, "?! -- ***", "en", None),
    (ONE_WORD, "Kalo", "en", "web"),
    (MIXED_SCRIPTS, "İstanbul 東京 café \U0001f600 \x00 ΣΟΦΟΣ", "en", "web"),
    (LONG, prose(1, 60_000), "en", "books"),
    (REPEATED, prose(-7), "en", "web"),
    (REPEATED, prose(-7), "en", "web"),
    (None, prose(987_654), "en", "web"),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a three-partition documents DataFrame from the texts, with ids starting at 0."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    ).coalesce(2)


def empty_documents(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, [], DOCUMENT_SCHEMA)


def by_id(result: DataFrame) -> pd.DataFrame:
    """Collect a result to pandas, indexed and sorted by ``doc_id``."""
    return result.toArrow().to_pandas().set_index("doc_id").sort_index()


def held_out_with_labels(result: DataFrame, data_dir: str, table: str) -> pd.DataFrame:
    """Return the held-out rows of a result joined with their ground-truth labels."""
    labelled = by_id(result).join(
        pd.read_parquet(f"{data_dir}/{table}.parquet").set_index("doc_id"), how="inner"
    )
    return labelled[labelled.held_out]
