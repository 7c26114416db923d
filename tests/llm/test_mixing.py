"""Tests that raking matches a reference implementation and that samples meet their target shares."""

import re

import numpy as np
import pandas as pd
import pytest

from keepwatch.llm import jobs
from keepwatch.llm.mixing import (
    Marginal,
    Mixer,
    TemperatureTarget,
    keyword_topic,
    word_count,
)
from tests.llm import corpus
from tests.llm.corpus import (
    by_id,
    documents,
    empty_documents,
    edge_case_documents,
    prose,
)

TARGETS = {
    "source": {"web": 0.5, "books": 0.3, "news": 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"arts": 0.25, "law": 0.75},
}
MARGINALS = [Marginal(column, shares) for column, shares in TARGETS.items()]


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Generate document metadata skewed towards one source, with language dependent on source."""
    rng, size = np.random.default_rng(0), 30_000
    source = rng.choice(["web", "books", "news"], size, p=[0.7, 0.15, 0.15])
    return pd.DataFrame(
        {
            "doc_id": range(size),
            "source": source,
            "lang": np.where(
                rng.random(size) < np.where(source == "web", 0.8, 0.5), "en", "de"
            ),
            "topic": rng.choice(["arts", "law"], size),
            "words": rng.integers(1, 400, size),
        }
    )


@pytest.fixture(scope="module")
def table(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("mix") / "rows.parquet"
    rows.to_parquet(path)
    return spark.read.parquet(str(path))


def reference_raking_weights(
    rows: pd.DataFrame, fraction: float, columns=tuple(TARGETS)
) -> pd.Series:
    weights = pd.Series(1.0, rows.index)
    for column in columns * 40:
        target_tokens = fraction * rows.words.sum() * rows[column].map(TARGETS[column])
        weights *= target_tokens / (weights * rows.words).groupby(
            rows[column]
        ).transform("sum")
    return weights


def token_shares(df: pd.DataFrame, weight_col: str, group_col: str) -> dict:
    tokens = (df[weight_col] * df.words).groupby(df[group_col]).sum()
    return (tokens / tokens.sum()).to_dict()


def test_probabilities_match_reference_raking_and_sample_meets_targets(rows, table):
    mixed_df = Mixer(MARGINALS, fraction=0.2, tolerance=1e-7).draw(table, "words")
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD",
        mixed_df._jdf.queryExecution().executedPlan().toString(),
    )
    result = by_id(mixed_df)
    np.testing.assert_allclose(
        result.probability, reference_raking_weights(rows, 0.2), rtol=1e-5
    )
    for column, target_shares in TARGETS.items():
        assert token_shares(result, "sampled", column) == pytest.approx(
            target_shares, abs=0.02
        )


def test_join_based_raking_matches_reference_for_many_cells(rows, table, configure):
    configure({"spark.keepwatch.maxGroupRows": "5"})
    result = by_id(
        Mixer(MARGINALS[:2], fraction=0.2, tolerance=1e-3).draw(table, "words")
    )
    np.testing.assert_allclose(
        result.probability,
        reference_raking_weights(rows, 0.2, ("source", "lang")),
        rtol=1e-3,
    )


def test_shortfall_of_saturated_cells_is_redistributed(table):
    result = by_id(Mixer(MARGINALS, fraction=0.45).draw(table, "words"))
    assert result.probability.max() == 1
    for column, target_shares in TARGETS.items():
        assert token_shares(result, "probability", column) == pytest.approx(
            target_shares, abs=1e-3
        )


def test_undersized_source_is_fully_sampled_with_warning(table, caplog):
    result = by_id(
        Mixer([Marginal("source", {"books": 9, "web": 1, "absent": 5})]).draw(
            table, "words"
        )
    )
    max_probabilities = result.groupby("source").probability.max()
    assert (max_probabilities["books"], max_probabilities["news"]) == (1, 0)
    assert (
        result[result.source == "books"].sampled.all()
        and not result[result.source == "news"].sampled.any()
    )
    assert "cannot meet all target shares" in caplog.text


def test_preserves_edge_case_rows_and_treats_null_as_category(spark):
    marginals = [
        Marginal("source", TemperatureTarget(1.0)),
        Marginal("lang", TemperatureTarget(1.0)),
    ]
    result = by_id(Mixer(marginals).draw(edge_case_documents(spark), word_count()))
    assert len(result) == len(corpus.EDGE_CASE_ROWS) and (result.tokens == "mine").all()
    assert result.probability[
        [corpus.NULL, corpus.SYMBOLS, corpus.LONG]
    ].tolist() == pytest.approx([0, 0.5, 0.5])
    assert result.sampled[corpus.REPEATED].nunique() == 1
    assert Mixer(marginals).draw(empty_documents(spark), word_count()).isEmpty()


def test_topic_and_word_count_use_full_text(spark):
    # The email address is synthetic test data.
    texts = [
        f"{prose(1, 5000)} LICENSED to x@example.com",
        "write\nto  x@example.com",
        "a = b",
        "",
        None,
    ]
    result = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(keyword_topic(), word_count())
        .collect()
    )
    assert result == [
        ("legal", 5003),
        ("contact", 3),
        ("technical", 3),
        ("general", 0),
        ("general", None),
    ]


def test_source_mix_job_meets_temperature_scaled_shares(spark, medium_tables):
    result = by_id(jobs.source_mix(spark, medium_tables)).rename(
        columns={"n_tokens": "words"}
    )
    assert (result.probability * result.words).sum() == pytest.approx(
        result.words.sum() / 2, rel=1e-3
    )
    for column, exponent in {"source": 0.5, "lang": 0.7, "topic": 0.9}.items():
        scaled = result.words.groupby(result[column]).sum() ** exponent
        assert token_shares(result, "probability", column) == pytest.approx(
            (scaled / scaled.sum()).to_dict(), rel=1e-2
        )
