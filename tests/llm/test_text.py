"""Tests for array-based text processing against pure Python reference implementations."""

from collections import Counter

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from keepwatch.llm.arrays import Ragged, lengths_to_offsets
from keepwatch.llm.calibration import Sigmoid
from keepwatch.llm.frames import sample_texts, with_text_columns
from keepwatch.llm.sums import sum_arrays
from keepwatch.llm.text import tokenize

TEXTS = st.lists(
    st.text("abAB1éÉ́東京 \n.,!\U0001f600", max_size=30), min_size=1, max_size=6
)
ROWS = st.lists(st.lists(st.integers(1, 4), max_size=6), min_size=1, max_size=6)


def make_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged(
        np.array(sum(rows, []), np.uint64),
        lengths_to_offsets(np.array(list(map(len, rows)))),
    )


def assert_one_to_one(values: list, hashes: list) -> None:
    assert (
        len(set(zip(values, hashes, strict=True)))
        == len(set(values))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_tokenize_matches_regex_and_hashes_tokens_consistently(texts, symbols):
    pattern = r"[東京]|[abAB1éÉ́]+" + symbols * r"|[.,!\U0001f600]+"
    expected = [regex.findall(pattern, text.lower()) for text in texts]
    hashes = tokenize(texts, symbols=symbols).hashes
    assert hashes.lengths.tolist() == list(map(len, expected))
    assert_one_to_one(sum(expected, []), hashes.values.tolist())
    assert (
        hashes.rows()[-1].tolist()
        == tokenize(texts[-1:], symbols=symbols).hashes.values.tolist()
    )


@settings(deadline=None)
@given(ROWS)
def test_ragged_operations_respect_row_boundaries(rows):
    array = make_ragged(rows)
    assert array.sums().tolist() == list(map(sum, rows))
    assert array.shifted(2).tolist() == sum(
        (([0, 0] + row)[: len(row)] for row in rows), []
    )
    assert array.shifted(-2).tolist() == sum(((row + [0, 0])[2:] for row in rows), [])
    trigrams = [
        tuple(row[max(end - 2, 0) : end + 1]) for row in rows for end in range(len(row))
    ]
    assert_one_to_one(trigrams, array.ngrams(3)[-1].tolist())
    distinct, counts = array.counted()
    expected = [pair for row in rows for pair in sorted(Counter(row).items())]
    assert list(zip(distinct.values.tolist(), counts.tolist(), strict=True)) == expected


def test_with_text_columns_preserves_length_and_order_and_handles_null_and_invalid_utf8(
    spark,
):
    # The 0xFF byte is deliberately invalid UTF-8.
    text_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN string(X'61FF62') ELSE repeat('é', int(1000 * id)) END AS text"
    docs = spark.range(0, 200, 1, 1).selectExpr("id", text_expr)
    lengths = with_text_columns(docs, lambda batch: [list(map(len, batch))], "n long")
    assert [row.n for row in lengths.select("n").collect()] == [
        0,
        3,
        *range(2000, 200_000, 1000),
    ]


def test_sample_texts_is_stratified_deduplicated_and_independent_of_partitioning(spark):
    labelled = spark.range(6000).selectExpr(
        "int(id < 4) AS label", "string(least(id, 4000)) AS text"
    )
    sample = sorted(sample_texts(labelled, 1000).collect())
    assert len(set(sample)) == len(sample)
    assert Counter(row.label for row in sample) == {
        0: pytest.approx(1000, rel=0.1),
        1: 4,
    }
    assert sample == sorted(
        sample_texts(labelled.unionAll(labelled).repartition(5), 1000).collect()
    )


def test_sum_arrays_aggregates_across_partitions(spark):
    def count_ids(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 20_000, minlength=20_000)
            for batch in batches
        )

    assert (
        sum_arrays(spark.range(0, 50_000, 1, 4), count_ids, 20_000, np.int64).tolist()
        == [3] * 10_000 + [2] * 10_000
    )
    assert not sum_arrays(spark.range(0), count_ids, 20_000, np.int64).any()


def test_calibration_recovers_known_sigmoid_and_stays_finite_on_separable_data():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    weights = np.ones(20_000)
    fitted = Sigmoid(3.0).fitted(
        margins, (rng.random(20_000) < Sigmoid(1.5, -1.0)(margins)).astype(int), weights
    )
    np.testing.assert_allclose([fitted.slope, fitted.intercept], [1.5, -1.0], atol=0.06)
    assert (
        3 < Sigmoid(3.0).fitted(margins, (margins > 0).astype(int), weights).slope < 100
    )
