"""Histograms built from bundled features match the histograms built for each feature separately."""

import numpy as np
import pytest

from keepwatch.ml import bins
from keepwatch.ml.votes import VotingTree


@pytest.mark.parametrize(
    ("users", "indicators", "most_additions"),
    [(1, 6, 5), (60_000, 6, 2), (60_000, 5000, 3)],
)
def test_feature_bundling_builds_exact_histograms_with_few_add_calls(
    monkeypatch, users, indicators, most_additions
):
    rng = np.random.default_rng(2)
    feature_bins = bins.Bins([np.arange(31)] * 3, 32, indicators)
    code_ranges = [(0, 32), (3, 11), (7, 8), (0, 3), (3, indicators + 1)]
    codes = np.array(
        [rng.integers(*bounds, users) for bounds in code_ranges],
        feature_bins._code_type,
    )
    labels = rng.integers(0, 500, users).astype(float)
    weights = rng.poisson(1, (1, users)).astype(np.uint8)
    children = np.array([[1, 2], [-1, -1], [3, 4], [-1, -1], [-1, -1]])
    tree = VotingTree(np.array([0, 0, 1, 0, 0]), children, np.array([1, -1, 0]))

    expected = np.zeros((2, feature_bins.numeric_cells + indicators + 2), complex)
    for histogram, node_mask in zip(
        expected, (codes[0] > 20, codes[0] <= 10), strict=True
    ):
        weighted_stats = (1 + 1j * labels) * weights[0] * node_mask
        histogram[-1] = weighted_stats.sum()
        for feature_index, feature_codes in enumerate(codes):
            np.add.at(
                histogram[min(feature_index, 3) * 32 :], feature_codes, weighted_stats
            )

    actual = np.zeros_like(expected)
    add_calls = []
    original_add = bins._FeatureBundle.add
    monkeypatch.setattr(
        bins._FeatureBundle,
        "add",
        lambda *args: add_calls.append(1) or original_add(*args),
    )
    feature_bins._add_block(actual, (codes, labels, weights), [10, 20], {0: tree})
    np.testing.assert_array_equal(actual, expected)
    assert len(add_calls) <= most_additions


def test_merges_only_blocks_with_the_same_number_of_code_rows():
    blocks = [
        (np.zeros((num_rows, 4)), np.zeros(4), np.zeros((2, 4)))
        for num_rows in (3, 3, 2)
    ]
    assert [codes.shape for codes, _, _ in bins._merge_blocks(iter(blocks))] == [
        (3, 8),
        (2, 4),
    ]
