"""Tests for BagMinHash signatures, the parity prefilter and clustering against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepwatch.llm import jobs, near_duplicates
from keepwatch.llm.arrays import Ragged, lengths_to_offsets
from keepwatch.llm.bagminhash import Bags, build_shingle_bags, compute_signatures
from keepwatch.llm.components import merge_components, empty_components
from keepwatch.llm.near_duplicates import NearDuplicateDetector
from keepwatch.llm.parity import build_parity_bitmaps, similarity_upper_bounds
from keepwatch.runtime import create_local_df
from tests.llm import corpus
from tests.llm.corpus import (
    by_id,
    documents,
    replace_random_words,
    empty_documents,
    edge_case_documents,
    prose,
)


def bag_of(text: str, width: int = 5) -> Counter:
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def jaccard(first: Counter, second: Counter) -> float:
    overlap = sum(min(first[key], second[key]) for key in first.keys() & second.keys())
    return overlap / (first.total() + second.total() - overlap)


def brute_force_clusters(texts: list[str]) -> list[int]:
    bags, cluster_ids = list(map(bag_of, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if cluster_ids[i] != cluster_ids[j] and jaccard(bags[i], bags[j]) >= 0.8:
            low, high = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def as_bags(*counters: dict[int, int]) -> Bags:
    elements = np.array([key for counter in counters for key in counter], np.uint64)
    weights = np.array(
        [weight for counter in counters for weight in counter.values()], np.int64
    )
    return Bags(
        Ragged(elements, lengths_to_offsets(np.array(list(map(len, counters))))),
        weights,
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 7}, {1: 6, 2: 1, 3: 2}),
        ({1: 3_000_000, 2: 10}, {1: 2_100_000, 2: 900_000}),
        (dict.fromkeys(range(1, 900), 1), dict.fromkeys(range(101, 1000), 1)),
        ({key: key for key in range(1, 60)}, {key: 60 - key for key in range(1, 60)}),
        ({1: 4}, {2: 4}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    num_hashes = 20_000
    similarity = jaccard(Counter(first), Counter(second))
    match_rate = np.equal(
        *compute_signatures(as_bags(first, second), num_hashes)
    ).mean()
    assert abs(match_rate - similarity) <= 4 * np.sqrt(
        similarity * (1 - similarity) / num_hashes
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "one", "la " * 500, *[prose(seed, 5 * seed) for seed in range(1, 40)]]
    batched = compute_signatures(build_shingle_bags(texts, 5), 128)
    assert batched.tolist() == [
        compute_signatures(build_shingle_bags([text], 5), 128)[0].tolist()
        for text in texts
    ]
    assert not batched[0].any() and batched[1:].all()


@settings(deadline=None, max_examples=50)
@given(st.integers(0, 1000), st.integers(20, 300), st.sampled_from([0.3, 0.8]))
def test_parity_prefilter_has_no_false_negatives(seed, length, threshold):
    original = prose(seed, length, corpus.WORDS[:6])
    texts = [
        " ".join(
            replace_random_words(original, n % 3, n).split()[: length * (20 - n) // 20]
        )
        for n in range(12)
    ]
    bags = build_shingle_bags(texts, 2)
    bounds = similarity_upper_bounds(
        build_parity_bitmaps(bags), bags.sizes, np.arange(12), threshold
    )
    exact = np.array(
        [
            [jaccard(bag_of(first, 2), bag_of(second, 2)) for second in texts]
            for first in texts
        ]
    )
    assert (bounds >= exact)[exact >= threshold].all()


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = create_local_df(
        spark,
        [*pairwise(chain), *[(999, leaf) for leaf in range(200, 260)]],
        "id long, partner long",
    )
    components = merge_components(empty_components(spark), edges)
    assert dict(components.collect()) == dict.fromkeys(
        range(1, 100), 0
    ) | dict.fromkeys([*range(201, 260), 999], 200)


def near_duplicate_texts() -> list[str]:
    """Generate edited copies around the threshold, sliding windows, shared boilerplate and varied shingle counts."""
    texts = [replace_random_words(prose(1, 150), seed % 5, seed) for seed in range(50)]
    texts += [
        " ".join(prose(2, 400).split()[start : start + 120])
        for start in range(0, 150, 10)
    ]
    texts += [f"{prose(3, 80)} {prose(seed, 25)}" for seed in range(10, 40)]
    texts += [f"{prose(4, 30)} {'tick tock ' * repeats}" for repeats in (5, 60, 64)]
    texts += [prose(5).upper(), prose(5).replace(".", " ;\n")]
    return random.Random(0).sample(texts, len(texts))


def test_clusters_match_brute_force(spark):
    texts = near_duplicate_texts()
    result = by_id(NearDuplicateDetector().classes(documents(spark, texts)))
    assert result.class_id.tolist() == brute_force_clusters(texts)
    assert (result.is_duplicate == (result.class_id != result.index)).all()


def test_clusters_match_brute_force_with_tiled_buckets_and_no_broadcast(
    spark, as_if_large
):
    texts = near_duplicate_texts()
    result = by_id(NearDuplicateDetector(block_rows=4).classes(documents(spark, texts)))
    assert result.class_id.tolist() == brute_force_clusters(texts)


def test_tiling_oversized_groups_finds_all_clusters_without_leader_matches(
    spark, monkeypatch
):
    closest_leaders = near_duplicates._closest_leaders
    texts = near_duplicate_texts()
    monkeypatch.setattr(
        near_duplicates,
        "_closest_leaders",
        lambda groups: closest_leaders(groups).limit(0),
    )
    result = by_id(NearDuplicateDetector(block_rows=2).classes(documents(spark, texts)))
    assert result.class_id.tolist() == brute_force_clusters(texts)


def test_comparison_count_is_linear_for_large_cluster(spark, monkeypatch):
    pair_counts = []
    original_verified = NearDuplicateDetector._verified

    def spy_verified(self, pairs, profiles):
        pair_counts.append(pairs.count())
        return original_verified(self, pairs, profiles)

    monkeypatch.setattr(NearDuplicateDetector, "_verified", spy_verified)
    result = by_id(
        NearDuplicateDetector().classes(
            documents(
                spark, [replace_random_words(prose(1, 200), 1, n) for n in range(1500)]
            )
        )
    )
    assert set(result.class_id) == {0}
    assert sum(pair_counts) < 2 * 1500


def test_pages_sharing_only_boilerplate_are_pruned_before_tiling(spark, monkeypatch):
    tiled_members = []
    original_settled = NearDuplicateDetector._settled

    def spy_settled(self, clusters, members, profiles):
        tiled_members.extend(members.select("leader", "id").collect())
        return original_settled(self, clusters, members, profiles)

    monkeypatch.setattr(NearDuplicateDetector, "_settled", spy_settled)
    pages = [
        f"{prose(1, 150)} {' '.join(f'own{page}x{n}' for n in range(45))}"
        for page in range(400)
    ]
    result = by_id(
        NearDuplicateDetector(block_rows=8).classes(
            documents(spark, [*pages, replace_random_words(pages[7], 2, 0)])
        )
    )
    assert result.class_id.tolist() == [*range(400), 7]
    assert max(Counter(leader for leader, _ in tiled_members).values()) <= 16
    other_leaders = [
        {leader for leader, member in tiled_members if member == doc_id} - {7, 400}
        for doc_id in (7, 400)
    ]
    assert other_leaders[0] & other_leaders[1]


def test_deduplicating_edge_cases_keeps_one_row_per_cluster_and_all_columns(spark):
    extra_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "KALO!"),
        (5, prose(8)),
        (5, prose(9)),
        (6, prose(9)),
    ]
    docs = edge_case_documents(spark).unionByName(
        create_local_df(spark, extra_rows, "doc_id long, text string"), True
    )
    deduplicated_df = NearDuplicateDetector().drop(docs)
    assert deduplicated_df.columns == docs.columns
    retained_ids = {row[0] for row in corpus.EDGE_CASE_ROWS} - {
        None,
        corpus.EMPTY,
        corpus.ONE_WORD,
    }
    assert by_id(deduplicated_df).index.tolist() == [
        1,
        2,
        3,
        4,
        5,
        *sorted(retained_ids),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert NearDuplicateDetector().classes(empty_documents(spark)).isEmpty()


def test_near_duplicate_clusters_job_matches_brute_force(spark, small_tables):
    texts = (
        pd.read_parquet(f"{small_tables}/documents.parquet")
        .sort_values("doc_id")
        .text.tolist()
    )
    assert by_id(
        jobs.near_duplicate_clusters(spark, small_tables)
    ).class_id.tolist() == brute_force_clusters(texts)
