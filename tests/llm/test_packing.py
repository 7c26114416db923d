"""Tests that sequence packing matches a reference best-fit implementation and round-trips texts."""

from collections import defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepwatch.errors import ConfigurationError
from keepwatch.llm import jobs
from keepwatch.llm.packing import SequencePacker
from keepwatch.llm.tokenizer import BytePairTokenizer
from tests.llm import corpus
from tests.llm.corpus import documents, empty_documents, edge_case_documents, prose

COSTS = {8: 12, 16: 18, 32: 44}
PACKER = SequencePacker(str.encode, tuple(COSTS), COSTS.get)


def reference_best_fit(sizes: list[int]) -> list[list[int]]:
    bins: list[tuple[int, list[int]]] = []
    for i, size in enumerate(sizes):
        candidates = [
            (length - sum(items), n)
            for n, (length, items) in enumerate(bins)
            if length - sum(items) >= size
        ]
        if candidates:
            bins[min(candidates)[1]][1].append(size)
        else:
            unit_costs = {
                length: cost / min(length, sum(sizes[i:]))
                for length, cost in COSTS.items()
                if length >= size
            }
            bins.append((min(unit_costs, key=unit_costs.get), [size]))
    return [items for _, items in bins]


def assert_tightly_packed(placements: pd.DataFrame, lengths) -> None:
    placed = placements.dropna(subset="sequence_id").sort_values(
        ["sequence_id", "position"]
    )
    by_sequence = placed.groupby("sequence_id").n_tokens
    assert (placed.position == by_sequence.cumsum() - placed.n_tokens).all()
    min_lengths = [
        min(length for length in lengths if length >= used)
        for used in by_sequence.transform("sum")
    ]
    assert placed.sequence_length.tolist() == min_lengths


def test_best_fit_selects_cheapest_length_and_tightest_sequence():
    # 20 needs length 32; 14 and 13 each open length 16, the cheapest per token; 12 fills the first sequence.
    # 5 opens length 8, and 2 goes into the sequence with the least remaining capacity that fits it.
    assert PACKER.best_fit([20, 14, 13, 12, 5, 2]) == (
        [0, 1, 2, 0, 3, 1],
        [0, 0, 0, 20, 0, 14],
        [32, 16, 16, 8],
    )


def test_underfilled_sequence_is_downsized():
    packer = SequencePacker(str.encode, (10, 16), {10: 10, 16: 12}.get)
    assert packer.best_fit([9, 9, 9, 7]) == ([0, 1, 2, 0], [0, 0, 0, 9], [16, 10, 10])


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), max_size=40))
def test_best_fit_matches_linear_scan_reference(sizes):
    sizes.sort(reverse=True)
    seq_ids, _, lengths = PACKER.best_fit(sizes)
    bins = [
        [size for size, seq_id in zip(sizes, seq_ids, strict=True) if seq_id == n]
        for n in range(len(lengths))
    ]
    assert bins == reference_best_fit(sizes)
    assert lengths == [
        min(length for length in COSTS if length >= sum(items)) for items in bins
    ]


def test_packing_round_trips_and_splits_only_long_texts(spark):
    texts = [prose(seed, seed % 70) for seed in range(300)]
    packer = SequencePacker(
        lambda text: list(text.encode()), (64, 128, 256), shard_pieces=100
    )
    docs = documents(spark, texts)
    placements = packer.placements(docs)
    chunks = placements.toArrow().to_pandas()
    assert_tightly_packed(chunks, packer.lengths)
    assert chunks.groupby("doc_id").size().tolist() == [
        max(-(-len(text) // 256), 1) for text in texts
    ]
    assert set(packer.placements(docs.repartition(5)).collect()) == set(
        placements.collect()
    )

    tokens = dict(
        packer.sequences(docs, placements).select("sequence_id", "token_ids").collect()
    )
    decoded = defaultdict(str)
    for chunk in placements.where("n_tokens > 0").orderBy("token_start").collect():
        decoded[chunk.doc_id] += bytes(
            tokens[chunk.sequence_id][chunk.position :][: chunk.n_tokens]
        ).decode()
    assert [decoded[doc_id] for doc_id in range(300)] == texts


def test_edge_case_rows_are_packed_once_and_empty_texts_get_no_sequence(spark):
    packer = SequencePacker(str.encode)
    chunks = packer.placements(edge_case_documents(spark)).toArrow().to_pandas()
    assert sorted(chunks[chunks.sequence_id.isna()].doc_id) == [
        corpus.NULL,
        corpus.EMPTY,
    ]
    assert chunks.n_tokens.sum() == sum(
        len((row[1] or "").encode()) for row in set(corpus.EDGE_CASE_ROWS)
    )
    assert_tightly_packed(chunks, packer.lengths)
    assert packer.placements(empty_documents(spark)).isEmpty()


def test_sequence_placements_job_packs_all_tokens_with_little_padding(
    spark, medium_tables
):
    chunks = jobs.sequence_placements(spark, medium_tables).toArrow().to_pandas()
    texts = (
        pd.read_parquet(f"{medium_tables}/documents.parquet").set_index("doc_id").text
    )
    expected = texts.map(BytePairTokenizer.from_file()).map(len)
    assert chunks.groupby("doc_id").n_tokens.sum().to_dict() == expected.to_dict()
    assert_tightly_packed(chunks, SequencePacker.lengths)
    assert (
        chunks.n_tokens.sum()
        / chunks.groupby("sequence_id").sequence_length.first().sum()
        > 0.98
    )


@pytest.mark.parametrize("character", [" ", "a", "é"])
def test_tokenizer_round_trips_long_single_character_run(character):
    tokenizer = BytePairTokenizer.from_file()
    text = f"start {character * 1_200_000} end"
    assert tokenizer._encoding.decode(tokenizer(text)[:-1]) == text


def test_tokenizer_appends_eos_and_raises_on_missing_vocabulary(monkeypatch):
    tokenizer = BytePairTokenizer.from_file()
    assert (tokenizer("Hello world"), tokenizer("")) == ([15496, 995, 50256], [])
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        BytePairTokenizer.from_file()
