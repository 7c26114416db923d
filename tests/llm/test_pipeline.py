"""Tests that each corpus pipeline stage removes the expected rows and no others."""

import pandas as pd
import pytest

import corpus_pipeline
from keepwatch.llm.jobs import read_table
from keepwatch.runtime import create_local_df, materialize
from tests.llm import corpus
from tests.llm.corpus import by_id, replace_random_words, with_conflicting_columns

COPY, NEAR_COPY, FOREIGN, NULL, DIGITS = range(10**12, 10**12 + 5)


@pytest.fixture(scope="module")
def labelled(medium_tables) -> pd.DataFrame:
    tables = [
        pd.read_parquet(f"{medium_tables}/{name}.parquet")
        for name in ("documents", "labels")
    ]
    return pd.merge(*tables).set_index("doc_id")


@pytest.fixture(scope="module")
def outputs(spark, medium_tables, labelled) -> list[pd.DataFrame]:
    """Run the stages in order and return the input (with synthetic rows added) followed by each stage's output."""
    clean_text = labelled[
        (labelled.quality == 1) & (labelled.n_chars > 2000)
    ].text.iloc[0]
    synthetic_texts = {
        COPY: clean_text,
        NEAR_COPY: replace_random_words(clean_text, 2, 0),
        FOREIGN: "γεια σου " * 50,
        NULL: None,
        DIGITS: "12 34",
    }
    rows = [(doc_id, text, None, None) for doc_id, text in synthetic_texts.items()]
    synthetic_df = create_local_df(
        spark, [*rows, *rows, (None, clean_text, "en", None)], corpus.DOCUMENT_SCHEMA
    )
    dfs = [
        with_conflicting_columns(
            read_table(spark, medium_tables, "documents").unionByName(
                synthetic_df, True
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], medium_tables)))
    return list(map(by_id, dfs))


def test_filter_stages_return_unmodified_subset_of_input(outputs):
    for before, after in zip(outputs[:4], outputs[1:5], strict=True):
        assert after.columns.tolist() == before.columns.tolist()
        assert len(after) < len(before)
        assert len(
            pd.merge(after.reset_index(), before.reset_index().drop_duplicates())
        ) == len(after)


def test_language_stage_drops_only_unidentifiable_and_foreign_texts(outputs):
    dropped_ids = set(outputs[0].index.dropna()) - set(outputs[1].index)
    assert dropped_ids >= {FOREIGN, NULL, DIGITS} and len(dropped_ids) <= 5


def test_quality_stage_agrees_with_quality_labels(outputs, labelled):
    stage_input = labelled[labelled.index.isin(outputs[1].index)]
    assert (
        stage_input.index.isin(outputs[2].index) == stage_input.quality
    ).mean() > 0.99


def test_deduplication_stage_keeps_one_document_per_cluster(outputs):
    before, after = outputs[2], outputs[3]
    assert {COPY, NEAR_COPY} <= set(before.index) - set(after.index)
    assert after.text.is_unique and after.index.is_unique
    assert len(after) > 0.97 * before.text.nunique()


def test_samples_half_of_corpus_and_packs_every_sampled_document(outputs):
    assert outputs[4].n_chars.sum() / outputs[3].n_chars.sum() == pytest.approx(
        0.5, abs=0.1
    )
    assert set(outputs[5].index) == set(outputs[4].index)
    assert outputs[5].sequence_id.notna().all()


def test_pipeline_handles_empty_tables(spark, small_tables, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_tables, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
