"""Test that every category gets its own feature at any cardinality, using about 5,000 countries and one rare gender."""

import numpy as np
import pandas as pd
import pytest
from keepwatch.ml.models import Predictor
from keepwatch.outputs import RECORD_CLASSIFIER
from keepwatch.plans import streams
from keepwatch.sources.store import Store
from tests.support import (
    get_category_levels,
    collect_sorted_rows,
    subscriber,
    update,
    write_tables,
)

NUM_USERS = 5000


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write input tables where only user 0 has the rare gender or has churned. Every second user pays in cash."""
    users = [
        subscriber(n, country=f"land {n}", payment_method=["Card", "Cash"][n % 2])
        for n in range(NUM_USERS)
    ]
    users[0] |= {"gender": "X", "churned": "Yes", "country": "land 1"}
    updates = [update(1, 1, 1, 1, gender="X"), update(2, 1, 2, 2, gender="never seen")]
    return write_tables(
        tmp_path_factory.mktemp("levels"), subscribers=users, subscriber_updates=updates
    )


def test_stream_scoring_distinguishes_rare_from_unseen_category(
    spark, tables, tmp_path
):
    scores_df = streams.stream_score_churn(spark, tables, tmp_path, batches=1)
    (_, rare_score), (_, unseen_score) = collect_sorted_rows(
        scores_df, "update_id", "probabilidad_churn"
    )
    levels = get_category_levels(
        Predictor.load(
            Store(spark, tmp_path / "backlogs/churn_scores/0"), RECORD_CLASSIFIER
        ).space
    )
    assert (len(levels["country"]), levels["gender"]) == (NUM_USERS - 1, ["F", "X"])
    assert rare_score > unseen_score
