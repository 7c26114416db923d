import numpy as np
import pandas as pd
import pytest
from keepwatch.plans import segments
from tests.support import collect_sorted_rows, subscriber, write_tables

BEHAVIOUR_COLUMNS = [
    *segments.CENTRE_COLUMNS,
    "completion_rate",
    "recommendation_click_rate",
]


def test_kmeans_breaks_ties_by_lowest_index_and_keeps_empty_cluster_centres(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, subscribers=[subscriber(1)])
    clusters_df = segments.kmeans_from_given_centres(
        spark, data_dir, centres=[(14, 3, 20), (16, 3, 20)]
    )
    assert collect_sorted_rows(clusters_df) == [
        (0, 1, 15.0, 3.0, 20.0, 0.0),
        (1, 0, 16.0, 3.0, 20.0, 0.0),
    ]


@pytest.mark.parametrize(
    ("idle_days", "separation", "silhouette"),
    [
        ([], (0, 0, 0.0, None, None), {"all": None}),
        ([1, 3], (2, 1, 2.0, None, None), {"Riesgo bajo": None, "all": None}),
        (
            [1, 1, 1, 30],
            (4, 2, 0.0, 0.0, None),
            {"Riesgo bajo": 1.0, "Riesgo alto": 0.0, "all": 0.75},
        ),
    ],
)
def test_separation_and_silhouette_for_degenerate_segments(
    spark, tmp_path, idle_days, separation, silhouette
):
    users = [
        subscriber(user_id, days_since_last_login=days)
        for user_id, days in enumerate(idle_days)
    ]
    data_dir = write_tables(tmp_path, subscribers=users)
    assert tuple(segments.segment_separation(spark, data_dir).first()) == pytest.approx(
        separation, abs=1e-6
    )
    actual = dict(
        collect_sorted_rows(
            segments.segment_silhouette(spark, data_dir), "segment", "silhouette"
        )
    )
    assert actual == pytest.approx(silhouette, abs=1e-6)
