"""Test that approximate jobs match exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from keepwatch.plans import quality


def test_approx_quantiles_are_within_rank_error_bound(spark, any_tables):
    updates = pd.read_parquet(f"{any_tables}/subscriber_updates.parquet")
    quantiles = quality.approx_numeric_quantiles(spark, any_tables).collect()
    assert (
        len({(row.column_name, row.percent) for row in quantiles})
        == len(quantiles)
        == 60
    )
    for column, percent, count, estimate in quantiles:
        values = updates[column][np.isfinite(updates[column])]
        assert count == len(values)
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (percent / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percent / 100 - 0.001) * count - 1


def test_approx_distinct_users_counts_each_user_once_per_group(spark, any_tables):
    updates = pd.read_parquet(f"{any_tables}/subscriber_updates.parquet")[
        ["user_id", "country", "changed_at"]
    ].dropna()
    updates["month"] = updates.changed_at.dt.strftime("%Y-%m")
    grouping_sets = {
        "country_month": {},
        "country": {"month": "*"},
        "month": {"country": "*"},
    }
    grouping_sets["total"] = {"country": "*", "month": "*"}
    expanded = pd.concat(
        [
            updates.assign(level_name=level, **wildcards)
            for level, wildcards in grouping_sets.items()
        ]
    )
    grouped_ids = expanded.groupby(["level_name", "country", "month"]).user_id

    actual = (
        quality.approx_distinct_users(spark, any_tables)
        .toPandas()
        .set_index(["level_name", "country", "month"])
    )
    assert actual.row_count.to_dict() == grouped_ids.size().to_dict()
    assert actual.users_estimate.to_dict() == pytest.approx(
        grouped_ids.nunique().to_dict(), rel=0.05, abs=2
    )
