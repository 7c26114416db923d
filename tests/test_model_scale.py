"""Test the safeguards that limit executor and per-task memory use during model fitting."""

import random
from dataclasses import replace
from functools import partial
from threading import Barrier, BrokenBarrierError

import pytest

from keepwatch import runtime
from keepwatch.ml import encoding, models
from keepwatch.ml.encoding import FeatureSpace


class ConcurrencyProbeLearner:
    """Stub estimator whose ``fit`` returns whether a second fit ran concurrently."""

    def __init__(self, timeout_seconds: float):
        self.meeting = Barrier(2, timeout=timeout_seconds)

    def fit(self, _) -> bool:
        try:
            self.meeting.wait()
        except BrokenBarrierError:
            return False
        return True


@pytest.mark.parametrize(
    ("rows", "patience", "side_by_side"), [(10, 60, True), (11, 3, False)]
)
def test_only_large_fits_run_sequentially(
    spark, configure, rows, patience, side_by_side
):
    configure({runtime.MAX_CONCURRENT_FIT_ROWS: "10"})
    fit = partial(
        models.fit_in_turn, ConcurrencyProbeLearner(patience), spark.range(rows)
    )
    assert runtime.run_concurrently(spark, [fit, fit]) == [side_by_side] * 2


def test_scaling_aggregations_on_wide_input_use_whole_stage_codegen(spark, monkeypatch):
    wide_df = spark.range(0, 50, 1, 1).selectExpr(
        *[f"sqrt(id % {i + 1}) AS number{i}" for i in range(20)]
    )
    expected = encoding.count_and_scales(wide_df, wide_df.columns)
    plans = []
    original_first = type(wide_df).first

    def first_with_plan_capture(df):
        df.collect()
        plans.append(
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )
        return original_first(df)

    monkeypatch.setattr(type(wide_df), "first", first_with_plan_capture)
    feature_space = FeatureSpace.learn(wide_df, wide_df.columns)
    assert (
        feature_space.rows,
        feature_space.scales,
    ) == expected and feature_space.columns == wide_df.columns
    split_plan_lines = [
        line.partition("HashAggregate") for plan in plans for line in plan.splitlines()
    ]
    assert {
        "*(" in prefix for prefix, aggregate, _ in split_plan_lines if aggregate
    } == {True}
