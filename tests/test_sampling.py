import math

import pandas as pd
import pytest

from keepwatch.operators import sampling
from keepwatch.plans import model_inputs
from tests.support import collect_sorted_rows, subscriber, write_tables


def assert_representative_sample(
    sample: pd.DataFrame, population: pd.DataFrame
) -> None:
    """Assert that the sample means are within five standard errors of the population means."""
    for column in (
        "user_id",
        "days_since_last_login",
        "completion_rate",
        "churned_binary",
    ):
        standard_error = population[column].std() / math.sqrt(len(sample))
        assert (
            abs(population[column][sample.user_id].mean() - population[column].mean())
            <= 5 * standard_error
        )


def test_stratum_sample_sizes_round_half_to_even(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        subscribers=[
            subscriber(n, churned="Yes" if n < 5 else "No") for n in range(12)
        ],
    )
    sample_df = model_inputs.sample_stratified(spark, data_dir, size=6)
    assert collect_sorted_rows(sample_df.groupBy("churned").count()) == [
        ("No", 4),
        ("Yes", 2),
    ]


@pytest.mark.parametrize("count", [0, 1, 3, 11])
def test_folds_are_balanced_for_small_inputs(spark, count):
    users_df = spark.range(count).toDF("user_id")
    folds = [
        fold
        for (fold,) in users_df.select(sampling.assign_folds(users_df, 5)).collect()
    ]
    assert {folds.count(fold) for fold in range(5)} <= {
        count // 5,
        math.ceil(count / 5),
    }
    assert sum(map(folds.count, range(5))) == count


def test_folds_and_samples_do_not_depend_on_row_order_or_partitioning(spark):
    def collect_folds_and_sample(users_df) -> tuple:
        users_df = users_df.selectExpr("id AS user_id", "id % 3 = 0 AS churner")
        folds_df = users_df.withColumn(
            "fold", sampling.assign_folds(users_df, 4, users_df.churner)
        )
        return collect_sorted_rows(folds_df), collect_sorted_rows(
            sampling.stratified_sample(users_df, "churner", 50)
        )

    assert collect_folds_and_sample(
        spark.range(0, 500, 1, 1)
    ) == collect_folds_and_sample(spark.range(499, -1, -1, 7))
