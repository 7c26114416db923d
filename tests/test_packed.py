"""Test that packed and unpacked user records produce the same feature vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from keepwatch.ml import encoding
from keepwatch.ml.encoding import FeatureSpace
from keepwatch.runtime import create_local_df
from tests.support import collect_sorted_rows

COLUMNS = ["idle", "plan", "country", "gender"]


@pytest.fixture(scope="module")
def users(spark):
    rng = random.Random(3)

    def make_user(user_id: int) -> tuple:
        idle = (
            rng.choice([None, math.nan, math.inf])
            if user_id % 17 == 0
            else rng.random()
        )
        return (
            user_id,
            idle,
            user_id % 4,
            f"land {user_id % 150}",
            rng.choice(["F", "M", None]),
            rng.randrange(2),
        )

    schema = "user_id bigint, idle double, plan int, country string, gender string, churned_binary int"
    return create_local_df(spark, map(make_user, range(400)), schema).coalesce(2)


def test_encoding_uses_one_arrow_udf_without_per_column_vectors(users):
    feature_space = FeatureSpace.learn(
        users.where("user_id < 140"), COLUMNS, with_medians=True
    )
    encoded_df = feature_space.with_vectors(users)
    assert encoded_df.columns == [*users.columns, "features"]
    assert collect_sorted_rows(
        encoded_df, "user_id", "features"
    ) == collect_sorted_rows(feature_space.stored_vectors(users, "user_id"))
    plan = encoded_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan


def test_long_values_require_join_only_when_total_level_size_exceeds_limit(
    spark, monkeypatch
):
    # Synthetic edge cases: a long value, one containing the term separator, and one that is not valid UTF-8.
    edge_cases = [b"", b"a=b", b"x" * 3000, b"\xff\xfe", None, b"a=b"]
    rows = [
        *[(n, edge_cases[n % 6], n % 3 == 0, None, None) for n in range(30)],
        (30, b"new", None, "new", 1.0),
    ]
    records_df = create_local_df(
        spark,
        rows,
        "user_id bigint, odd binary, flag boolean, blank string, unknown double",
    )
    records_df = records_df.withColumn("odd", F.expr("string(odd)")).coalesce(1)

    def encode_and_detect_join() -> tuple[list, bool]:
        feature_space = FeatureSpace.learn(
            records_df.where("user_id < 30"), records_df.columns[1:]
        )
        vectors_df = feature_space.with_vectors(records_df).select(
            "user_id", "features"
        )
        assert collect_sorted_rows(vectors_df) == collect_sorted_rows(
            feature_space.stored_vectors(records_df, "user_id")
        )
        return (
            collect_sorted_rows(vectors_df),
            "Join " in vectors_df._jdf.queryExecution().analyzed().toString(),
        )

    baseline_rows, has_join = encode_and_detect_join()
    assert not has_join
    monkeypatch.setattr(encoding, "_SENT_BYTES", 1000)
    assert encode_and_detect_join() == (baseline_rows, True)
