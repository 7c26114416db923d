"""Test that a categorical value gets the same feature index whether its column's levels are inlined or joined."""

from pyspark.sql import functions as F

from keepwatch.ml import encoding
from keepwatch.ml.encoding import FeatureSpace
from keepwatch.runtime import create_local_df
from tests.support import collect_sorted_rows


def test_joins_only_columns_with_high_cardinality_or_long_values(spark, monkeypatch):
    # Synthetic edge cases: values that need quoting, and one that is not valid UTF-8.
    edge_cases = [
        b"",
        b"a=b",
        b"it's \\ ${x}",
        "é\n".encode(),
        b"\xff\xfe",
        None,
        b"a=b",
    ]
    rows = [
        (n, edge_cases[n % 7], n % 3 == 0, None, f"land {n}", "x" * 100 * (n % 3))
        for n in range(300)
    ]
    schema = "user_id bigint, odd binary, flag boolean, blank string, many string, lengthy string"
    unseen_row = (300, b"new", None, "new", "new", "new")
    users_df = create_local_df(spark, [*rows, unseen_row], schema).withColumn(
        "odd", F.expr("string(odd)")
    )

    def encode_and_count_joins() -> tuple[list, int]:
        encoded_df = FeatureSpace.learn(
            users_df.where("user_id < 300"), users_df.columns[1:]
        ).with_coordinates(users_df)
        plan = encoded_df._jdf.queryExecution().analyzed().toString()
        return collect_sorted_rows(encoded_df, "user_id", "slots"), plan.count("Join ")

    baseline_rows, join_count = encode_and_count_joins()
    assert join_count == 3
    assert baseline_rows[-1] == (300, [-1, 5, -1, -1, -1])
    monkeypatch.setattr(encoding, "_LISTED_LEVELS", 0)
    assert encode_and_count_joins() == (baseline_rows, 5)


def test_feature_space_serialisation_round_trips_after_encoding(spark):
    users_df = create_local_df(
        spark, [(1, 30, "F"), (2, 40, "M")], "user_id bigint, age int, gender string"
    )
    feature_space = FeatureSpace.learn(users_df, ["age", "gender"])
    expected = collect_sorted_rows(feature_space.with_coordinates(users_df))
    assert (
        collect_sorted_rows(
            FeatureSpace.from_document(
                feature_space.as_document(), feature_space.levels
            ).with_coordinates(users_df)
        )
        == expected
    )
