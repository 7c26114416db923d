"""Test that deduplicating only subscribers with duplicate IDs gives the same result as deduplicating all rows."""

import pytest

from keepwatch import runtime
from keepwatch.operators import screening
from tests.support import make_input_df, collect_sorted_rows, subscriber


@pytest.fixture(scope="module")
def subscribers(spark):
    unique_id_rows = [
        *map(subscriber, range(40)),
        subscriber(40, age=5),
        subscriber(41, monthly_fee=-0.0),
    ]
    duplicate_id_rows = [
        subscriber(50),
        subscriber(50),
        subscriber(51),
        subscriber(51, age=31),
        *[subscriber(None)] * 2,
    ]
    return runtime.materialize(
        make_input_df(spark, "subscribers", unique_id_rows + duplicate_id_rows)
    )


@pytest.mark.parametrize(("broadcast_bytes", "compared"), [("100000", 6), ("0", 48)])
def test_validation_compares_only_duplicate_ids_when_they_can_be_broadcast(
    subscribers, configure, monkeypatch, broadcast_bytes, compared
):
    expected = collect_sorted_rows(
        screening.validate_subscribers(subscribers, count_copies=True)
    )
    configure(
        {runtime.MAX_GROUP_ROWS: "5", runtime.MAX_BROADCAST_BYTES: broadcast_bytes}
    )
    row_counts, original_fn = [], screening._different
    monkeypatch.setattr(
        screening,
        "_different",
        lambda df: row_counts.append(df.count()) or original_fn(df),
    )
    assert repr(
        collect_sorted_rows(
            screening.validate_subscribers(subscribers, count_copies=True)
        )
    ) == repr(expected)
    assert row_counts == [compared]


def test_filter_valid_records_aggregates_only_duplicate_ids(
    subscribers, configure, monkeypatch
):
    row_counts = []
    original_fn = screening.valid_subscribers
    configure({runtime.MAX_GROUP_ROWS: "5"})
    monkeypatch.setattr(
        screening,
        "valid_subscribers",
        lambda df: row_counts.append(df.count()) or original_fn(df),
    )
    assert repr(
        collect_sorted_rows(screening.filter_valid_records(subscribers))
    ) == repr(collect_sorted_rows(original_fn(subscribers)))
    assert row_counts == [6]
