"""Deterministic samples, splits and folds of exact size.

Users are ordered by a hash of their id, so the result is independent of row order and partitioning,
and a retried task samples the same users. The hash is one-to-one on 64-bit ids, so there are no ties.
Every function expects one row per user within a group.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwatch.operators.joins import lookup
from keepwatch.runtime import materialize_with_stats

SEED = 42
TEST_FRACTION = Fraction(1, 5)

_BUCKET_BITS = 16


def shuffle_key(seed: int = SEED) -> Column:
    """Return a seeded hash of ``user_id`` that sorts users in a deterministic pseudorandom order."""
    return F.expr(f"xxhash64({seed}L, bigint(user_id))")


def seeded_uniform(seed: int = SEED) -> Column:
    """Return a deterministic uniform value in (0, 1] per user, non-decreasing in ``shuffle_key``."""
    return (F.shiftright(shuffle_key(seed), 11) + (2**52 + 1)) / float(2**53)


def _with_bucket_offsets(buckets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the row count of the group's preceding buckets (``_before``) and of the whole group (``_size``).

    The windows run over buckets, whose number does not grow with the user count.
    """
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_bucket").rangeBetween(
        Window.unboundedPreceding, -1
    )
    row_count = F.sum("_rows")
    return buckets.withColumns(
        {
            "_before": F.zeroifnull(row_count.over(preceding_window)),
            "_size": row_count.over(group_window),
        }
    )


def _sampling_bucket(seed: int) -> Column:
    return F.floor(F.log2(seeded_uniform(seed))).alias("_bucket")


def bucket_counts(
    users: DataFrame, dimensions: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Count users per combination of ``dimensions`` and log2 bucket of ``seeded_uniform``."""
    return users.groupBy(*dimensions, _sampling_bucket(seed)).agg(
        F.count("*").alias("_rows")
    )


def sample_per_group(
    users: DataFrame,
    buckets: DataFrame,
    by: Sequence[str],
    quota: Callable[[Column], Column],
    seed: int = SEED,
) -> DataFrame:
    """Sample ``quota(group size)`` users per group, or all if there are fewer, numbered in ``draw_no``.

    ``buckets`` holds the users' ``bucket_counts``, with each row repeated for every group it belongs to. The first
    buckets that cover a quota contain about twice that many users, and only those are shuffled and sorted.
    """
    join_keys = [
        *[name for name in buckets.columns if name in users.columns],
        "_bucket",
    ]
    needed_buckets = (
        _with_bucket_offsets(buckets, by)
        .withColumn("_quota", quota(F.col("_size")))
        .where("_before < _quota")
    )
    candidates = lookup(
        users.select("*", _sampling_bucket(seed)),
        materialize_with_stats(needed_buckets),
        join_keys,
        "inner",
    )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(shuffle_key(seed)))
    sampled = candidates.withColumn("draw_no", row_number).where("draw_no <= _quota")
    return sampled.drop("_bucket", "_rows", "_before", "_size", "_quota")


def stratified_sample(
    users: DataFrame, label: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample about ``size`` users, preserving class proportions. Per-class sizes are rounded half to even."""
    total = max(users.count(), 1)
    buckets = bucket_counts(users, [label], seed)
    return sample_per_group(
        users,
        buckets,
        [label],
        lambda class_size: F.rint(class_size * size / total),
        seed,
    )


def assign_splits(
    users: DataFrame,
    fractions: Sequence[Fraction],
    is_positive: Column | None = None,
    seed: int = SEED,
) -> Column:
    """Return an expression for each user's zero-based split index.

    Each split gets its fraction of the users, with cumulative sizes rounded up. A boolean ``is_positive``
    stratifies the splits by class. Only the shuffle keys at the split boundaries are computed, so full
    user records are never shuffled, and the expression is valid for any DataFrame of the same users.
    """
    stratum = F.lit(True) if is_positive is None else is_positive
    key = shuffle_key(seed)
    split_index = F.lit(0)
    for stratum_value, boundary in _compute_split_boundaries(
        users.select(stratum.alias("_stratum"), key.alias("_key")), fractions
    ):
        split_index = split_index + (
            (stratum == stratum_value) & (key > boundary)
        ).cast("int")
    return split_index


def _compute_split_boundaries(keys: DataFrame, fractions: Sequence[Fraction]) -> list:
    """Return, per stratum, the largest shuffle key of every split except the last."""
    end_positions_sql = ", ".join(
        f"(_size * {end.numerator} + {end.denominator - 1}) div {end.denominator}"
        for end in accumulate(fractions[:-1])
    )
    bucketed = keys.withColumn("_bucket", F.shiftright("_key", 64 - _BUCKET_BITS))
    # One row per stratum and split boundary.
    boundary_buckets = (
        _with_bucket_offsets(
            bucketed.groupBy("_stratum", "_bucket").agg(F.count("*").alias("_rows")),
            ["_stratum"],
        )
        .selectExpr("*", f"posexplode(array({end_positions_sql})) AS (_border, _end)")
        .where("_before < _end AND _end <= _before + _rows")
    )
    row_number = F.row_number().over(
        Window.partitionBy("_stratum", "_border").orderBy("_key")
    )
    return (
        bucketed.join(F.broadcast(boundary_buckets), ["_stratum", "_bucket"])
        .withColumn("_place", row_number)
        .where("_before + _place = _end")
        .select("_stratum", "_key")
        .collect()
    )


def held_out(
    users: DataFrame, is_positive: Column | None = None, seed: int = SEED
) -> Column:
    """Return an expression that flags the test set: 20% of users, rounded up, per class if ``is_positive`` is given."""
    return (
        assign_splits(users, [TEST_FRACTION, 1 - TEST_FRACTION], is_positive, seed) == 0
    )


def assign_folds(
    users: DataFrame,
    num_folds: int,
    is_positive: Column | None = None,
    seed: int = SEED,
) -> Column:
    """Return an expression for each user's zero-based fold. Within a class, fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {num_folds}.")
    return assign_splits(users, [Fraction(1, num_folds)] * num_folds, is_positive, seed)


def assign_training_folds(
    users: DataFrame, num_folds: int, is_positive: Column, seed: int = SEED
) -> Column:
    """Return an expression that is -1 for ``held_out`` users and a zero-based fold index for all others."""
    return (
        assign_splits(
            users,
            [TEST_FRACTION] + [(1 - TEST_FRACTION) / num_folds] * num_folds,
            is_positive,
            seed,
        )
        - 1
    )


def split_name(is_test: Column) -> Column:
    """Return the ``split`` output column: "test" or "train"."""
    return F.when(is_test, "test").otherwise("train").alias("split")
