"""Skew-aware lookup joins for lookup tables of any size."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwatch.runtime import (
    estimated_bytes,
    has_cached_size,
    max_broadcast_bytes,
    max_group_rows,
    measure_size,
    materialize_with_stats,
)

# Hot keys are tracked by hash bucket, which caps the list at 24 MiB regardless of key count or length. Other keys in
# a hot bucket are split too, which does not affect results.
_BUCKETS = 2**20
# Inputs up to this many bytes times max_group_rows fit in a single task, so skew detection is skipped.
_TINY_BYTES_PER_ROW = 20

Transform = Callable[[DataFrame], DataFrame]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the broadcast threshold.

    File sizes can only rule a table out: a small compressed file may hold many copies of a long string.
    """
    max_bytes = max_broadcast_bytes(df.sparkSession)
    return (has_cached_size(df) or estimated_bytes(df) <= max_bytes) and measure_size(
        df
    ).bytes <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast the smaller join side if it fits, else hint a sort-merge join. Assumes the other side is not skewed."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def _bucket(keys: Sequence[str], reference_df: DataFrame) -> Column:
    return F.pmod(
        F.xxhash64(
            *[F.col(key).try_cast(reference_df.schema[key].dataType) for key in keys]
        ),
        F.lit(_BUCKETS),
    )


def find_hot_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash buckets containing a group too large for one task, or None if there are none.

    ``_hot`` is the bucket ID and ``_rows`` is the row count of its largest group.
    """
    spark = df.sparkSession
    if has_cached_size(df) and measure_size(df).rows <= max_group_rows(spark):
        return None
    if not has_cached_size(df) and estimated_bytes(
        df
    ) <= _TINY_BYTES_PER_ROW * max_group_rows(spark):
        return None
    hot_groups = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > max_group_rows(spark))
    )
    hot_buckets = hot_groups.groupBy(_bucket(keys, df).alias("_hot")).agg(
        F.max("_rows").alias("_rows")
    )
    materialized_df = materialize_with_stats(hot_buckets)
    return F.broadcast(materialized_df) if measure_size(materialized_df).rows else None


def transform_with_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    default_transform: Transform,
    skew_transform: Transform,
) -> DataFrame:
    """Apply ``skew_transform`` to rows in hot buckets and ``default_transform`` to the rest.

    ``skew_transform`` must not shuffle an entire group into a single task.
    """
    if (hot_buckets := find_hot_buckets(df, keys)) is None:
        return default_transform(df)
    in_hot_bucket = _bucket(keys, df) == F.col("_hot")
    return default_transform(
        df.join(hot_buckets, in_hot_bucket, "left_anti")
    ).unionByName(skew_transform(df.join(hot_buckets, in_hot_bucket, "left_semi")))


def transform_with_unique_fast_path(
    df: DataFrame, key: str, unique_transform: Transform, grouped_transform: Transform
) -> DataFrame:
    """Apply ``grouped_transform``, which groups by ``key``, using the cheaper ``unique_transform`` for unique keys.

    Only the key column is shuffled to detect duplicates. ``grouped_transform`` always handles null keys, and
    handles the whole table if it is tiny or has too many duplicate keys to broadcast.
    """
    spark = df.sparkSession
    if estimated_bytes(df) <= _TINY_BYTES_PER_ROW * max_group_rows(spark):
        return grouped_transform(df)
    key_counts = (
        df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_repeated")).count()
    )
    if not fits_broadcast(
        duplicate_keys := materialize_with_stats(
            key_counts.where("count > 1").drop("count")
        )
    ):
        return grouped_transform(df)
    flagged_df = df.join(
        F.broadcast(duplicate_keys), F.col(key) == F.col("_repeated"), "left"
    )
    is_unique = F.col(key).isNotNull() & F.col("_repeated").isNull()
    unique_df, remaining_df = (
        flagged_df.where(condition).drop("_repeated")
        for condition in (is_unique, ~is_unique)
    )
    # Repartition input read from a few large files, which would otherwise leave cores idle in every downstream step.
    if len(df.inputFiles()) < spark.sparkContext.defaultParallelism:
        unique_df = unique_df.repartition(key)
    return unique_transform(unique_df).unionByName(grouped_transform(remaining_df))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe equi-join, dropping the key columns of ``right``."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_, [F.expr(f"`{key}` <=> `{alias}`") for key, alias in aliases.items()]
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``table`` to ``facts`` (left, inner, left_semi or left_anti).

    The lookup table is broadcast if its measured size allows, which avoids shuffling the facts. Otherwise a
    sort-merge join is used, with hot keys salted across several tasks. ``skew_from`` is an optional DataFrame
    for skew detection that has the same keys as ``facts`` and is cheaper to count.
    """
    keys = [on] if isinstance(on, str) else list(on)
    can_broadcast = fits_broadcast(table)
    if (
        not can_broadcast
        and (
            hot_buckets := find_hot_buckets(
                facts if skew_from is None else skew_from, keys
            )
        )
        is not None
    ):
        facts, table = _salt_hot_keys(facts, table, keys, hot_buckets)
        keys = [*keys, "_salt"]
    table = F.broadcast(table) if can_broadcast else table.hint("merge")
    joined_df = (
        join_null_safe(facts, table, keys, how)
        if null_safe
        else facts.join(table, keys, how)
    )
    return joined_df.drop("_salt")


def _salt_hot_keys(
    facts: DataFrame, table: DataFrame, keys: list[str], hot_buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the fact rows of each hot key and replicate the matching lookup rows for every salt value.

    The salt is derived from the input partition ID, so it can split even identical rows and, unlike a
    random salt, is deterministic across task retries.
    """
    num_salts = F.ceil(F.col("_rows") / max_group_rows(facts.sparkSession)).cast("int")
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = hot_buckets.select(
        "_hot", F.least(num_salts, F.lit(num_partitions)).alias("_ways")
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(salt_counts, _bucket(keys, facts) == F.col("_hot"), "left")
        return joined_df.withColumn("_salt", F.expr(salt_expr)).drop("_hot", "_ways")

    return (
        with_salt(facts, "pmod(spark_partition_id(), coalesce(_ways, 1))"),
        with_salt(table, "explode(sequence(0, coalesce(_ways, 1) - 1))"),
    )
