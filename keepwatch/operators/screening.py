"""Row-level and batch-level validation of subscriber records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keepwatch.errors import MissingColumnsError, ValidationError
from keepwatch.functions.validity import (
    has_bad_label,
    is_legal,
    is_missing,
    is_out_of_range,
    record_rejection_reason,
)
from keepwatch.operators.joins import (
    transform_with_skew_split,
    transform_with_unique_fast_path,
    lookup,
)
from keepwatch.runtime import materialize, materialize_with_stats
from keepwatch.schema import CLEAN_USER_COLUMNS, VALID_RANGES, SUBSCRIBER_COLUMNS


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> None:
    """Raise ``MissingColumnsError`` if ``df`` lacks any required columns, listing them in sorted order."""
    if missing := sorted(set(required) - set(df.columns)):
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing)}"
        )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, so missing values have a single representation."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in float_columns}
    )


def valid_subscribers(subscribers: DataFrame) -> DataFrame:
    """Return the deduplicated valid rows, excluding any user_id with conflicting records.

    This is a single aggregation by user. Partial aggregation reduces a hot key to one row per task before the
    shuffle, and versions are compared by a 64-bit hash, so only the columns that the caller uses are shuffled.
    """
    require_columns(subscribers, SUBSCRIBER_COLUMNS, "subscribers")
    fields = SUBSCRIBER_COLUMNS[1:]
    flagged = subscribers.withColumns(
        {"_legal": is_legal(), "_version": F.expr(f"xxhash64({', '.join(fields)})")}
    )
    return (
        flagged.groupBy("user_id")
        .agg(
            F.expr("bool_and(_legal) AND min(_version) = max(_version) AS _valid"),
            *[F.expr(f"max({name}) AS {name}") for name in fields],
        )
        .where("_valid")
        .drop("_valid")
    )


def filter_valid_records(subscribers: DataFrame) -> DataFrame:
    """Return ``valid_subscribers``, aggregating only duplicated ids. Suits callers that use many columns."""
    require_columns(subscribers, SUBSCRIBER_COLUMNS, "subscribers")
    records = subscribers.select(*SUBSCRIBER_COLUMNS)
    return transform_with_unique_fast_path(
        records,
        "user_id",
        lambda unique_df: unique_df.where(is_legal()),
        valid_subscribers,
    )


def validate_subscribers(
    subscribers: DataFrame, *, count_copies: bool = False
) -> DataFrame:
    """Return one row per distinct record with its rejection ``reason``, which is null for valid subscribers.

    ``count_copies`` adds each record's occurrence count as ``copies``. Only records that share an id are
    compared, and the result is materialized because it has several consumers.
    """
    require_columns(subscribers, SUBSCRIBER_COLUMNS, "subscribers")
    records = nan_to_null(subscribers.select(*SUBSCRIBER_COLUMNS))
    counted = transform_with_unique_fast_path(
        records, "user_id", _count_versions_unique_ids, _count_versions
    )
    reason = F.when(F.col("versions") > 1, "duplicate_id").otherwise(
        record_rejection_reason()
    )
    return materialize(
        counted.select(
            *SUBSCRIBER_COLUMNS, *["copies"] * count_copies, reason.alias("reason")
        )
    )


def _different(records: DataFrame) -> DataFrame:
    return records.groupBy(*SUBSCRIBER_COLUMNS).agg(F.count("*").alias("copies"))


def _count_versions_unique_ids(records: DataFrame) -> DataFrame:
    """Set both counts to 1 for records with a unique id. Adding zero normalizes -0.0 to 0.0, matching ``groupBy``."""
    float_types = {
        name: dtype for name, dtype in records.dtypes if dtype in ("float", "double")
    }
    normalized = {
        name: F.col(name) + F.lit(0).cast(dtype) for name, dtype in float_types.items()
    }
    return records.withColumns(normalized).selectExpr(
        "*", "1L AS copies", "1L AS versions"
    )


def _count_versions(records: DataFrame) -> DataFrame:
    return transform_with_skew_split(
        records, ["user_id"], _count_versions_unskewed_ids, _count_versions_skewed_ids
    )


def _count_versions_unskewed_ids(records: DataFrame) -> DataFrame:
    """Deduplicate records and count the ``versions`` of each id. Both steps share one partitioning."""
    versions = F.count("user_id").over(Window.partitionBy("user_id"))
    return _different(records.repartition("user_id")).withColumn("versions", versions)


def _count_versions_skewed_ids(records: DataFrame) -> DataFrame:
    """Deduplicate and count ``versions`` for the few skewed ids, whose records must stay spread across tasks."""
    deduplicated = materialize(_different(records))
    versions = deduplicated.groupBy("user_id").agg(F.count("user_id").alias("versions"))
    return lookup(deduplicated, materialize_with_stats(versions), "user_id")


def validate_batches(records: DataFrame, batch_column: str) -> DataFrame:
    """Validate each batch as a whole: its ``verdict`` is the first rule that any record violates, or "ok".

    ``bad_columns`` lists all columns with nulls, or the first column that is out of range.
    """
    duplicate_flags = (
        records.where("user_id IS NOT NULL")
        .groupBy(batch_column, "user_id")
        .count()
        .groupBy(batch_column)
        .agg(F.expr("max(count) > 1 AS repeats_an_id"))
    )
    null_checks = [
        F.when(F.bool_or(is_missing(name)), name) for name in sorted(SUBSCRIBER_COLUMNS)
    ]
    range_checks = [
        F.when(F.bool_or(is_out_of_range(name)), name) for name in VALID_RANGES
    ]
    check_results = records.groupBy(batch_column).agg(
        F.concat_ws(",", *null_checks).alias("null_columns"),
        F.bool_or(has_bad_label()).alias("has_bad_label"),
        F.coalesce(*range_checks).alias("range_column"),
    )
    verdict = """CASE WHEN repeats_an_id THEN 'duplicate_id'
                      WHEN null_columns != '' THEN 'null_value'
                      WHEN has_bad_label THEN 'bad_churned'
                      WHEN range_column IS NOT NULL THEN 'out_of_range'
                      ELSE 'ok' END"""
    bad_columns = "CASE verdict WHEN 'null_value' THEN null_columns WHEN 'out_of_range' THEN range_column END"
    validated = check_results.join(duplicate_flags, batch_column, "left").withColumn(
        "verdict", F.expr(verdict)
    )
    return validated.selectExpr(
        batch_column, "verdict", f"{bad_columns} AS bad_columns"
    )


def assert_valid_subscribers(subscribers: DataFrame) -> None:
    """Raise ``ValidationError`` if any record is invalid or any user_id is duplicated."""
    require_columns(subscribers, SUBSCRIBER_COLUMNS, "subscribers")
    result = validate_batches(
        subscribers.withColumn("_batch", F.lit(0)), "_batch"
    ).first()
    if result and result.verdict != "ok":
        column_detail = f" in {result.bad_columns}" if result.bad_columns else ""
        raise ValidationError(
            f"The subscribers were refused: {result.verdict}{column_detail}"
        )


def validate_clean_users(users: DataFrame) -> DataFrame:
    """Validate the clean users before they are written.

    Missing columns raise immediately. The churned_binary check is lazy, so it needs no extra scan: a value
    other than 0 or 1 fails the job that reads it, before that job commits anything.
    """
    require_columns(users, CLEAN_USER_COLUMNS, "clean_users")
    check_sql = "IF(churned_binary IN (0, 1), churned_binary, raise_error('churned_binary must be 0 or 1'))"
    return users.withColumn("churned_binary", F.expr(check_sql))
