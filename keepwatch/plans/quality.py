"""Data quality audits and profiles of the raw tables, before any validation."""

from pyspark.sql import DataFrame, SparkSession

from keepwatch.operators import enrichment, profiling
from keepwatch.schema import NUMERIC_COLUMNS, SUBSCRIBER_COLUMNS, TEXT_COLUMNS
from keepwatch.sources.inputs import Inputs

_PROFILED_PERCENTS = (1, 25, 50, 75, 99)


def _read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("subscribers")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the snapshot's size and its number of duplicate and incomplete rows."""
    return profiling.profile_table(_read_subscribers(spark, data_dir))


def duplicate_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user ids, distinguishing exact duplicates from conflicting records."""
    return profiling.find_duplicate_ids(_read_subscribers(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each required column."""
    return profiling.null_counts(_read_subscribers(spark, data_dir), SUBSCRIBER_COLUMNS)


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that are missing, or below or above each column's valid range."""
    return profiling.range_violations(_read_subscribers(spark, data_dir))


def churn_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw churn label value, whether the load job accepts it and how lenient parsing maps it."""
    return profiling.audit_churn_labels(_read_subscribers(spark, data_dir))


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify lookup keys as missing, ambiguous, duplicated, unused or matched, and count the affected rows."""
    inputs = Inputs(spark, data_dir)
    return enrichment.audit_keys(inputs.table("subscribers"), inputs.lookups)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profiling.describe_numeric(
        _read_subscribers(spark, data_dir), NUMERIC_COLUMNS
    )


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each text column."""
    return profiling.describe_text(_read_subscribers(spark, data_dir), TEXT_COLUMNS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full frequency table of each text column."""
    return profiling.value_counts(_read_subscribers(spark, data_dir), TEXT_COLUMNS)


def outlier_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric column, with low and high outlier counts."""
    return profiling.outlier_boxes(_read_subscribers(spark, data_dir), NUMERIC_COLUMNS)


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each numeric column in the update feed, with a rank error of at most 0.02%."""
    updates = Inputs(spark, data_dir).table("subscriber_updates")
    return profiling.approx_quantiles(updates, NUMERIC_COLUMNS, _PROFILED_PERCENTS)


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users in the update feed per country and month. Totals count each user once."""
    return profiling.approx_distinct_user_counts(
        Inputs(spark, data_dir).table("subscriber_updates")
    )
