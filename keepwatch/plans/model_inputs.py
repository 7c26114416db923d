"""Model training inputs: imputed, scaled and encoded records, class weights, samples, splits and folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwatch.functions.risk import has_churned
from keepwatch.operators import distributions, preparation, sampling
from keepwatch.runtime import run_concurrently
from keepwatch.schema import ATTRIBUTE_COLUMNS, NUMERIC_COLUMNS
from keepwatch.sources.inputs import Inputs

_TEXT_ATTRIBUTES = tuple(
    name for name in ATTRIBUTE_COLUMNS if name not in NUMERIC_COLUMNS
)


def _impute_updates(inputs: Inputs, valid_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct updates with missing values imputed from ``valid_df``, and the text histogram of ``valid_df``."""

    def compute_text_stats() -> tuple[DataFrame, dict]:
        counts = distributions.text_histogram(valid_df, _TEXT_ATTRIBUTES)
        return counts, preparation.compute_modes(counts, _TEXT_ATTRIBUTES)

    medians, (categories, modes) = run_concurrently(
        inputs.spark,
        [
            lambda: preparation.compute_medians(valid_df, NUMERIC_COLUMNS),
            compute_text_stats,
        ],
    )
    updates = (
        inputs.table("subscriber_updates")
        .select("update_id", *ATTRIBUTE_COLUMNS)
        .distinct()
    )
    return preparation.impute_missing_values(updates, medians, modes), categories


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each update with the medians and modes of the valid subscribers."""
    inputs = Inputs(spark, data_dir)
    return _impute_updates(inputs, inputs.stored_subscribers(*ATTRIBUTE_COLUMNS))[0]


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the valid subscribers' numeric columns to mean 0 and population standard deviation 1."""
    users = Inputs(spark, data_dir).stored_subscribers("user_id", *NUMERIC_COLUMNS)
    return preparation.standardize_columns(
        users, preparation.compute_scaler_stats(users, NUMERIC_COLUMNS)
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each update as scaled numeric features and one-hot indices, fitted on the valid subscribers."""
    inputs = Inputs(spark, data_dir)
    valid_df = inputs.stored_subscribers(*ATTRIBUTE_COLUMNS)
    (imputed, categories), scaler_stats = run_concurrently(
        spark,
        [
            lambda: _impute_updates(inputs, valid_df),
            lambda: preparation.compute_scaler_stats(valid_df, NUMERIC_COLUMNS),
        ],
    )
    encoded = preparation.with_one_hot_indices(
        preparation.standardize_columns(imputed, scaler_stats),
        categories,
        _TEXT_ATTRIBUTES,
    )
    return encoded.select(
        "update_id",
        F.array(*NUMERIC_COLUMNS).alias("scaled"),
        "active_slots",
        "slot_count",
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn label's class distribution and balanced class weights for training."""
    return preparation.class_weights(Inputs(spark, data_dir).valid_subscribers())


def sample_stratified(
    spark: SparkSession, data_dir: str, size: int = 5000
) -> DataFrame:
    """Return a deterministic sample of about ``size`` users, stratified by churn label."""
    users = Inputs(spark, data_dir).stored_subscribers(
        "user_id", "churned", "days_since_last_login"
    )
    sampled = sampling.stratified_sample(users, "churned", size)
    return sampled.select("churned", "draw_no", "user_id", "days_since_last_login")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to a deterministic 80/20 train/test split, stratified by churn label."""
    users = Inputs(spark, data_dir).stored_subscribers("user_id", "churned")
    return users.select(
        "*", sampling.split_name(sampling.held_out(users, has_churned()))
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to a deterministic 80/20 train/test split that depends only on their ids."""
    users = Inputs(spark, data_dir).stored_subscribers(
        "user_id", "avg_watch_time_minutes"
    )
    return users.select("*", sampling.split_name(sampling.held_out(users)))


def kfold_stratified(
    spark: SparkSession, data_dir: str, num_folds: int = 5
) -> DataFrame:
    """Assign users to stratified cross-validation folds of equal size and churn rate, to within one user."""
    users = Inputs(spark, data_dir).stored_subscribers("user_id", "churned")
    return users.withColumn(
        "fold", sampling.assign_folds(users, num_folds, has_churned())
    )
