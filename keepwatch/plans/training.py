"""Training pipeline: fit and save three models on the clean users, and publish their result tables."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwatch import outputs
from keepwatch.functions.validity import churn_flag
from keepwatch.ml import classifiers, regressors
from keepwatch.ml.segmenter import SEGMENT_FEATURES, SEGMENT_MEANS, Segmenter
from keepwatch.operators import metrics, sampling
from keepwatch.operators.features import with_churn_label, with_engagement
from keepwatch.plans.load import run_load
from keepwatch.plans.serving import output_status
from keepwatch.runtime import (
    run_concurrently,
    materialize,
    scratch_scope,
    materialize_small_result,
    union_all,
)
from keepwatch.schema import ATTRIBUTE_COLUMNS
from keepwatch.sources.inputs import Inputs
from keepwatch.sources.store import Store

logger = logging.getLogger(__name__)

# For each result table: a SQL expression for its row key, and its metric columns.
_RESULT_LAYOUT = {
    outputs.CLASSIFICATION_METRICS: ("modelo", metrics.CLASSIFICATION_METRIC_NAMES),
    outputs.REGRESSION_METRICS: ("modelo", metrics.REGRESSION_METRIC_NAMES),
    outputs.CONFUSION_MATRIX: ("concat(real, '|', predicho)", ("usuarios",)),
    outputs.CLUSTER_SUMMARY: ("string(cluster_ml)", ("usuarios", *SEGMENT_MEANS)),
}


def _build_write_actions(
    store: Store, name: str, result_df: DataFrame
) -> list[Callable]:
    output_df = result_df.select(*outputs.MODEL_RESULT_TYPES[name])
    return [
        partial(store.write_table, name, output_df),
        partial(store.write_csv, name, output_df),
    ]


def publish_classifier(users: DataFrame, store: Store) -> DataFrame:
    """Compare the churn classifiers, save the best, publish the results and return the comparison."""
    metrics_df, best_model, tuned_params = classifiers.compare_classifiers(users)
    model_selection = {
        "best_model": best_model.title,
        "tuned_tree": tuned_params.values_of(classifiers.TREE_GRID),
    }
    writes = [
        partial(best_model.save, store, outputs.CHURN_CLASSIFIER),
        partial(store.write_document, outputs.CLASSIFIER_CHOICES, model_selection),
        *_build_write_actions(store, outputs.CLASSIFICATION_METRICS, metrics_df),
        *_build_write_actions(
            store,
            outputs.CONFUSION_MATRIX,
            metrics.unpivot_confusion_counts(metrics_df.where("is_best")),
        ),
    ]
    run_concurrently(store.spark, writes)
    logger.info("The best churn classifier is %s.", best_model.title)
    return metrics_df


def publish_regressor(users: DataFrame, store: Store) -> DataFrame:
    """Compare the watch-time regressors, save the best, publish the results and return the comparison."""
    metrics_df, best_model = regressors.compare_regressors(users)
    save_model = partial(best_model.save, store, outputs.WATCH_TIME_REGRESSOR)
    run_concurrently(
        store.spark,
        [
            save_model,
            *_build_write_actions(store, outputs.REGRESSION_METRICS, metrics_df),
        ],
    )
    logger.info("The better watch-time model is %s.", best_model.title)
    return metrics_df


def publish_segmenter(users: DataFrame, store: Store) -> DataFrame:
    """Fit and save the segmenter, then publish and return the segment summary."""
    segmenter = Segmenter.fit(users)
    summary = materialize_small_result(segmenter.summary(users))
    save_model = partial(segmenter.save, store, outputs.USER_SEGMENTER)
    run_concurrently(
        store.spark,
        [save_model, *_build_write_actions(store, outputs.CLUSTER_SUMMARY, summary)],
    )
    return summary


@scratch_scope()
def publish_record_classifier(inputs: Inputs, store: Store) -> None:
    """Fit and save a logistic churn model on the valid subscribers' raw columns, for scoring incoming records."""
    users = inputs.stored_subscribers().withColumn("churned_binary", churn_flag())
    model = classifiers.fit_classifier(
        users,
        ATTRIBUTE_COLUMNS,
        classifiers.fit_logistic,
        with_medians=True,
        for_trees=False,
    )
    model.save(store, outputs.RECORD_CLASSIFIER)


def load_segmentation_input(inputs: Inputs) -> DataFrame:
    """Materialize only the clean-user columns that the segmenter and its summary use. No lookup join is needed."""
    raw_columns = (
        "user_id",
        "churned",
        "monthly_fee",
        "avg_watch_time_minutes",
        "days_since_last_login",
    )
    users = with_engagement(inputs.rankable_subscribers(*raw_columns)).withColumn(
        "churned_binary", churn_flag()
    )
    return materialize(
        users.select(
            *dict.fromkeys(["user_id", *SEGMENT_FEATURES, *SEGMENT_MEANS.values()])
        )
    )


def run_training(store: Store, sample_size: int | None = None) -> dict[str, str]:
    """Train all three models on the store's clean users, overwrite previous results and return the model paths.

    Raises ``StoreNotFoundError`` or ``TableNotFoundError`` if called before the first load. All users are used, unless
    ``sample_size`` limits the churn classifiers to a stratified sample.
    """
    users = classifier_users = with_churn_label(store.read_table(outputs.CLEAN_USERS))
    with scratch_scope():
        if sample_size is not None:
            sample = sampling.stratified_sample(users, "churned_binary", sample_size)
            classifier_users = materialize(sample.select(*users.columns))
        stages = {
            publish_classifier: classifier_users,
            publish_regressor: users,
            publish_segmenter: users,
        }
        run_concurrently(
            store.spark, [partial(publish, df, store) for publish, df in stages.items()]
        )
    model_paths = {name: store.path("models", name) for name in outputs.MODELS}
    logger.info("The training saved %s", model_paths)
    return model_paths


def run_refresh(
    inputs: Inputs, store: Store, on_loaded: Callable[[], None] | None = None
) -> dict[str, str]:
    """Run the load, then train the models if it succeeds. Return the output paths of both steps."""
    table_paths = run_load(inputs, store)
    if on_loaded:
        on_loaded()
    return table_paths | run_training(store)


@scratch_scope()
def train_churn_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train four churn classifiers, compare them on the same holdout set and save the best."""
    return publish_classifier(
        Inputs(spark, data_dir).stored_clean_users(), Store(spark, output_dir)
    )


@scratch_scope()
def train_watch_time_regressors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train two watch-time regressors, compare them on the same holdout set and save the best."""
    return publish_regressor(
        Inputs(spark, data_dir).stored_clean_users(), Store(spark, output_dir)
    )


@scratch_scope()
def train_user_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the segmenter, and return the size, churn and engagement of its three behaviour segments."""
    return publish_segmenter(
        load_segmentation_input(Inputs(spark, data_dir)), Store(spark, output_dir)
    )


def train_all_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, train, and return the four stored result tables unpivoted to one row per metric value."""
    store = Store(spark, output_dir)
    run_refresh(Inputs(spark, data_dir), store)

    def unpivot_result_table(name: str) -> DataFrame:
        key_sql, metric_names = _RESULT_LAYOUT[name]
        values = [F.col(metric).cast("double").alias(metric) for metric in metric_names]
        df = store.read_table(name).select(
            F.lit(name).alias("result_table"), F.expr(key_sql).alias("item"), *values
        )
        return df.unpivot(
            ["result_table", "item"], list(metric_names), "metric", "value"
        )

    return union_all(map(unpivot_result_table, _RESULT_LAYOUT))


def refresh_all_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and train, and report table and model availability at the start, after loading and after training."""
    store, statuses = Store(spark, output_dir), []

    def record_status(stage: str) -> None:
        statuses.append(output_status(store).select(F.lit(stage).alias("stage"), "*"))

    record_status("start")
    run_refresh(
        Inputs(spark, data_dir), store, on_loaded=partial(record_status, "loaded")
    )
    record_status("trained")
    return union_all(statuses)
