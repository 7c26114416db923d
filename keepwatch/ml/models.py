"""Training, scoring and persistence of models and their preprocessing."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from threading import Lock

from pyspark.ml import Estimator, Model, classification, regression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from keepwatch import files
from keepwatch.errors import ModelNotFoundError
from keepwatch.ml.encoding import FEATURES, FeatureSpace
from keepwatch.ml.packed import PACKED_FEATURES
from keepwatch.ml.votes import mean_vote
from keepwatch.runtime import cached, max_concurrent_fit_rows, max_unaggregated_rows
from keepwatch.sources.store import Store

# The manifest is written last as a commit marker, so a partially written model never counts as saved.
_MANIFEST = "manifest.json"
_LEVELS = "levels"
_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        classification.LogisticRegressionModel,
        classification.DecisionTreeClassificationModel,
        classification.RandomForestClassificationModel,
        classification.GBTClassificationModel,
        regression.LinearRegressionModel,
        regression.RandomForestRegressionModel,
    )
}

_TASKS_FOR_SMALL_TABLES = 16
_MIN_ROWS_PER_TASK = 16_000
_MAX_ROWS_PER_TASK = 500_000

_large_fit_lock = Lock()


def repartition_for_training(
    users: DataFrame,
    row_count: int,
    *,
    fixed_order: bool = False,
    task_rows: int = _MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Repartition about ``row_count`` users for iterative training. By default, large tables keep their partitioning.

    Random sampling in Spark ML's trees depends on partition and row position. With ``fixed_order``, both are determined
    by user ID alone, so sampling is reproducible across reruns and task retries after executor loss.
    """
    min_partitions = min(
        math.ceil(row_count / _MIN_ROWS_PER_TASK), _TASKS_FOR_SMALL_TABLES
    )
    num_partitions = max(math.ceil(row_count / task_rows), min_partitions)
    if fixed_order:
        return users.repartition(num_partitions, "user_id").sortWithinPartitions(
            "user_id"
        )
    return (
        users
        if num_partitions > min_partitions
        else users.repartition(num_partitions, "user_id")
    )


@contextmanager
def encoded_examples(
    users: DataFrame,
    space: FeatureSpace,
    *keep: str,
    for_trees: bool = True,
    task_rows: int = _MAX_ROWS_PER_TASK,
) -> Iterator[DataFrame]:
    """Yield user IDs, feature vectors and the ``keep`` columns, materialized for training.

    Trees trained on all rows require ``for_trees``, which caches the rows in a deterministic order until the context
    exits, with at most about ``task_rows`` per partition. Otherwise, datasets large enough to be trained on aggregates
    are packed without repartitioning.
    """
    if not for_trees and space.rows > max_unaggregated_rows(users.sparkSession):
        yield space.packed_vectors(users, "user_id", *keep)
        return
    encoded = space.stored_vectors(
        repartition_for_training(users, space.rows), "user_id", *keep
    )
    ordered = repartition_for_training(
        encoded, space.rows, fixed_order=True, task_rows=task_rows
    )
    with cached(ordered) if for_trees else nullcontext(encoded) as examples:
        yield examples


def fit_in_turn(learner: Estimator, training: DataFrame) -> Model:
    """Fit a model on all rows. Large fits run one at a time because each caches its own copy of the data."""
    is_large = training.count() > max_concurrent_fit_rows(training.sparkSession)
    with _large_fit_lock if is_large else nullcontext():
        return learner.fit(training)


def predicted(model: Model, examples: DataFrame) -> DataFrame:
    """Add a ``prediction`` column with a classifier's churn probability or a regressor's predicted value."""
    if PACKED_FEATURES in examples.columns and isinstance(
        model, regression.RandomForestRegressionModel
    ):
        return examples.withColumn("prediction", mean_vote(model, examples))
    scored = model.transform(examples)
    if model.hasParam("probabilityCol"):
        return scored.select(
            *examples.columns, vector_to_array("probability")[1].alias("prediction")
        )
    return scored


def write_manifest(store: Store, name: str, manifest: dict) -> str:
    """Write the manifest that marks model ``name`` as complete, and return the model's path."""
    files.write_text(
        store.spark,
        store.path("models", name, _MANIFEST),
        json.dumps(manifest, indent=2),
    )
    return store.path("models", name)


def read_manifest(store: Store, name: str) -> dict:
    """Read a model's manifest. Raises ``ModelNotFoundError`` if the model is missing or incomplete."""
    manifest = files.read_json(store.spark, store.path("models", name, _MANIFEST))
    if manifest is None:
        raise ModelNotFoundError(
            f"The model {name} has not been saved to {store.root}. Run the training first."
        )
    return manifest


def has_model(store: Store, name: str) -> bool:
    """Return whether a complete model has been saved under this name."""
    return (
        files.read_json(store.spark, store.path("models", name, _MANIFEST)) is not None
    )


@dataclass(frozen=True)
class Predictor:
    """A fitted classifier or regressor with its training-time preprocessing and display title."""

    title: str
    space: FeatureSpace
    model: Model

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``prediction`` to records that have the model's feature columns."""
        is_large = self.space.rows > max_unaggregated_rows(records.sparkSession)
        return predicted(
            self.model, self.space.with_vectors(records, keep_packed=is_large)
        ).drop(FEATURES, PACKED_FEATURES)

    def save(self, store: Store, name: str) -> str:
        """Save the model as ``name``, overwriting any existing one, and return its path."""
        self.model.write().overwrite().save(store.path("models", name))
        if self.space.levels is not None:
            self.space.levels.write.parquet(store.path("models", name, _LEVELS))
        manifest = {
            "title": self.title,
            "kind": type(self.model).__name__,
            "feature_columns": self.space.columns,
            "space": self.space.as_document(),
        }
        return write_manifest(store, name, manifest)

    @classmethod
    def load(cls, store: Store, name: str) -> "Predictor":
        """Load a saved model. Raises ``ModelNotFoundError`` if there is none."""
        manifest = read_manifest(store, name)
        model = _MODEL_CLASSES[manifest["kind"]].load(store.path("models", name))
        has_levels = manifest["space"]["level_counts"]
        levels = (
            store.spark.read.parquet(store.path("models", name, _LEVELS))
            if has_levels
            else None
        )
        return cls(
            manifest["title"],
            FeatureSpace.from_document(manifest["space"], levels),
            model,
        )
