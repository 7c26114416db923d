"""Churn classifiers for the training run. All of them use balanced class weights by default."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwatch.errors import TrainingDataError
from keepwatch.ml import trees
from keepwatch.ml.encoding import FeatureSpace, feature_columns
from keepwatch.ml.growth import fit_trees, needs_fixed_order
from keepwatch.ml.models import Predictor, encoded_examples, fit_in_turn, predicted
from keepwatch.ml.search import Search, search_folds, search_settings
from keepwatch.ml.tree_settings import TreeSetting, drawn_settings
from keepwatch.operators import metrics
from keepwatch.operators.sampling import SEED
from keepwatch.runtime import run_concurrently, materialize_small_result

# Display names of the four candidate models in published results.
LOGISTIC = "Regresión logística"
TREE = "Árbol de decisión"
FOREST = "Random Forest"
TUNED_TREE = "Árbol de decisión optimizado"

# The user id and the columns that would leak the label.
NON_FEATURE_COLUMNS = (
    "user_id",
    "churned",
    "churned_binary",
    "estimated_monthly_revenue",
)

# Hyperparameter grid for the tuned tree's random search.
TREE_GRID = {
    "max_depth": (4, 6, 8, 10, 0),
    "min_split": (2, 5, 10),
    "min_leaf": (1, 2, 4),
}
_TREE_DRAWS = 3

_BASELINE_TREE = TreeSetting(max_depth=8)

# A task reads up to 2 KB per row during tree training. Split statistics are small, so extra tasks are cheap.
_TASK_ROWS = 125_000


def churn_feature_columns(users: DataFrame) -> list[str]:
    """Return the feature columns used to predict churn."""
    return feature_columns(users, NON_FEATURE_COLUMNS)


def balanced_class_weight(train_df: DataFrame) -> Column:
    """Return a weight column in which each class sums to half the number of training rows."""
    class_counts = dict(train_df.groupBy("churned_binary").count().collect())
    if set(class_counts) != {0, 1}:
        raise TrainingDataError(
            "A churn model needs both churned and staying users, and no other label."
        )
    half_total = sum(class_counts.values()) / 2
    return F.when(F.col("churned_binary") == 1, half_total / class_counts[1]).otherwise(
        half_total / class_counts[0]
    )


@dataclass(frozen=True)
class ChurnExamples:
    """Encoded users with ``label``, ``weight`` and ``fold`` columns. Fold -1 is the holdout set."""

    space: FeatureSpace
    rows: DataFrame

    @property
    def training(self) -> DataFrame:
        """The training set."""
        return self.rows.where("fold >= 0")

    @property
    def held_out(self) -> DataFrame:
        """The holdout set used for evaluation."""
        return self.rows.where("fold < 0")

    def measure(self, models: Mapping[str, Model]) -> DataFrame:
        """Return each model's confusion counts and metrics on the holdout set, keyed by ``modelo``."""
        scored = self.held_out
        for name, model in models.items():
            scored = predicted(model, scored).withColumnRenamed("prediction", name)
        return metrics.classification_metrics(
            scored.unpivot("label", list(models), "modelo", "prediction"), ["modelo"]
        )


@contextmanager
def churn_examples(
    users: DataFrame,
    columns: Sequence[str],
    fold: Column,
    *,
    balanced: bool = True,
    with_medians: bool = False,
    for_trees: bool = True,
) -> Iterator[ChurnExamples]:
    """Encode users labelled with ``churned_binary``. Preprocessing and class weights are fitted on training rows."""
    labelled_df = users.withColumns(
        {"label": F.expr("double(churned_binary)"), "fold": fold}
    )
    train_df = labelled_df.where("fold >= 0")
    space, weight = run_concurrently(
        users.sparkSession,
        [
            lambda: FeatureSpace.learn(train_df, columns, with_medians=with_medians),
            lambda: balanced_class_weight(train_df) if balanced else F.lit(1.0),
        ],
    )
    weighted_df = labelled_df.withColumn("weight", weight)
    keep_cols = ("label", "weight", "fold")
    with encoded_examples(
        weighted_df, space, *keep_cols, for_trees=for_trees, task_rows=_TASK_ROWS
    ) as encoded_df:
        yield ChurnExamples(space, encoded_df)


def fit_logistic(examples: ChurnExamples, tolerance: float = 1e-6) -> Model:
    """Fit a logistic regression that minimises total weighted log loss plus half the sum of squared coefficients."""
    # Spark averages the losses, and the weights sum to the row count.
    reg_param = 1 / examples.space.rows
    estimator = LogisticRegression(
        regParam=reg_param,
        standardization=False,
        maxIter=1000,
        tol=tolerance,
        weightCol="weight",
    )
    return fit_in_turn(estimator, examples.training)


def fit_tree(examples: ChurnExamples, setting: TreeSetting = _BASELINE_TREE) -> Model:
    """Fit a decision tree, with a maximum depth of 8 by default."""
    return trees.fit_tree(examples.training, setting)


def fit_forest(examples: ChurnExamples) -> Model:
    """Fit a random forest of 25 trees of depth 8, sampling the square root of the feature count at each split."""
    estimator = RandomForestClassifier(
        numTrees=25,
        maxDepth=8,
        featureSubsetStrategy="sqrt",
        weightCol="weight",
        seed=SEED,
    )
    return fit_trees(estimator, examples.training)


def fit_boosted_trees(examples: ChurnExamples) -> Model:
    """Fit 20 gradient-boosted trees of depth 4."""
    estimator = GBTClassifier(
        maxIter=20, maxDepth=4, stepSize=0.15, weightCol="weight", seed=SEED
    )
    return fit_in_turn(estimator, examples.training)


def fit_classifier(
    users: DataFrame,
    columns: Sequence[str],
    fit: Callable[[ChurnExamples], Model],
    **options: bool,
) -> Predictor:
    """Fit a single classifier on all the given users. ``options`` are passed to ``churn_examples``."""
    with churn_examples(users, columns, F.lit(0), **options) as examples:
        model = fit(examples)
        return Predictor(type(model).__name__, examples.space, model)


def tune_tree(examples: ChurnExamples) -> tuple[Search, Model]:
    """Run a cross-validated random search, then refit the best setting on the full training set."""
    settings = drawn_settings(TREE_GRID, _TREE_DRAWS)
    search = search_settings(examples.rows, settings)
    return search, fit_tree(examples, search.best)


class ClassifierComparison(NamedTuple):
    """Metrics ranked best first (``figures``), the best model (``winner``) and the tuned tree's hyperparameters."""

    figures: DataFrame
    winner: Predictor
    tuned_setting: TreeSetting


def compare_classifiers(users: DataFrame) -> ClassifierComparison:
    """Fit the four candidates concurrently and rank them on the same holdout set by F1, then ROC-AUC."""
    columns = churn_feature_columns(users)
    folds = search_folds(users)
    with churn_examples(
        users, columns, folds, with_medians=True, for_trees=needs_fixed_order(users)
    ) as examples:
        jobs = [
            partial(fit, examples)
            for fit in (tune_tree, fit_logistic, fit_tree, fit_forest)
        ]
        (search, tuned_tree), *baselines = run_concurrently(users.sparkSession, jobs)
        models = dict(
            zip(
                (LOGISTIC, TREE, FOREST, TUNED_TREE),
                (*baselines, tuned_tree),
                strict=True,
            )
        )
        metrics_df = metrics.round_metrics(
            examples.measure(models), metrics.CLASSIFICATION_METRIC_NAMES
        )
    ranked_df = materialize_small_result(
        metrics.rank_models(metrics_df, "is_best", "f1_score", "roc_auc")
    )
    best_name = ranked_df.first().modelo
    return ClassifierComparison(
        ranked_df, Predictor(best_name, examples.space, models[best_name]), search.best
    )
