"""Exact classification and regression metrics. Any number of models can be evaluated in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwatch.functions.numbers import finite_sql
from keepwatch.operators import distributions
from keepwatch.operators.joins import lookup
from keepwatch.operators.running import with_preceding_sum
from keepwatch.runtime import materialize, materialize_with_stats

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
CLASSIFICATION_METRIC_NAMES = ("accuracy", "precision", "recall", "f1_score", "roc_auc")
REGRESSION_METRIC_NAMES = ("mae", "rmse", "r2")

# Class labels used in published tables.
STAY_CLASS, CHURN_CLASS = "No churn", "Churn"
CHURN_THRESHOLD = 0.5


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": _safe_divide_sql(tp, f"{tp} + {fp}"),
        "recall": _safe_divide_sql(tp, f"{tp} + {fn}"),
        "f1_score": _safe_divide_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def confusion_counts(actual: Column, predicted: Column) -> list[Column]:
    """Build the tn, fp, fn and tp aggregates from two boolean columns."""
    conditions = (
        ~actual & ~predicted,
        ~actual & predicted,
        actual & ~predicted,
        actual & predicted,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_CELLS, conditions, strict=True)
    ]


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, and the churn class's precision, recall and F1. A zero denominator gives 0."""
    metric_exprs = {
        "accuracy": _safe_divide_sql("tn + tp", "tn + fp + fn + tp")
    } | _class_metric_exprs("tp", "fp", "fn")
    return counts.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in metric_exprs.items()]
    )


def unpivot_confusion_counts(counts: DataFrame) -> DataFrame:
    """Unpivot a row of confusion counts into four rows of ``real``, ``predicho`` and ``usuarios``."""
    return counts.selectExpr(
        f"""stack(4, '{STAY_CLASS}', '{STAY_CLASS}', tn, '{STAY_CLASS}', '{CHURN_CLASS}', fp,
                     '{CHURN_CLASS}', '{STAY_CLASS}', fn, '{CHURN_CLASS}', '{CHURN_CLASS}', tp)
            AS (real, predicho, usuarios)"""
    )


def build_confusion_matrix(counts: DataFrame, *by: str) -> DataFrame:
    """Reshape each row of counts into a matrix with a row per actual class and a column per predicted class."""
    return counts.selectExpr(
        *by,
        f"stack(2, '{STAY_CLASS}', tn, fp, '{CHURN_CLASS}', fn, tp) AS (real, predicho_no_churn, predicho_churn)",
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages, from a row of counts."""
    stay_metrics = _class_metric_exprs("tn", "fn", "fp")
    churn_metrics = _class_metric_exprs("tp", "fp", "fn")
    stay_support = "(tn + fp)"
    churn_support = "(fn + tp)"
    total_support = "(tn + fp + fn + tp)"
    macro_avg = {
        name: f"({stay_metrics[name]} + {churn_metrics[name]}) / 2"
        for name in stay_metrics
    }
    weighted_avg = {
        name: _safe_divide_sql(
            f"{stay_metrics[name]} * {stay_support} + {churn_metrics[name]} * {churn_support}",
            total_support,
        )
        for name in stay_metrics
    }
    report_rows = [
        (STAY_CLASS, stay_metrics, stay_support),
        (CHURN_CLASS, churn_metrics, churn_support),
        ("macro avg", macro_avg, total_support),
        ("weighted avg", weighted_avg, total_support),
    ]
    stack_args = ", ".join(
        f"'{label}', {', '.join(metrics.values())}, {support}"
        for label, metrics, support in report_rows
    )
    return counts.selectExpr(
        f"stack({len(report_rows)}, {stack_args}) AS (label, {', '.join(stay_metrics)}, support)"
    )


def _score_counts(scored: DataFrame, by: Sequence[str], score_column: str) -> DataFrame:
    """Count positives and negatives per group and distinct score, with the cumulative negatives at lower scores."""
    counts = scored.groupBy(*by, score_column).agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )
    return with_preceding_sum(materialize(counts), "negatives", by, [score_column])


def _roc_auc() -> Column:
    """Compute the fraction of concordant positive-negative pairs without generating them. Ties count as half."""
    concordant_pairs = "sum(positives * (before + negatives / 2))"
    return F.expr(
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS roc_auc"
    )


def classification_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and all five metrics per group from a 0/1 ``label`` and a ``prediction``.

    The prediction is a probability; values above 0.5 are classified as churn. ROC-AUC is null if a class is absent.
    """
    predicts_churn = f"prediction > {CHURN_THRESHOLD}D"
    counts = (
        _score_counts(scored, by, "prediction")
        .groupBy(*by)
        .agg(
            F.expr(f"sum(IF({predicts_churn}, 0, negatives)) AS tn"),
            F.expr(f"sum(IF({predicts_churn}, negatives, 0)) AS fp"),
            F.expr(f"sum(IF({predicts_churn}, 0, positives)) AS fn"),
            F.expr(f"sum(IF({predicts_churn}, positives, 0)) AS tp"),
            _roc_auc(),
        )
    )
    return with_classification_metrics(counts).select(
        *by, *CONFUSION_CELLS, *CLASSIFICATION_METRIC_NAMES
    )


def roc_auc_by_column(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ROC-AUC of each numeric column used as a score for the 0/1 ``label``."""
    scores = distributions.unpivot_values(
        labelled_df, [finite_sql(name) for name in columns], "label"
    )
    auc_df = (
        _score_counts(scores, ["column_no"], "value")
        .groupBy("column_no")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _roc_auc(),
        )
        .select(distributions.column_name(columns), "positives", "negatives", "roc_auc")
    )
    return distributions.fill_missing_column_stats(
        auc_df, columns, zero=["positives", "negatives"]
    )


def evaluate_rules(
    users: DataFrame, actual: Column, rules: Mapping[str, Column]
) -> DataFrame:
    """Evaluate boolean rules as classifiers and add their rank as ``place``."""
    rule_structs = [
        F.struct(F.lit(name).alias("rule_name"), *confusion_counts(actual, rule))
        for name, rule in rules.items()
    ]
    counts = users.agg(F.array(*rule_structs).alias("outcomes")).selectExpr(
        "inline(outcomes)"
    )
    metrics_df = with_classification_metrics(counts).selectExpr(
        "*", "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2 AS roc_auc"
    )
    return metrics_df.withColumn(
        "place", rank_by_metrics("f1_score", "roc_auc", tie_break="rule_name")
    )


def rank_by_metrics(*metrics: str, tie_break: str) -> Column:
    """Return the 1-based rank by descending metrics, nulls last. For small tables, as the window is unpartitioned."""
    return F.row_number().over(
        Window.orderBy(*[F.desc_nulls_last(name) for name in metrics], tie_break)
    )


def rank_models(models: DataFrame, flag_column: str, *metrics: str) -> DataFrame:
    """Sort a small table of models best first, breaking ties by ``modelo``, and mark the best in ``flag_column``."""
    ranked_df = models.withColumn(
        "_place", rank_by_metrics(*metrics, tie_break="modelo")
    )
    return (
        ranked_df.withColumn(flag_column, F.col("_place") == 1)
        .orderBy("_place")
        .drop("_place")
    )


def round_metrics(
    df: DataFrame, metrics: Sequence[str], decimals: int = 4
) -> DataFrame:
    """Round metric columns for reporting."""
    return df.withColumns({name: F.bround(name, decimals) for name in metrics})


def regression_metrics(
    df: DataFrame, target: str, predictions: Mapping[str, str], name_column: str
) -> DataFrame:
    """Return a row of ``users``, mae, rmse and r2 per named prediction column. r2 is null for a constant target."""

    def build_metrics_struct(name: str, prediction: str) -> Column:
        error = F.col(target) - F.col(prediction)
        mse = F.avg(error * error)
        return F.struct(
            F.lit(name).alias(name_column),
            F.count("*").alias("users"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(mse).alias("rmse"),
            F.when(
                F.min(target) < F.max(target), 1 - F.try_divide(mse, F.var_pop(target))
            ).alias("r2"),
        )

    metric_structs = F.array(
        *[
            build_metrics_struct(name, prediction)
            for name, prediction in predictions.items()
        ]
    )
    return df.agg(metric_structs.alias("measured")).selectExpr("inline(measured)")


def group_mean_baselines(
    users: DataFrame, target: str, columns: Sequence[str]
) -> DataFrame:
    """Compute regression metrics for baselines that predict ``target`` by its group mean, one per grouping column."""
    predictions_df = users
    for name in columns:
        group_means = users.groupBy(name).agg(F.avg(target).alias(f"_by_{name}"))
        predictions_df = lookup(
            predictions_df, materialize_with_stats(group_means), name, skew_from=users
        )
    return regression_metrics(
        predictions_df, target, {name: f"_by_{name}" for name in columns}, "baseline"
    )
