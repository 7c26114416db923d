"""Output names for the load and training jobs, and schemas of the training result tables."""

CLEAN_USERS = "clean_users"
PROCESSED_CSV = "processed_csv"
BUSINESS_RULES = "business_rules"

SUMMARY_METRICS = "summary_metrics"
# Maps each churn table to the column it groups users by.
CHURN_TABLES = {
    "churn_by_activity": "nivel_actividad",
    "churn_by_country": "country",
    "churn_by_plan": "subscription_type",
    "risk_segments": "churn_risk_segment",
}
SUMMARY_TABLES = (SUMMARY_METRICS, *CHURN_TABLES)
LOAD_OUTPUTS = (CLEAN_USERS, PROCESSED_CSV, *SUMMARY_TABLES)

CHURN_CLASSIFIER = "churn_classifier"
WATCH_TIME_REGRESSOR = "watch_time_regressor"
USER_SEGMENTER = "user_segmenter"
MODELS = (CHURN_CLASSIFIER, WATCH_TIME_REGRESSOR, USER_SEGMENTER)
CLASSIFIER_CHOICES = "classifier_choices"
USER_SCORES = "user_scores"
# The streaming job's model, which scores raw records rather than clean users.
RECORD_CLASSIFIER = "record_churn_classifier"

CLASSIFICATION_METRICS = "model_metrics_classification"
REGRESSION_METRICS = "model_metrics_regression"
CONFUSION_MATRIX = "confusion_matrix_best_model"
CLUSTER_SUMMARY = "cluster_summary"

MODEL_RESULT_TYPES = {
    CLASSIFICATION_METRICS: {
        "modelo": "string",
        "accuracy": "double",
        "precision": "double",
        "recall": "double",
        "f1_score": "double",
        "roc_auc": "double",
    },
    REGRESSION_METRICS: {
        "modelo": "string",
        "mae": "double",
        "rmse": "double",
        "r2": "double",
    },
    CONFUSION_MATRIX: {"real": "string", "predicho": "string", "usuarios": "bigint"},
    CLUSTER_SUMMARY: {
        "cluster_ml": "int",
        "usuarios": "bigint",
        "churn_rate": "double",
        "avg_engagement": "double",
        "avg_watch_time": "double",
        "avg_days_since_login": "double",
    },
}
