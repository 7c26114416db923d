"""Test data builders, assertion helpers and reference implementations."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from keepwatch.ml.encoding import FeatureSpace
from keepwatch.plans import sql
from keepwatch.schema import INPUT_TYPES, NUMERIC_COLUMNS, SUBSCRIBER_COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
HEADER = ",".join(SUBSCRIBER_COLUMNS)

# Low thresholds let a few hundred rows exercise the code paths for tables too large to broadcast or sort in one task.
LARGE_DATA_SETTINGS = {
    "spark.keepwatch.maxBroadcastBytes": "0",
    "spark.keepwatch.maxGroupRows": "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def subscriber(user_id: int | None, **changes) -> dict:
    """Build a synthetic subscriber record with valid defaults, overridden by ``changes``."""
    return {
        "user_id": user_id,
        "age": 30,
        "gender": "F",
        "country": "Arland",
        "account_age_months": 10,
        "subscription_type": "Basic",
        "monthly_fee": 9.99,
        "payment_method": "Card",
        "primary_device": "Phone",
        "devices_used": 2,
        "favorite_genre": "Drama",
        "avg_watch_time_minutes": 100.0,
        "watch_sessions_per_week": 15,
        "binge_watch_sessions": 1,
        "completion_rate": 50.0,
        "rating_given": 4.0,
        "content_interactions": 20,
        "recommendation_click_rate": 10.0,
        "days_since_last_login": 3,
        "churned": "No",
    } | changes


def timestamp_at_hour(hours: float | None) -> datetime | None:
    """Return the timestamp ``hours`` after 2025-01-01 00:00 UTC, or None if ``hours`` is None."""
    return (
        None
        if hours is None
        else datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)
    )


def update(
    update_id: int,
    user_id: int | None,
    changed_hour: float | None,
    received_hour: float,
    **changes,
) -> dict:
    """Build a subscriber update, with its change and arrival times given in hours since the start of 2025."""
    metadata = {
        "update_id": update_id,
        "changed_at": timestamp_at_hour(changed_hour),
        "received_at": timestamp_at_hour(received_hour),
    }
    return metadata | subscriber(user_id, **changes)


def csv_line(user_id, columns: Sequence[str] = SUBSCRIBER_COLUMNS, **changes) -> str:
    """Build a subscriber CSV line without quoting or escaping its fields."""
    record = subscriber(user_id, **changes)
    return ",".join(str(record[column]) for column in columns)


def export_lines(lines_by_file: dict[int, Sequence[str]]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[spark_type]
            for column, spark_type in INPUT_TYPES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the input table ``table_name``."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except ``rule_documents``, which holds ``{}``."""
    data_dir.mkdir(parents=True, exist_ok=True)
    rows_by_table = {
        "rule_documents": [{"try_order": 1, "origin": "file", "body": "{}"}]
    } | tables
    for table_name in INPUT_TYPES:
        pq.write_table(
            arrow_table(table_name, rows_by_table.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_duckdb_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a job's SQL or a shared subquery against the input tables in DuckDB."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TYPES:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql.render_sql(query_name)).to_arrow_table()


def valid_users(data_dir: str) -> pd.DataFrame:
    """Return the valid subscribers computed by DuckDB, sorted by ``user_id``."""
    return run_duckdb_sql("valid_subscribers", data_dir).sort_by("user_id").to_pandas()


def to_pandas_by_user(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by ``user_id``."""
    return df.toArrow().sort_by("user_id").to_pandas()


def get_category_levels(feature_space: FeatureSpace) -> dict[str, list[str]]:
    """Return the levels of each categorical column in one-hot index order."""
    terms = [
        term.partition("=")
        for _, term in collect_sorted_rows(feature_space.levels, "_place", "_term")
    ]
    return {
        column: [
            level
            for prefix, separator, level in terms
            if separator and int(prefix) == column_index
        ]
        for column_index, column in enumerate(feature_space.level_counts)
    }


def read_output_csv(store_root: Path, name: str) -> pd.DataFrame:
    """Read a store's CSV output with pandas, as an external consumer would."""
    return pd.concat(
        map(pd.read_csv, sorted((store_root / "csv" / name).glob("*.csv"))),
        ignore_index=True,
    )


def assert_metrics_match_counts(
    metrics: pd.DataFrame, tolerance: float = 1e-12
) -> None:
    tn, fp, fn, tp = (metrics[column] for column in ("tn", "fp", "fn", "tp"))
    expected = [
        (tn + tp) / (tn + fp + fn + tp),
        tp / (tp + fp),
        tp / (tp + fn),
        2 * tp / (2 * tp + fp + fn),
    ]
    actual = metrics[["accuracy", "precision", "recall", "f1_score"]].T
    np.testing.assert_allclose(actual, np.nan_to_num(expected), atol=tolerance)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )


def _sort_key(row: Sequence) -> list:
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | list | None)
    ]
    rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
    return [[value is not None for value in row], exact_values, rounded_floats]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted


def assert_tables_equal(found: pa.Table, wanted: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing a 1e-9 float tolerance."""

    def get_column_types(table: pa.Table) -> list:
        return [(field.name, field.type.id) for field in table.schema]

    def get_sorted_rows(table: pa.Table) -> list:
        return sorted(zip(*table.to_pydict().values(), strict=True), key=_sort_key)

    assert get_column_types(found) == get_column_types(wanted)
    assert found.num_rows == wanted.num_rows
    mismatches = [
        pair
        for pair in zip(get_sorted_rows(found), get_sorted_rows(wanted), strict=True)
        if not _values_match(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive-negative pair, counting ties as half."""
    pair_signs = np.sign(
        scores[labels == 1].to_numpy(float)[:, None]
        - scores[labels == 0].to_numpy(float)
    )
    return float((pair_signs.mean() + 1) / 2)


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    return float(
        1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()
    )


def standardised_matrix(users: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    values = users[list(columns)].to_numpy(float)
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), 1
    )


def study_feature_matrix(users: pd.DataFrame) -> np.ndarray:
    """Build the dense study feature matrix for valid subscribers: standardised numerics and one-hot categoricals."""
    activity = pd.cut(users.watch_sessions_per_week, [0, 6, 12, 20]).astype(str)
    categoricals = (
        users.select_dtypes(object).drop(columns="churned").assign(activity=activity)
    )
    return np.hstack(
        [
            standardised_matrix(users, NUMERIC_COLUMNS),
            pd.get_dummies(categoricals).to_numpy(float),
        ]
    )


def reference_silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise Euclidean distances."""
    clusters, cluster_indices = np.unique(labels, return_inverse=True)
    membership = np.eye(len(clusters))[cluster_indices]
    sizes = membership.sum(axis=0)
    squared_norms = (points**2).sum(axis=1)
    distance_sums = np.vstack(
        [
            np.sqrt(
                np.maximum(
                    squared_norms[chunk, None]
                    + squared_norms
                    - 2 * points[chunk] @ points.T,
                    0,
                )
            )
            @ membership
            for chunk in np.array_split(np.arange(len(points)), 100)
        ]
    )
    intra_dist = distance_sums[np.arange(len(points)), cluster_indices] / np.maximum(
        sizes[cluster_indices] - 1, 1
    )
    nearest_dist = np.where(membership > 0, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[cluster_indices] > 1,
        (nearest_dist - intra_dist) / np.maximum(intra_dist, nearest_dist),
        0,
    )


def reference_kmeans(
    points: np.ndarray, centres: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's k-means from the given initial centres and return the last labels and final centres."""
    for _ in range(max_iterations):
        labels = np.column_stack(
            [((points - centre) ** 2).sum(axis=1) for centre in centres]
        ).argmin(axis=1)
        new_centres = [
            points[labels == i].mean(axis=0) if (labels == i).any() else old_centre
            for i, old_centre in enumerate(centres)
        ]
        if np.array_equal(new_centres, centres):
            break
        centres = np.array(new_centres)
    return labels, centres


def min_kmeans_inertia(points: np.ndarray, k: int, n_init: int = 20) -> float:
    """Return the lowest inertia of the reference k-means across ``n_init`` random initialisations."""
    rng = np.random.default_rng(0)
    runs = [
        reference_kmeans(points, points[rng.choice(len(points), k, replace=False)], 100)
        for _ in range(n_init)
    ]
    return min(
        float(((points - centres[labels]) ** 2).sum()) for labels, centres in runs
    )
