"""Test jobs on small inputs against results calculated by hand, independently of the SQL statements."""

import json
import math
from datetime import date

import pandas as pd
import pytest

from keepwatch.errors import ModelNotFoundError, SourceNotFoundError
from keepwatch.outputs import CLEAN_USERS
from keepwatch.plans import (
    csv_intake,
    dashboard,
    monitoring,
    quality,
    reports,
    streams,
    users,
)
from keepwatch.schema import CLEAN_USER_COLUMNS
from keepwatch.sources.inputs import Inputs
from keepwatch.sources.store import Store
from tests.support import (
    HEADER,
    assert_metrics_match_counts,
    run_duckdb_sql,
    csv_line,
    export_lines,
    make_input_df,
    timestamp_at_hour,
    roc_auc,
    collect_sorted_rows,
    subscriber,
    update,
    write_tables,
)


def documents(*bodies: dict) -> list[dict]:
    return [
        {"try_order": order, "origin": "api", "body": json.dumps(body)}
        for order, body in enumerate(bodies)
    ]


def test_as_of_lookup_returns_latest_update_received_by_request_time(spark, tmp_path):
    feed = [
        update(1, 1, 5, 6),
        update(2, 1, 3, 8),
        update(3, 1, 7, 20),
        update(4, 1, 9, 9, age=5),
        update(5, 2, 1, 10),
    ]
    lookups = [(1, 5), (1, 6), (1, 19), (1, 21), (2, 9), (2, 11)]
    requests = [
        {"request_id": i, "requested_at": timestamp_at_hour(hour), "user_id": user_id}
        for i, (user_id, hour) in enumerate(lookups)
    ]
    tables = write_tables(
        tmp_path,
        subscribers=[subscriber(1)],
        subscriber_updates=feed,
        prediction_requests=requests,
    )
    actual = (
        users.lookup_users_as_of_request(spark, tables)
        .orderBy("request_id")
        .select("source", "update_id")
        .collect()
    )
    assert actual == [
        ("snapshot", None),
        ("update", 1),
        ("update", 1),
        ("update", 3),
        ("none", None),
        ("update", 5),
    ]


def test_alerts_only_on_in_order_transition_to_high_risk_for_retained_users(
    spark, tmp_path
):
    inactive = {"days_since_last_login": 22}
    feed = [
        update(1, 1, 1, 1, **inactive),
        update(2, 1, 5, 2, days_since_last_login=11),
        update(3, 1, 4, 3, **inactive),
        update(4, 1, 6, 4, watch_sessions_per_week=4),
        update(5, 1, 7, 5, **inactive),
        update(6, 2, 1, 6),
        update(7, 2, 2, 7, churned="Yes", **inactive),
    ]
    alerts_df = streams.stream_risk_alerts(
        spark, write_tables(tmp_path, subscriber_updates=feed), batches=2
    )
    assert collect_sorted_rows(
        alerts_df, "update_id", "previous_update_id", "previous_segment"
    ) == [(4, 2, "Riesgo medio")]


def test_stricter_rule_version_moves_inactive_users_to_high_risk(spark, tmp_path):
    labels = {3: "No", 14: "No", 15: "Yes"}
    rows = [
        subscriber(days, days_since_last_login=days, churned=label)
        for days, label in labels.items()
    ]
    rules = documents({}, {"risk_rules": {"inactive_days_high": 14}})
    tables = write_tables(tmp_path, subscribers=rows, rule_documents=rules)
    assert collect_sorted_rows(reports.rule_version_impact(spark, tables)) == [
        (0, "Riesgo bajo", "Riesgo bajo", 1, 0),
        (0, "Riesgo medio", "Riesgo medio", 2, 1),
        (1, "Riesgo bajo", "Riesgo bajo", 1, 0),
        (1, "Riesgo medio", "Riesgo alto", 1, 1),
        (1, "Riesgo medio", "Riesgo medio", 1, 0),
    ]


def test_both_box_plots_interpolate_quartiles_and_end_whiskers_at_observed_values(
    spark, tmp_path
):
    # The quartiles are at zero-based positions 1.25, 2.5 and 3.75; the IQR fences are 7.5 and 67.5.
    rows = [
        subscriber(i, avg_watch_time_minutes=minutes)
        for i, minutes in enumerate([5, 30, 30, 36, 48, 200])
    ]
    filters = [{"filter_id": 1}, {"filter_id": 2, "plans": []}]
    tables = write_tables(tmp_path, subscribers=rows, dashboard_filters=filters)
    box_columns = ("q1", "median", "q3", "whisker_low", "whisker_high")
    by_filter_df = dashboard.dashboard_watch_time_box(spark, tables)
    by_column_df = quality.outlier_box_stats(spark, tables).where(
        "column_name = 'avg_watch_time_minutes'"
    )
    assert collect_sorted_rows(by_filter_df, "filter_id", *box_columns, "outliers") == [
        (1, 30, 33, 45, 30, 48, 2)
    ]
    assert collect_sorted_rows(
        by_column_df, *box_columns, "outliers_low", "outliers_high"
    ) == [(30, 33, 45, 30, 48, 1, 1)]


def test_drift_uses_latest_record_per_user_and_month(spark, tmp_path):
    january_updates = [
        update(1, 1, 1, 1),
        update(2, 1, 2, 2, country="Newland", age=70),
        update(3, 2, 3, 3),
    ]
    feed = [*january_updates, update(4, 2, 800, 800)]
    tables = write_tables(
        tmp_path, subscribers=[subscriber(1), subscriber(2)], subscriber_updates=feed
    )
    drifted_df = monitoring.monitor_feature_drift(spark, tables).where(
        "psi > 1e-9 OR unseen > 0"
    )
    psi = pytest.approx(-0.5 * math.log(0.5) + 0.4999 * math.log(0.5 / 0.0001))
    assert collect_sorted_rows(drifted_df) == [
        (date(2025, 1, 1), "age", 2, psi, 1),
        (date(2025, 1, 1), "country", 2, psi, 1),
    ]


def test_saved_model_is_evaluated_on_latest_record_per_user_and_month(
    spark, medium_tables, tmp_path
):
    with pytest.raises(ModelNotFoundError):
        monitoring.monthly_model_quality(
            Store(spark, tmp_path), make_input_df(spark, "subscriber_updates", [])
        )
    metrics = (
        monitoring.monitor_churn_model(spark, medium_tables)
        .orderBy("changed_month")
        .toPandas()
    )
    updates = (
        run_duckdb_sql("usable_updates", medium_tables)
        .to_pandas()
        .sort_values(["changed_at", "update_id"])
    )
    updates_by_month = updates.groupby(
        pd.to_datetime(updates.changed_at, utc=True).dt.strftime("%Y-%m")
    )
    for row, (_, month_updates) in zip(
        metrics.itertuples(), updates_by_month, strict=True
    ):
        latest = month_updates.drop_duplicates("user_id", keep="last")
        expected = (
            len(latest),
            (latest.churned == "Yes").sum(),
            roc_auc(latest.churned == "Yes", latest.days_since_last_login),
        )
        assert (row.users, row.churn_users, row.baseline_auc) == pytest.approx(expected)
    assert_metrics_match_counts(metrics)
    assert (metrics.roc_auc >= metrics.baseline_auc).all()


def test_parses_multiline_records_across_file_splits_with_lf_or_crlf(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "150"})
    multiline_value = 'one\r\n\n"two", \\\n' + "long line\n" * 40 + "three\r"
    multiline_record = csv_line(
        1,
        payment_method='"{}"'.format(multiline_value.replace('"', '""')),
        primary_device='"T\nV"',
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_bytes(
        "\r\n".join([HEADER, multiline_record, csv_line(2, age=5), ""]).encode()
    )
    (tmp_path / "in/b.csv").write_bytes(
        "\n".join([HEADER, multiline_record, '4,"never closed', csv_line(3)]).encode()
    )
    store = Store(spark, tmp_path / "store")
    result_df = csv_intake.screen_csv_files(tmp_path / "in", store).orderBy("user_id")
    assert result_df.select(
        "payment_method", "primary_device", "copies", "reason"
    ).collect() == [
        (multiline_value, "T\nV", 2, None),
        ("Card", "Phone", 1, "range:age"),
        ("Card", "Phone", 1, None),
    ]
    assert collect_sorted_rows(store.read_table("quarantined_lines"), "line") == [
        ('4,"never closed',)
    ]
    with pytest.raises(SourceNotFoundError):
        csv_intake.screen_csv_files(tmp_path / "absent", store)


@pytest.mark.parametrize("keep_extras", [False, True])
def test_extra_columns_pass_through_when_enabled_without_changing_standard_columns(
    spark, tmp_path, keep_extras
):
    lines_by_file = {
        1: [
            f"{HEADER},a.b,REGION,,file_id",
            f"{csv_line(1)},first,x,y,NA",
            f"{csv_line(1)},second,x,y,z",
        ],
        2: [HEADER, csv_line(2, subscription_type="Plus")],
    }
    plans = [("Basic", 1, 2), ("Plus", 2, 4), ("Plus", 2, 5)]
    inputs = Inputs(
        spark, write_tables(tmp_path, export_lines=export_lines(lines_by_file))
    )
    store = Store(spark)
    extended_plans_df = spark.createDataFrame(
        plans, "subscription_type string, plan_level int, screens int"
    )
    lines_df = inputs.table("export_lines")
    csv_intake.load_exports(
        lines_df,
        inputs.replacing(subscription_plans=extended_plans_df),
        store,
        keep_extras=keep_extras,
    )
    result_df = store.read_table(CLEAN_USERS).orderBy("user_id")
    assert result_df.columns == [
        *CLEAN_USER_COLUMNS,
        *["a.b", "file_id", "screens"] * keep_extras,
    ]
    expected_extras = (
        [("first", None, 2), (None, None, None)] if keep_extras else [(), ()]
    )
    assert [(row.plan_level, row[32:]) for row in result_df.collect()] == list(
        zip([1, 2], expected_extras, strict=True)
    )
