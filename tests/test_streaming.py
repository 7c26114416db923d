"""Test streaming jobs with restarts, replays and out-of-order data. The exact-job tests cover their normal output."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from keepwatch.outputs import RECORD_CLASSIFIER
from keepwatch.plans import streams
from keepwatch.sources.inputs import Inputs
from keepwatch.sources.store import Store
from keepwatch.streaming.current_users import LatestRecordsJob, RiskAlertsJob
from keepwatch.streaming.export_ingest import ExportFolderIngestJob
from tests.support import (
    HEADER,
    assert_tables_equal,
    run_duckdb_sql,
    csv_line,
    make_input_df,
    roc_auc,
    collect_sorted_rows,
    update,
)


def make_out_of_order_batches(inputs: Inputs) -> list:
    """Split the update feed into two batches regardless of timestamp, so that duplicate updates span both."""
    updates = inputs.table("subscriber_updates").toArrow()
    return [
        inputs.spark.createDataFrame(batch) for batch in (updates[:250], updates[250:])
    ]


def make_overlapping_file_batches(inputs: Inputs) -> list:
    return [
        inputs.table("export_lines").where(condition)
        for condition in ("file_id > 7", "file_id < 11")
    ]


def run_backfill_expecting_failure(job, batches) -> None:
    original_process = job.process

    def process_and_fail(batch_df, batch_id: int) -> None:
        original_process(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("lost the cluster")

    job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        job.backfill(batches)


def test_multi_file_feed_is_streamed_without_a_staging_copy(
    spark, awkward_tables, tmp_path
):
    updates_df = Inputs(spark, awkward_tables).table("subscriber_updates")
    updates_df.repartition(6).write.parquet(f"{tmp_path}/subscriber_updates.parquet")
    counts_df = streams.stream_daily_quality(spark, tmp_path, tmp_path / "store")
    assert_tables_equal(
        counts_df.toArrow(), run_duckdb_sql("stream_daily_quality", awkward_tables)
    )
    assert (
        len(
            list(
                tmp_path.glob(
                    "store/backlogs/daily_quality/0/checkpoints/*/commits/[0-9]"
                )
            )
        )
        >= 3
    )
    assert not list(tmp_path.glob("store/**/landing"))


def test_ordered_backfill_stages_only_required_rows_and_columns(spark, tmp_path):
    updates_df = make_input_df(
        spark, "subscriber_updates", [update(1, 1, 1, 1), update(2, 1, 2, 2, age=5)]
    )
    RiskAlertsJob(Store(spark, tmp_path)).backfill([updates_df])
    staged_df = spark.read.parquet(
        str(tmp_path / "batched/risk_alerts/landing/batch=0")
    )
    assert set(staged_df.columns) == {
        "update_id",
        "user_id",
        "changed_at",
        "received_at",
        "churned",
        "segment",
    }
    assert collect_sorted_rows(staged_df, "update_id") == [(1,)]


def test_backfill_quarantines_invalid_updates_and_handles_empty_batches(
    spark, tmp_path
):
    batches = [
        [update(1, 1, None, 1), update(2, 1, 2, 2, age=5)],
        [],
        [update(3, 1, 1, 3)],
    ]
    job = LatestRecordsJob(Store(spark, tmp_path))
    assert collect_sorted_rows(
        job.backfill(
            [make_input_df(spark, "subscriber_updates", rows) for rows in batches]
        ),
        "update_id",
    ) == [(3,)]
    assert collect_sorted_rows(job.quarantine.read(), "update_id", "reason") == [
        (1, "undated"),
        (2, "range:age"),
    ]


def test_csv_files_are_ingested_incrementally_from_landing_dir(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = ExportFolderIngestJob(Store(spark, tmp_path / "store"))
    for file_name, lines in {
        "a.csv": [csv_line(1), csv_line(2, age=5)],
        "b.csv": [csv_line(3), "", csv_line(3)],
    }.items():
        (landing_dir / file_name).write_text("\n".join([HEADER, *lines]))
        job.start(job.source(landing_dir)).awaitTermination()
    assert collect_sorted_rows(job.result(), "accepted", "rejected") == [(1, 1), (2, 0)]
    assert collect_sorted_rows(job.records.read(), "user_id", "line_no") == [
        (1, 2),
        (3, 2),
        (3, 4),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "line_no", "line", "reason") == [
        (3, csv_line(2, age=5), "range:age")
    ]


def test_stream_scoring_auc_is_at_least_days_since_last_login_baseline(
    spark, medium_tables
):
    scores = streams.stream_score_churn(spark, medium_tables).toPandas()
    valid_updates = pd.merge(
        scores,
        run_duckdb_sql("usable_updates", medium_tables).to_pandas(),
        on="update_id",
    )
    churned = valid_updates.churned == "Yes"
    assert roc_auc(churned, valid_updates.probabilidad_churn) >= roc_auc(
        churned, valid_updates.days_since_last_login
    )
