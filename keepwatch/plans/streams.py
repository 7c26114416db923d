"""Streaming job entry points: watch a landing directory, or process the whole stored feed in batches.

In both modes, a stopped job resumes from its checkpoint in the store. Rerunning on a stored feed that has grown or
changed gives the same result as a fresh run.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keepwatch.ml.models import has_model
from keepwatch.outputs import RECORD_CLASSIFIER
from keepwatch.plans.training import publish_record_classifier
from keepwatch.runtime import max_batch_bytes
from keepwatch.sources.inputs import Inputs
from keepwatch.sources.store import Store
from keepwatch.streaming.backlog import Backlog
from keepwatch.streaming.churn_scores import ChurnScoringJob
from keepwatch.streaming.current_users import (
    LatestRecordsJob,
    LiveSummary,
    RiskAlertsJob,
)
from keepwatch.streaming.daily_counts import DailyQualityJob, DailyRiskJob
from keepwatch.streaming.export_ingest import ExportFolderIngestJob, ExportIngestJob
from keepwatch.streaming.job import StreamJob

BATCHES = 3


def _build_churn_scoring_job(inputs: Inputs, store: Store) -> ChurnScoringJob:
    """Build the scoring job. Train a model only if none is saved, so that a resumed stream scores consistently."""
    if not has_model(store, RECORD_CLASSIFIER):
        publish_record_classifier(inputs, store)
    return ChurnScoringJob(store, RECORD_CLASSIFIER)


# Job factories by name. Each supplies any static tables that its job needs in addition to the stream.
STREAM_JOBS: dict[str, Callable[[Inputs, Store], StreamJob]] = {
    ExportFolderIngestJob.name: lambda _, store: ExportFolderIngestJob(store),
    LatestRecordsJob.name: lambda _, store: LatestRecordsJob(store),
    DailyQualityJob.name: lambda _, store: DailyQualityJob(store),
    DailyRiskJob.name: lambda inputs, store: DailyRiskJob(
        store, inputs.table("country_regions")
    ),
    RiskAlertsJob.name: lambda _, store: RiskAlertsJob(store),
    LiveSummary.name: lambda inputs, store: LiveSummary(store).seed(
        inputs.valid_subscribers()
    ),
    ChurnScoringJob.name: _build_churn_scoring_job,
}


def follow(
    job_name: str,
    inputs: Inputs,
    store: Store,
    landing_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Run a job on a landing directory, at a trigger interval such as "5 minutes" or else until it has caught up."""
    job = STREAM_JOBS[job_name](inputs, store)
    stream = job.source(landing_dir, maxBytesPerTrigger=max_batch_bytes(store.spark))
    if trigger_interval:
        job.start(stream, trigger_interval).awaitTermination()
    else:
        job.catch_up(stream)


def _process_update_backlog(
    job_cls: type[StreamJob], inputs: Inputs, output_dir: str | None, batches: int
) -> DataFrame:
    job_factory = partial(STREAM_JOBS[job_cls.name], inputs)
    return Backlog(job_cls, inputs).work_off(
        Store(inputs.spark, output_dir), job_factory, batches
    )


def stream_ingest_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest each export file once, and return its stored and quarantined line counts."""
    return Backlog(ExportIngestJob, Inputs(spark, data_dir)).work_off(
        Store(spark, output_dir), ExportIngestJob, batches
    )


def stream_upsert_subscribers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert each user's latest usable update, and quarantine unusable updates."""
    return _process_update_backlog(
        LatestRecordsJob, Inputs(spark, data_dir), output_dir, batches
    )


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Count redeliveries, rule violations and late messages per arrival date."""
    return _process_update_backlog(
        DailyQualityJob, Inputs(spark, data_dir), output_dir, batches
    )


def stream_daily_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Aggregate updates and churn by change date, region and risk segment, accepting messages up to a week late."""
    return _process_update_backlog(
        DailyRiskJob, Inputs(spark, data_dir), output_dir, batches
    )


def stream_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return every update that moved a non-churned user into the high-risk segment."""
    return _process_update_backlog(
        RiskAlertsJob, Inputs(spark, data_dir), output_dir, batches
    )


def stream_live_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return the summary metrics per country after applying the updates to the valid subscribers."""
    return _process_update_backlog(
        LiveSummary, Inputs(spark, data_dir), output_dir, batches
    )


def stream_score_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Score each update's churn probability with a saved logistic model fitted on valid subscribers' raw columns."""
    return _process_update_backlog(
        ChurnScoringJob, Inputs(spark, data_dir), output_dir, batches
    )
