"""Daily data quality, risk and churn counts for the update stream."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.functions.risk import has_churned, risk_segment
from keepwatch.functions.times import delayed_beyond, utc_date
from keepwatch.functions.validity import record_rejection_reason
from keepwatch.operators.enrichment import FALLBACKS, region_lookup
from keepwatch.operators.joins import lookup
from keepwatch.operators.versions import usable_updates
from keepwatch.schema import to_ddl
from keepwatch.sources.batched import MergeTable
from keepwatch.sources.store import Store
from keepwatch.streaming.deliveries import DeduplicatedUpdateTable
from keepwatch.streaming.job import StreamJob

LATE_AFTER_HOURS = 24
IGNORED_AFTER_HOURS = 168

# Maps each data quality metric to a SQL predicate for the deduplicated updates it counts.
_QUALITY_COUNTS = {
    "updates": "true",
    "null_value": "defect = 'null_value'",
    "bad_churned": "defect = 'bad_churned'",
    "out_of_range": "startswith(defect, 'range:')",
    "legal": "defect IS NULL",
    "undated": "is_late IS NULL",
    "late": "is_late",
}


def _counter_table(
    store: Store, name: str, keys: Mapping[str, str], count_cols: Sequence[str]
) -> MergeTable:
    """Create a table that accumulates counts by key across batches."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[
                F.expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in count_cols
            ]
        )

    return MergeTable(
        store,
        name,
        to_ddl({**keys, **dict.fromkeys(count_cols, "bigint")}),
        list(keys),
        sum_counts,
    )


class DailyQualityJob(StreamJob):
    """Count deliveries, distinct updates, validation failures and undated or late updates per arrival day."""

    name = "daily_quality"
    caches_batches = True

    def __init__(self, store: Store):
        super().__init__(store)
        schema = "update_id bigint, received_day date, defect string, is_late boolean"
        self._updates = DeduplicatedUpdateTable(store, f"{self.name}/updates", schema)
        self._counts = _counter_table(
            store, self.name, {"received_day": "date"}, ["deliveries", *_QUALITY_COUNTS]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "update_id",
            utc_date("received_at").alias("received_day"),
            record_rejection_reason().alias("defect"),
            delayed_beyond(LATE_AFTER_HOURS).alias("is_late"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        indicators = [
            f"bigint({condition}) AS {name}"
            for name, condition in _QUALITY_COUNTS.items()
        ]
        updates = self._updates.append(batch_id, batch_df).selectExpr(
            "received_day", *indicators
        )
        deliveries = batch_df.selectExpr("received_day", "1L AS deliveries")
        self._counts.upsert(
            batch_id, updates.unionByName(deliveries, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class DailyRiskJob(StreamJob):
    """Count valid updates, and those that report churn, by change date, region and risk segment.

    Updates that arrive more than a week after their event time are dropped. Lateness is computed from each
    update's own timestamps rather than a watermark, so the counts do not depend on what else has arrived.
    """

    name = "daily_risk"
    reads_beside = ("country_regions",)
    caches_batches = True

    def __init__(self, store: Store, country_regions: DataFrame):
        super().__init__(store)
        self._regions = (
            region_lookup(country_regions).screened().rows.select("country", "region")
        )
        schema = """update_id bigint, received_day date, changed_day date, country string, churn_risk_segment string,
                  has_churned boolean"""
        self._updates = DeduplicatedUpdateTable(store, f"{self.name}/updates", schema)
        keys = {
            "changed_day": "date",
            "region": "string",
            "churn_risk_segment": "string",
        }
        self._counts = _counter_table(
            store, self.name, keys, ["updates", "churn_updates"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return usable_updates(
            stream_df.where(~delayed_beyond(IGNORED_AFTER_HOURS))
        ).select(
            "update_id",
            utc_date("received_at").alias("received_day"),
            utc_date("changed_at").alias("changed_day"),
            "country",
            risk_segment().alias("churn_risk_segment"),
            has_churned().alias("has_churned"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = lookup(
            self._updates.append(batch_id, batch_df), self._regions, "country"
        )
        increments = enriched_df.fillna({"region": FALLBACKS["region"]}).selectExpr(
            "changed_day",
            "region",
            "churn_risk_segment",
            "1L AS updates",
            "bigint(has_churned) AS churn_updates",
        )
        self._counts.upsert(batch_id, increments)

    def result(self) -> DataFrame:
        return self._counts.read()
