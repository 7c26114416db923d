"""Streaming ingestion of CSV export files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.functions.validity import record_rejection_reason
from keepwatch.runtime import run_concurrently, materialize, union_all
from keepwatch.schema import SUBSCRIBER_TYPES, to_ddl
from keepwatch.sources import exports
from keepwatch.sources.batched import AppendTable, MergeTable
from keepwatch.sources.store import Store
from keepwatch.streaming.job import StreamJob

_LINE_KEY_TYPES = {"file_id": "bigint", "line_no": "bigint"}


def _sum_counts_by_file(counts: DataFrame) -> DataFrame:
    return counts.groupBy("file_id").agg(
        F.expr("sum(accepted) AS accepted"), F.expr("sum(rejected) AS rejected")
    )


class ExportIngestJob(StreamJob):
    """Append valid records from a stream of export lines to a table and quarantine invalid lines.

    All lines of a file must arrive in the same batch. Files that have already been ingested are skipped.
    """

    name = "export_ingest"
    reads = "export_lines"
    needs_order = True

    def __init__(self, store: Store):
        super().__init__(store)
        self.records = AppendTable(
            store, f"{self.name}/records", to_ddl(_LINE_KEY_TYPES | SUBSCRIBER_TYPES)
        )
        self.quarantine = AppendTable(
            store,
            f"{self.name}/quarantine",
            f"{to_ddl(_LINE_KEY_TYPES)}, line string, reason string",
        )
        counts_schema = "file_id bigint, accepted bigint, rejected bigint"
        self._files = MergeTable(
            store, f"{self.name}/files", counts_schema, ["file_id"], _sum_counts_by_file
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        headers_df = exports.parse_file_headers(batch)
        new_headers_df = headers_df.join(
            self._files.read_keys(headers_df, before=batch_id), "file_id", "left_anti"
        )
        parsed_df = exports.parse_lines(batch, new_headers_df).withColumn(
            "reason", F.coalesce("defect", record_rejection_reason())
        )
        lines_df = materialize(
            parsed_df.withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))
        )
        valid_df = lines_df.where("reason IS NULL")
        invalid_df = lines_df.where("reason IS NOT NULL")
        accepted_df, rejected_df = run_concurrently(
            self.store.spark,
            [
                lambda: self.records.write(
                    batch_id, valid_df.select(*_LINE_KEY_TYPES, *SUBSCRIBER_TYPES)
                ),
                lambda: self.quarantine.write(
                    batch_id, invalid_df.select(*_LINE_KEY_TYPES, "line", "reason")
                ),
            ],
        )
        count_increments = [
            accepted_df.selectExpr("file_id", "1L AS accepted", "0L AS rejected"),
            rejected_df.selectExpr("file_id", "0L AS accepted", "1L AS rejected"),
            headers_df.selectExpr("file_id", "0L AS accepted", "0L AS rejected"),
        ]
        self._files.upsert(batch_id, union_all(count_increments))

    def result(self) -> DataFrame:
        """Return the accepted and rejected line counts for each ingested file."""
        return self._files.read()


class ExportFolderIngestJob(ExportIngestJob):
    """An ``ExportIngestJob`` that reads raw CSV files from a landing folder."""

    def source(self, folder: str, **options: str | int) -> DataFrame:
        return exports.with_file_positions(
            self.store.spark.readStream.options(**options).text(str(folder))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(exports.assign_line_numbers(batch), batch_id)
