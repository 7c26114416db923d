"""Base class for streaming jobs, covering sources, checkpointing and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keepwatch.runtime import cached, create_local_df, scratch_scope
from keepwatch.schema import INPUT_TYPES, to_ddl
from keepwatch.sources.batched import AppendTable
from keepwatch.sources.store import Store


class StreamJob(ABC):
    """A job that processes micro-batches of the input table ``reads`` into tables stored under its ``name``.

    ``process`` must read only state from earlier batches and write only output for the current batch. After a
    restart, Spark replays an uncommitted batch with the same rows, so no data is lost or duplicated.
    """

    name: str
    reads = "subscriber_updates"
    reads_beside: tuple[str, ...] = ()
    # Whether the result depends on batch order or batch boundaries.
    needs_order = False
    # Enable when a batch is read more than once and its prepared rows are much narrower than the source files.
    caches_batches = False

    def __init__(self, store: Store):
        self.store = store

    def source(self, folder: str, **options: str | int) -> DataFrame:
        """Stream Parquet files from a folder using the declared schema of the job's input table."""
        return self._parquet_stream(folder, to_ddl(INPUT_TYPES[self.reads]), **options)

    def _parquet_stream(
        self, folder: str, schema: str, **options: str | int
    ) -> DataFrame:
        reader = self.store.spark.readStream.schema(schema)
        return reader.options(recursiveFileLookup=True, **options).parquet(str(folder))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply row-wise transforms to the stream, where predicate pushdown and column pruning still work."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of the batches processed so far, read from the stored tables."""

    def settle(self) -> None:
        """Optimise the stored tables for reads. Only called when no batch is in progress."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without a trigger interval such as "5 minutes", it stops once caught up."""
        return self._start_prepared(self.prepare(stream), trigger_interval)

    def _start_prepared(
        self, prepared_stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(), (
                cached(batch) if self.caches_batches else nullcontext()
            ):
                self.process(batch, batch_id)

        return (
            prepared_stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.store.path("checkpoints", self.name))
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        self.settle()
        return self.result()

    def backfill(self, slices: Sequence[DataFrame]) -> DataFrame:
        """Process slices of historical data in order and return the result.

        Each slice is passed through ``prepare`` and staged in a single write, then the job resumes from its
        checkpoint. Later calls must begin with the same slices and continue after those already staged.
        """
        schema = self.prepare(
            create_local_df(self.store.spark, [], to_ddl(INPUT_TYPES[self.reads]))
        ).schema.toDDL()
        staging_table = AppendTable(self.store, f"{self.name}/landing", schema)
        last_staged_id = next(staging_table.batch_ids(), -1)
        for slice_id in range(max(last_staged_id, 0), len(slices)):
            if slice_id > last_staged_id:
                staging_table.write(slice_id, self.prepare(slices[slice_id]))
            self._start_prepared(
                self._parquet_stream(staging_table.path, schema)
            ).awaitTermination()
            staging_table.discard_own(before=slice_id)
        self.settle()
        return self.result()
