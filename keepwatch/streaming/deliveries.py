"""Deduplication of updates across micro-batches, no matter how late a duplicate arrives."""

import json

from pyspark.sql import DataFrame

from keepwatch import files
from keepwatch.operators.joins import broadcast_if_small
from keepwatch.sources.batched import AppendTable
from keepwatch.sources.store import Store

_DAY_INDEX = "_days.json"


class DeduplicatedUpdateTable:
    """An append-only table deduplicated on ``update_id``. Rows must also have a ``received_day``.

    A duplicate has the same arrival time as its original, so each batch is checked only against earlier
    batches covering the same days. The cost per batch therefore does not grow with the age of the stream.
    """

    def __init__(self, store: Store, name: str, schema: str):
        self._spark = store.spark
        self._table = AppendTable(store, name, schema)

    def append(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Append and return the distinct updates not seen in earlier batches. Evaluates ``batch_df`` twice."""
        days = [day for (day,) in batch_df.select("received_day").distinct().collect()]
        batch_ranges = self._batches_by_day(batch_id - 1)
        candidate_batches = {
            batch
            for day in days
            for batch in range(*batch_ranges.get(str(day), (0, 0)))
        }
        existing_df = self._table.read_batches(sorted(candidate_batches))
        existing_ids = broadcast_if_small(
            existing_df.where(existing_df.received_day.isin(days)).select("update_id")
        )
        new_df = batch_df.dropDuplicates(["update_id"]).join(
            existing_ids, "update_id", "left_anti"
        )
        written_df = self._table.write(batch_id, new_df)

        batch_ranges |= {
            str(day): (batch_ranges.get(str(day), (batch_id,))[0], batch_id + 1)
            for day in days
        }
        files.write_text(
            self._spark, self._index_path(batch_id), json.dumps(batch_ranges)
        )
        return written_df

    def read(self) -> DataFrame:
        """Return all deduplicated updates written so far."""
        return self._table.read()

    def _index_path(self, batch_id: int) -> str:
        return files.join(self._table.folder(batch_id), _DAY_INDEX)

    def _batches_by_day(self, batch_id: int) -> dict[str, tuple[int, int]]:
        """Return the half-open range of batch IDs covering each day, as of ``batch_id``."""
        return (
            json.loads(files.read_text(self._spark, self._index_path(batch_id)))
            if batch_id >= 0
            else {}
        )
