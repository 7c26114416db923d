"""Incremental streaming of a stored table, where a rerun always matches a fresh run on the current table.

A manifest in the store tracks the ingested files. If files were only added, the job resumes with the new ones. If a
file was modified or removed, a side input changed, or new rows sort before rows that an order-dependent job has
already processed, the job restarts in a new *generation*, which has its own store.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from keepwatch import files
from keepwatch.operators.slices import slice_ends, sliced
from keepwatch.runtime import max_batch_bytes
from keepwatch.schema import INPUT_TYPES
from keepwatch.sources.inputs import Inputs
from keepwatch.sources.store import Store
from keepwatch.streaming.job import StreamJob

logger = logging.getLogger(__name__)

# Ordering column and key columns for each streamable table.
_ORDER_AND_KEY = {
    "subscriber_updates": ("received_at", ["update_id"]),
    "export_lines": ("file_id", ["file_id", "line_no"]),
}
_MANIFEST_NAME = "backlog"


@dataclass
class _BacklogManifest:
    """A generation's ingestion state: each file's size and mtime, and each delivery's files and slice boundaries."""

    beside: list[str | None]
    in_place: bool
    files: dict[str, list[int]] = field(default_factory=dict)
    deliveries: list[tuple[list[str], list[int]]] = field(default_factory=list)


def generations(store: Store, job_name: str) -> list[Store]:
    """Return one store per generation of a job's backlog. Only the last is current; the others may be deleted."""
    count = len(files.list_child_names(store.spark, store.path("backlogs", job_name)))
    return [
        Store(store.spark, store.path("backlogs", job_name, str(index)))
        for index in range(count)
    ]


class Backlog:
    """The stored input table for the streaming job class ``kind``."""

    def __init__(self, kind: type[StreamJob], inputs: Inputs):
        self._kind = kind
        self._spark = inputs.spark
        self._path = inputs.path(kind.reads)
        self._order, self._key = _ORDER_AND_KEY[kind.reads]
        self._beside = [inputs.fingerprint(name) for name in kind.reads_beside]
        self._schema = inputs.table(kind.reads).select(*INPUT_TYPES[kind.reads]).schema
        self._files = files.list_file_stats(self._spark, self._path)

    def work_off(
        self, store: Store, job_factory: Callable[[Store], StreamJob], num_batches: int
    ) -> DataFrame:
        """Process new data in roughly ``num_batches`` or more size-limited micro-batches and return the job's result.

        A table with enough moderately sized files is streamed in place. Otherwise, or if the job is order-dependent,
        the data is staged in slices first.
        """
        generation, manifest = self._current(store) or self._fresh(store, num_batches)
        if (new_files := self._new_files(manifest)) and not manifest.in_place:
            manifest.deliveries.append(
                (new_files, slice_ends(self._read(new_files), self._order, num_batches))
            )
        manifest.files = self._files
        generation.write_document(_MANIFEST_NAME, asdict(manifest))

        job = job_factory(generation)
        if not manifest.in_place:
            delivery_slices = [
                sliced(self._read(paths), self._order, bounds)
                for paths, bounds in manifest.deliveries
            ]
            return job.backfill([df for slices in delivery_slices for df in slices])
        batch_bytes = sum(self._files[path][0] for path in new_files) // num_batches
        return job.catch_up(
            job.source(
                self._path,
                maxBytesPerTrigger=min(batch_bytes + 1, max_batch_bytes(self._spark)),
            )
        )

    def _current(self, store: Store) -> tuple[Store, _BacklogManifest] | None:
        """Return the latest generation and its manifest, or None if it is missing or cannot be resumed."""
        for generation in generations(store, self._kind.name)[-1:]:
            document = generation.read_document(_MANIFEST_NAME)
            if document and self._continues(manifest := _BacklogManifest(**document)):
                return generation, manifest
            logger.warning(
                "The input of %s has changed, not just grown. Starting over.",
                self._kind.name,
            )
        return None

    def _fresh(self, store: Store, num_batches: int) -> tuple[Store, _BacklogManifest]:
        sizes = [size for size, _ in self._files.values()]
        streamable = len(sizes) >= max(num_batches, 2) and max(
            sizes
        ) <= max_batch_bytes(self._spark)
        root = store.path(
            "backlogs", self._kind.name, str(len(generations(store, self._kind.name)))
        )
        return Store(self._spark, root), _BacklogManifest(
            self._beside, streamable and not self._kind.needs_order
        )

    def _continues(self, manifest: _BacklogManifest) -> bool:
        if manifest.beside != self._beside or any(
            self._files.get(path) != stat for path, stat in manifest.files.items()
        ):
            return False
        if not (
            self._kind.needs_order
            and manifest.deliveries
            and (new_files := self._new_files(manifest))
        ):
            return True
        [late_df] = sliced(
            self._read(new_files),
            self._order,
            [max(bounds[-1] for _, bounds in manifest.deliveries)],
        )
        return late_df.join(
            self._read(list(manifest.files)).hint("merge"), self._key, "left_anti"
        ).isEmpty()

    def _new_files(self, manifest: _BacklogManifest) -> list[str]:
        return sorted(self._files.keys() - manifest.files.keys())

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)
