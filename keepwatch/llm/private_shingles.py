"""Count each text's private shingles: those that occur in no other input text and so cannot add to an overlap."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.llm.bagminhash import build_shingle_bags
from keepwatch.llm.frames import (
    Columns,
    chunk_slices,
    decode_texts,
    map_batches,
    text_bytes,
)

_UNITS_PER_SLICE = 1 << 19
_SHARED_OWNER = 0


def _resolve_unique_owners(
    units: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct unit with its owner, or with ``_SHARED_OWNER`` if it occurs more than once."""
    distinct, first_indices, counts = np.unique(
        units, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_indices], _SHARED_OWNER)


def with_private_counts(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Given ``id``, ``text`` and ``size`` (shingle count), return ``id``, ``size`` and the ``private`` shingle count.

    Shingles are deduplicated within each batch, then hash-partitioned as packed arrays into slices of bounded size.
    """
    num_slices = (texts.select(F.sum("size")).first()[0] or 0) // _UNITS_PER_SLICE + 1
    keyed = texts.withColumn("owner", F.xxhash64("id", "text"))

    def partition_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            bags = [
                build_shingle_bags(
                    decode_texts(batch["text"][chunk]), shingle_words
                ).units()
                for chunk in chunk_slices(batch["text"])
            ]
            all_owners = np.repeat(
                batch["owner"].to_numpy(), np.concatenate([bag.lengths for bag in bags])
            )
            units, owners = _resolve_unique_owners(
                np.concatenate([bag.values for bag in bags]), all_owners
            )
            slice_ids, starts = np.unique(
                (units >> np.uint64(32)).view(np.int64) * num_slices >> 32,
                return_index=True,
            )
            yield slice_ids, np.split(units.view(np.int64), starts)[1:], np.split(
                owners, starts
            )[1:]

    def count_private_shingles(table: pa.Table) -> pa.Table:
        _, owners = _resolve_unique_owners(
            *[pc.list_flatten(table[name]).to_numpy() for name in ("units", "owners")]
        )
        return pa.table(
            list(np.unique(owners[owners != _SHARED_OWNER], return_counts=True)),
            ["owner", "private"],
        )

    schema = "slice long, units array<long>, owners array<long>"
    partitioned = map_batches(
        keyed.select("owner", text_bytes().alias("text")), partition_shingles, schema
    )
    counts = partitioned.groupBy("slice").applyInArrow(
        count_private_shingles, "owner long, private long"
    )
    totals = counts.groupBy("owner").agg(F.sum("private").alias("private"))
    return keyed.join(totals.hint("merge"), "owner", "left").selectExpr(
        "id", "size", "zeroifnull(private) AS private"
    )
