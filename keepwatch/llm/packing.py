"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

Only documents longer than the maximum sequence length are split (Ding et al., 2024). Packing shuffles token counts
rather than texts: chunks are hash-partitioned into shards of bounded size, and each shard is packed independently.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwatch.llm.frames import with_text_columns
from keepwatch.runtime import measure_size, materialize_with_stats

Tokenizer = Callable[[str], Sequence[int]]
_PLACEMENT_SCHEMA = "doc_id long, text_hash long, token_start long, n_tokens int, sequence_id long, sequence_length int, position int"


def transformer_cost(length: int) -> float:
    """Estimate the training cost of one sequence, in tokens: fixed overhead, length and a quadratic attention term."""
    return 64 + length + length**2 / 24_576


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of the allowed ``lengths``, chosen to keep the total ``cost`` low.

    Each chunk goes into the open sequence with the least remaining capacity that fits it. If none fits, a new sequence
    is opened at the length with the lowest cost per token it can still expect to fill. Finally, each sequence shrinks
    to the cheapest length that fits its contents. A shard has about ``shard_pieces`` chunks.
    """

    tokenizer: Tokenizer
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192)
    cost: Callable[[int], float] = transformer_cost
    shard_pieces: int = 10_000

    def placements(self, docs: DataFrame) -> DataFrame:
        """Return one row per document chunk with its assigned sequence and position.

        A chunk is the ``n_tokens`` tokens from ``token_start`` of the text with this ``doc_id`` and ``text_hash``. It
        starts at ``position`` in sequence ``sequence_id``, which has a capacity of ``sequence_length`` tokens. Offsets
        are zero-based. A text without tokens, such as a null one, gets one row with 0 tokens and no sequence. Rows with
        the same id and text are deduplicated, and chunks of equal size are placed in id order.
        """
        max_length = max(self.lengths)
        token_counts = with_text_columns(
            _select_with_text_hash(docs), self._count_tokens, "n long"
        )
        starts = F.expr(
            f"explode(sequence(0, greatest(n - 1, 0), {max_length})) AS token_start"
        )
        chunks = materialize_with_stats(
            token_counts.select("doc_id", "text_hash", "n", starts)
            .selectExpr(
                "doc_id",
                "text_hash",
                "token_start",
                f"int(least(n - token_start, {max_length})) AS n_tokens",
            )
            .distinct()
        )
        num_shards = max(math.ceil(measure_size(chunks).rows / self.shard_pieces), 1)
        shard = F.pmod(
            F.xxhash64("doc_id", "text_hash", "token_start"), F.lit(num_shards)
        )

        def pack(table: pa.Table) -> pa.Table:
            return self._pack_shard(table)

        return (
            chunks.withColumn("shard", shard)
            .groupBy("shard")
            .applyInArrow(pack, _PLACEMENT_SCHEMA)
        )

    def sequences(self, docs: DataFrame, placements: DataFrame) -> DataFrame:
        """Return one row per sequence with its unpadded ``token_ids`` and its chunks' ``doc_ids`` and ``positions``."""
        texts = (
            _select_with_text_hash(docs)
            .dropDuplicates(["doc_id", "text_hash"])
            .toDF("own_id", "own_hash", "text")
        )
        encoded = with_text_columns(
            texts, lambda batch: [list(map(self.tokenizer, batch))], "ids array<int>"
        )
        max_length = max(self.lengths)
        split_sql = f"transform(sequence(0, size(ids) - 1, {max_length}), i -> struct(i AS start, slice(ids, i + 1, {max_length})))"
        chunks = encoded.where("size(ids) > 0").selectExpr(
            "own_id", "own_hash", f"inline({split_sql}) AS (own_start, ids)"
        )
        join_condition = F.expr(
            "doc_id <=> own_id AND text_hash = own_hash AND token_start = own_start"
        )
        return (
            placements.join(chunks.hint("merge"), join_condition)
            .groupBy("sequence_id", "sequence_length")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(position, doc_id, ids))) AS parts"
                )
            )
            .withColumn("token_ids", F.flatten("parts.ids"))
            .withColumns(
                {"doc_ids": F.col("parts.doc_id"), "positions": F.col("parts.position")}
            )
            .drop("parts")
        )

    def best_fit(self, sizes: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
        """Given sizes in descending order, return each chunk's sequence and position, and each sequence's length."""
        costs = {length: self.cost(length) for length in sorted(self.lengths)}
        open_bins: list[tuple[int, int]] = []
        used_tokens, sequences, positions = [], [], []
        unplaced = sum(sizes)
        for size in sizes:
            if (best_index := bisect_left(open_bins, (size, 0))) < len(open_bins):
                capacity, sequence = open_bins.pop(best_index)
            else:
                _, capacity = min(
                    (costs[length] / min(length, unplaced), length)
                    for length in costs
                    if length >= size
                )
                sequence = len(used_tokens)
                used_tokens.append(0)
            sequences.append(sequence)
            positions.append(used_tokens[sequence])
            used_tokens[sequence] += size
            unplaced -= size
            if capacity > size:
                insort(open_bins, (capacity - size, sequence))
        lengths = [
            min((length for length in costs if length >= used), key=costs.get)
            for used in used_tokens
        ]
        return sequences, positions, lengths

    def _count_tokens(self, texts: Sequence[str]) -> list[list[int]]:
        return [[len(self.tokenizer(text)) for text in texts]]

    def _pack_shard(self, shard: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "text_hash", "token_start")
        ]
        chunks = shard.drop_columns("shard").sort_by(
            [("n_tokens", "descending"), *tiebreakers]
        )
        sizes = chunks["n_tokens"].to_numpy()
        sequences, positions, lengths = self.best_fit(sizes[sizes > 0].tolist())
        first_id = shard["shard"][0].as_py() << 32
        nulls = [None] * np.count_nonzero(sizes == 0)
        return (
            chunks.append_column(
                "sequence_id",
                pa.array([first_id + seq for seq in sequences] + nulls, pa.int64()),
            )
            .append_column(
                "sequence_length",
                pa.array([lengths[seq] for seq in sequences] + nulls, pa.int32()),
            )
            .append_column("position", pa.array(positions + nulls, pa.int32()))
        )


def _select_with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
