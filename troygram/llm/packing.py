"""Pack documents into training sequences that each contain the same mixture of sources.

Each source is a token queue, and each sequence is one round of deficit round-robin: in turn, a
queue is credited its share of the remaining capacity, contributes that many whole tokens, and
carries the remainder to the next round as its deficit. Deficits are exact integers, so a task can
compute the state after all earlier rounds and resume from there without waiting for other tasks.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troygram.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    run_offsets,
    iter_text_batches,
)
from troygram.llm.steps import compute_bucket_count, materialize_with_cleanup
from troygram.llm.tokens import ENCODE_BATCH_SIZE, ID_TYPE, distribute_codec

_PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_TOKENS_PER_SEGMENT = 2**24
_ROUNDS_PER_BATCH = 2**13


@dataclass(frozen=True)
class RoundRobin:
    """Deficit round-robin schedule for queues of known sizes.

    Each phase lasts until a queue is exhausted and lists the number of tokens taken per queue.
    """

    window: int
    phases: Sequence[Sequence[int]]

    @classmethod
    def plan(
        cls, window: int, sizes: Sequence[int], weights: Sequence[float]
    ) -> "RoundRobin":
        remaining, shares, phases = list(sizes), list(map(Fraction, weights)), []
        while any(remaining):
            duration = min(
                size / share for size, share in zip(remaining, shares) if size
            )
            phases.append(
                [
                    min(size, int(share * duration))
                    for size, share in zip(remaining, shares)
                ]
            )
            remaining = [
                size - consumed for size, consumed in zip(remaining, phases[-1])
            ]
        return cls(window, phases)

    @property
    def n_rounds(self) -> int:
        return -(-sum(map(sum, self.phases)) // self.window)

    def run(self, first_round: int, n_rounds: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each queue's token total before ``first_round`` and per-round counts from it."""
        consumed = np.zeros(len(self.phases[0]), np.int64)
        allocated = np.zeros((len(consumed), n_rounds), np.int64)
        bounds = (first_round + np.arange(n_rounds + 1)) * self.window
        for quanta in self.phases:
            total = sum(quanta)
            phase_bounds = np.clip(bounds, 0, total)
            bounds = bounds - total
            dtype = np.int64 if total * self.window * (n_rounds + 1) < 2**63 else object
            prior_capacity = int(phase_bounds[0])
            capacity = np.diff(phase_bounds).astype(dtype)
            for queue in np.flatnonzero(quanta):
                prior_tokens, deficit = divmod(prior_capacity * quanta[queue], total)
                credit = deficit + np.cumsum(capacity * quanta[queue])
                round_tokens = np.diff(credit // total, prepend=0)
                consumed[queue] += prior_tokens
                allocated[queue] += round_tokens.astype(np.int64)
                prior_capacity = prior_capacity - prior_tokens
                capacity = capacity - round_tokens
                total -= quanta[queue]
        return consumed, allocated

    def turns(self, queue: int, start: int, end: int) -> np.ndarray:
        """Return queue position, round and offset of turns covering tokens ``start`` to ``end``."""

        def find_round(position: int) -> int:
            rounds = range(self.n_rounds)
            return (
                bisect_right(rounds, position, key=lambda i: self.run(i, 0)[0][queue])
                - 1
            )

        parts, stop = [], find_round(end - 1) + 1
        for first_round in range(find_round(start), stop, _ROUNDS_PER_BATCH):
            consumed, allocated = self.run(
                first_round, min(_ROUNDS_PER_BATCH, stop - first_round)
            )
            served = np.flatnonzero(allocated[queue])
            positions = consumed[queue] + lengths_to_offsets(allocated[queue])[served]
            parts.append(
                [positions, first_round + served, allocated[:queue].sum(axis=0)[served]]
            )
        return np.hstack(parts)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a training sequence.

    A document is its token ids followed by ``end_id``; null text is treated as empty. Every row is
    packed, even with a null or duplicate id. All sequences but the last contain ``window`` tokens.
    Queues are ordered by a hash of id and text, so the result does not depend on partitioning.

    ``weights`` sets the target proportions by ``source``; the key None covers null and unlisted
    sources, which default to the minimum weight. When a queue is exhausted, the others share its
    capacity. Without weights, the corpus proportions are maintained through the last sequence; null
    and sources with under ``1 / max_queues`` of the tokens then share a queue.

    Columns: ``doc_id``, ``source``, ``start`` (in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian unsigned 32-bit).
    """
    if weights is not None and min(weights.values(), default=0) <= 0:
        raise ValueError("weights must be positive")
    tokens_df = materialize_with_cleanup(
        _tokenize_documents(docs, vocabulary, end_id), "tokens"
    )
    if weights is None:
        sources = _find_large_sources(tokens_df, max_queues)
    else:
        sources = sorted(source for source in weights if source is not None)
    source_idx = F.array_position(F.lit(sources).cast("array<string>"), F.col("source"))
    queued_df = tokens_df.withColumn("queue", F.coalesce(source_idx, F.lit(0)))

    totals = dict(queued_df.groupBy("queue").sum("doc_tokens").collect())
    sizes = [totals.get(queue, 0) for queue in range(len(sources) + 1)]
    queue_weights = sizes
    if weights is not None:
        queue_weights = [
            weights.get(None, min(weights.values())),
            *map(weights.get, sources),
        ]
    schedule = RoundRobin.plan(window, sizes, queue_weights)

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, "ids", ENCODE_BATCH_SIZE):
            segment_offsets = run_offsets(
                batch["queue"].to_numpy(), batch["stretch"].to_numpy()
            )
            for start, end in pairwise(segment_offsets):
                yield _split_into_pieces(batch[start:end], schedule)

    return _with_queue_positions(queued_df, sizes).mapInArrow(
        split_documents, _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``n_tokens``, ``piece_offsets`` and ``ids``.

    The ids are padded to ``window`` unless the token count is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("piece_offsets"),
        F.rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )


def _tokenize_documents(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    codec = distribute_codec(docs.sparkSession, vocabulary)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, "text", ENCODE_BATCH_SIZE):
            ids = codec().encode(Ragged.of_bytes(batch["text"]))
            ids = ids.astype(
                np.promote_types(ids.values.dtype, np.min_scalar_type(end_id))
            )
            ids = Ragged.of_lengths(
                np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
            )
            output = batch.drop_columns("text").append_column(
                "doc_tokens", pa.array(ids.lengths)
            )
            yield output.append_column("ids", ids.to_binary())

    return docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.xxhash64("doc_id", "text").alias("draw"),
        "text",
    ).mapInArrow(
        tokenize, "doc_id long, source string, draw long, doc_tokens long, ids binary"
    )


def _find_large_sources(tokens_df: DataFrame, max_queues: int) -> list[str]:
    """Return the sources (at most ``max_queues``) with at least ``1 / max_queues`` of all tokens."""
    total = tokens_df.agg(F.sum("doc_tokens")).first()[0] or 0
    sizes_df = tokens_df.groupBy("source").agg(F.sum("doc_tokens").alias("size"))
    large_df = sizes_df.where(
        F.isnotnull("source") & (F.col("size") * max_queues >= total)
    )
    return sorted(row.source for row in large_df.collect())


def _with_queue_positions(queued_df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return documents in queue order, adding the queue ``position`` of each one's first token.

    Queues are split into roughly equal segments to parallelize the largest source's prefix sum.
    """
    n_segments = compute_bucket_count(
        queued_df.sparkSession, sum(sizes), _TOKENS_PER_SEGMENT
    )
    segments_per_queue = F.lit(
        [size * n_segments // max(1, sum(sizes)) + 1 for size in sizes]
    )
    segment = F.floor(
        (F.col("draw") / 2.0**64 + 0.5) * segments_per_queue[F.col("queue")]
    )
    segmented_df = queued_df.withColumn("stretch", segment)
    keys = ["queue", "stretch"]

    def sum_preceding(spec: Window) -> Column:
        running_total = F.sum("doc_tokens").over(
            spec.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - F.col("doc_tokens")

    offsets_df = (
        segmented_df.groupBy(keys)
        .agg(F.sum("doc_tokens").alias("doc_tokens"))
        .select(
            *keys,
            sum_preceding(Window.partitionBy("queue").orderBy("stretch")).alias("base"),
        )
    )
    local_offset = sum_preceding(
        Window.partitionBy(keys).orderBy("draw", "doc_id", "source")
    )
    return segmented_df.join(offsets_df, keys).withColumn(
        "position", F.col("base") + local_offset
    )


def _split_into_pieces(docs: pa.RecordBatch, schedule: RoundRobin) -> pa.RecordBatch:
    """Split consecutive documents from one queue at every document and turn boundary."""
    positions = docs["position"].to_numpy()
    sizes = docs["doc_tokens"].to_numpy()
    start = int(positions[0])
    end = int(positions[-1] + sizes[-1])
    turn_starts, sequence_ids, offsets = schedule.turns(
        docs["queue"][0].as_py(), start, end
    )
    piece_starts = np.union1d(positions, turn_starts[1:])
    doc_idx = np.searchsorted(positions, piece_starts, "right") - 1
    turn_idx = np.searchsorted(turn_starts, piece_starts, "right") - 1

    data = Ragged.of_bytes(docs["ids"]).values
    ids = data.view(f"<u{len(data) // (end - start)}").astype(ID_TYPE)
    pieces = Ragged(ids, np.append(piece_starts, end) - start)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": piece_starts - positions[doc_idx],
            "length": pieces.lengths,
            "doc_tokens": sizes[doc_idx],
            "sequence_id": sequence_ids[turn_idx],
            "offset": offsets[turn_idx] + piece_starts - turn_starts[turn_idx],
            "ids": pieces.to_binary(),
        }
    )
