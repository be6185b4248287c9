"""Byte-pair encoding (BPE) with chunk-level deduplication across documents.

Texts are split by content-defined chunking with a rolling hash, so a passage gets the same
boundaries regardless of its position. Chunks that occur more than once in the corpus are encoded
once and joined back to their documents. A boundary can fall inside a word, so a window around each
one is re-encoded and expanded until its tokens match the per-chunk tokens at both ends.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from troygram.llm.arrays import (
    Ragged,
    objects,
    rolling_hashes,
    iter_slices_by_size,
    iter_text_batches,
)
from troygram.llm.steps import (
    join_materialized,
    materialize_with_cleanup,
    batched_text_udf,
)
from troygram.llm.tokens import ID_TYPE, Codec, distribute_codec

_HASH_BYTES = 16
_HASH_BATCH_SIZE = 2**15
_ASSEMBLY_BATCH_BYTES = 2**21


def encode_documents(
    docs: DataFrame, vocabulary: str, chunk_bytes: int = 512, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids``, ``n_tokens`` and ``reused_bytes``.

    ``ids`` holds little-endian uint32 token IDs. They match encoding the whole text without adding
    special tokens, regardless of the mean chunk size ``chunk_bytes``. Null text is treated as
    empty. Null or duplicate document IDs do not affect the result. ``round_trip`` adds a
    ``decoded`` text column, avoiding the second Python worker that :func:`decoded` would need.
    """
    get_codec = distribute_codec(docs.sparkSession, vocabulary)

    def emit_chunk_hashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, "text"):
            texts = Ragged.of_bytes(batch["text"])
            chunks = split_into_chunks(texts, chunk_bytes)
            doc_keys = batch["holder"].take(texts.row_at(chunks.offsets[:-1]))
            yield pa.record_batch(
                {
                    "holder": doc_keys,
                    "chunk": pa.array(_hash_chunks(chunks), pa.binary()),
                }
            )

    def encode_shared_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in _decompress_batches(batches):
            chunks = split_into_chunks(texts, chunk_bytes)
            shared_digests = set(objects(batch["chunks"].flatten()))
            index_by_digest = {
                digest: i
                for i, digest in enumerate(_hash_chunks(chunks))
                if digest in shared_digests
            }
            ids = get_codec().encode(
                chunks.take(np.fromiter(index_by_digest.values(), np.int64))
            )
            yield pa.record_batch(
                {
                    "chunk": pa.array(list(index_by_digest), pa.binary()),
                    "ids": ids.to_binary(),
                }
            )

    def assemble_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in _decompress_batches(batches):
            chunks = split_into_chunks(texts, chunk_bytes)
            cached_ids = dict(zip(*map(objects, batch["encoded"].flatten().flatten())))
            chunk_tokens, is_reused = _encode_chunks(chunks, cached_ids, get_codec())
            ids = repair_chunk_boundaries(texts, chunks, chunk_tokens, get_codec())
            doc_indices = texts.row_at(chunks.offsets[:-1])
            reused_bytes = np.bincount(
                doc_indices, chunks.lengths * is_reused, len(texts)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids.astype(ID_TYPE).to_binary(),
                    "n_tokens": ids.lengths,
                    "reused_bytes": reused_bytes.astype(np.int64),
                }
                | ({"decoded": get_codec().decode(ids)} if round_trip else {})
            )

    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id", "text").alias("holder"),
        "text",
    )
    # Compress the texts before shuffling, which nearly halves their size.
    compressed_docs = keyed_docs.select(
        "doc_id",
        "holder",
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
        batched_text_udf(_compress, "binary")("text").alias("packed"),
    )
    chunk_occurrences = materialize_with_cleanup(
        keyed_docs.mapInArrow(emit_chunk_hashes, "holder long, chunk binary"),
        "chunk-uses",
    )
    chunks_to_encode = (
        chunk_occurrences.groupBy("chunk")
        .agg(F.min("holder").alias("holder"), F.count("*").alias("n_uses"))
        .where(F.col("n_uses") > 1)
        .groupBy("holder")
        .agg(F.collect_list("chunk").alias("chunks"))
    )
    shared_encodings = (
        compressed_docs.join(
            materialize_with_cleanup(chunks_to_encode, "shared-chunks").hint(
                "shuffle_hash"
            ),
            "holder",
        )
        .mapInArrow(encode_shared_chunks, "chunk binary, ids binary")
        .distinct()
    )
    encodings_by_doc = (
        join_materialized(
            chunk_occurrences,
            materialize_with_cleanup(shared_encodings, "chunk-ids"),
            "chunk",
            "inner",
        )
        .groupBy("holder")
        .agg(F.collect_list(F.struct("chunk", "ids")).alias("encoded"))
    )
    schema = "doc_id long, ids binary, n_tokens long, reused_bytes long"
    return compressed_docs.join(
        materialize_with_cleanup(encodings_by_doc, "reusable-chunks").hint(
            "shuffle_hash"
        ),
        "holder",
        "left",
    ).mapInArrow(
        assemble_documents, f"{schema}, decoded string" if round_trip else schema
    )


def decoded(spark: SparkSession, ids: Column | str, vocabulary: str) -> Column:
    """Decode a column of token IDs to text, including special tokens. Null decodes to ``""``."""
    get_codec = distribute_codec(spark, vocabulary)

    def decode(column: pa.Array) -> pa.Array:
        return get_codec().decode(Ragged.of_bytes(column, ID_TYPE))

    return batched_text_udf(decode, "string")(ids)


def split_into_chunks(texts: Ragged, chunk_bytes: int) -> Ragged:
    """Split texts at UTF-8 character boundaries where the preceding bytes hash below a threshold."""
    threshold = np.uint64((2**64 - 1) // chunk_bytes)
    boundaries = [np.zeros(0, np.int64)]
    for start in range(0, len(texts.values), _HASH_BATCH_SIZE):
        batch = texts.values[:-1][start : start + _HASH_BATCH_SIZE + _HASH_BYTES - 1]
        is_candidate = rolling_hashes(batch, _HASH_BYTES) <= threshold
        boundaries.append(np.flatnonzero(is_candidate) + start + _HASH_BYTES)
    boundaries = np.concatenate(boundaries)
    boundaries = boundaries[
        boundaries - texts.offsets[texts.row_at(boundaries)] >= _HASH_BYTES
    ]
    boundaries = boundaries[
        (np.diff(boundaries, prepend=0) >= _HASH_BYTES)
        & (texts.values[boundaries] >> 6 != 2)
    ]
    return Ragged(texts.values, np.union1d(boundaries, texts.offsets))


def repair_chunk_boundaries(
    texts: Ragged, chunks: Ragged, chunk_tokens: Ragged, codec: Codec
) -> Ragged:
    """Merge independently encoded chunks into token IDs per text, re-encoding around boundaries."""
    boundary_indices = np.flatnonzero(~np.isin(chunks.offsets, texts.offsets))
    text_starts = chunk_tokens.offsets[np.searchsorted(chunks.offsets, texts.offsets)]
    if not len(boundary_indices):
        return Ragged(chunk_tokens.values, text_starts)
    boundaries = chunks.offsets[boundary_indices]
    word_bounds = codec.word_bounds(texts)
    rows = texts.row_at(boundaries)
    word_indices = np.searchsorted(word_bounds, boundaries)
    radius = np.ones(len(boundary_indices), np.int64)
    while True:
        lows = np.maximum(
            word_bounds.take(word_indices - radius, mode="clip"), texts.offsets[rows]
        )
        highs = np.minimum(
            word_bounds.take(word_indices + radius - 1, mode="clip"),
            texts.offsets[rows + 1],
        )
        lows = np.minimum.accumulate(lows[::-1])[::-1]
        highs = np.maximum.accumulate(highs)
        first = np.flatnonzero(np.append(True, lows[1:] >= highs[:-1]))
        last = np.append(first[1:], len(boundary_indices)) - 1
        byte_starts, byte_ends = lows[first], highs[last]

        reencoded = codec.encode(texts.cut(byte_starts, byte_ends))
        token_starts = (
            chunk_tokens.offsets[boundary_indices[first]]
            - codec.encode(texts.cut(byte_starts, boundaries[first])).lengths
        )
        token_ends = (
            chunk_tokens.offsets[boundary_indices[last]]
            + codec.encode(texts.cut(boundaries[last], byte_ends)).lengths
        )
        first_matches, last_matches = _boundary_tokens(reencoded) == _boundary_tokens(
            chunk_tokens.cut(token_starts, token_ends)
        )
        converged = (first_matches | (byte_starts == texts.offsets[rows[first]])) & (
            last_matches | (byte_ends == texts.offsets[rows[first] + 1])
        )
        if converged.all():
            break
        radius[np.repeat(~converged, last - first + 1)] *= 2

    length_deltas = np.bincount(
        rows[first], reencoded.lengths - (token_ends - token_starts), len(texts)
    )
    lengths = np.diff(text_starts) + length_deltas.astype(np.int64)
    return Ragged.of_lengths(
        _replace_ranges(chunk_tokens.values, token_starts, token_ends, reencoded),
        lengths,
    )


def _boundary_tokens(ids: Ragged) -> np.ndarray:
    """Return the first and last token ID of each row, or -1 for empty rows."""
    padded = np.append(ids.values.astype(np.int64), -1)
    return padded[
        np.where(ids.lengths > 0, [ids.offsets[:-1], ids.offsets[1:] - 1], -1)
    ]


def _replace_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, replacements: Ragged
) -> np.ndarray:
    """Replace each range of ``values`` with a row of ``replacements``. Ranges must be ascending."""
    offsets = np.concatenate(
        [
            [0],
            np.column_stack([starts, ends]).ravel(),
            len(values) + replacements.offsets,
        ]
    )
    segments = Ragged(np.concatenate([values, replacements.values]), offsets)
    order = np.arange(2 * len(replacements) + 1)
    order[1::2] = len(order) + np.arange(len(replacements))
    return segments.take(order).values


def _encode_chunks(
    chunks: Ragged, cached_ids: dict[bytes, bytes], codec: Codec
) -> tuple[Ragged, np.ndarray]:
    """Return each chunk's token IDs and a mask of the chunks found in ``cached_ids``."""
    reused_ids = pa.array(list(map(cached_ids.get, _hash_chunks(chunks))), pa.binary())
    is_reused = reused_ids.is_valid().to_numpy(zero_copy_only=False)
    new_ids = codec.encode(chunks.take(np.flatnonzero(~is_reused))).to_binary()
    order = np.where(
        is_reused, np.arange(len(chunks)), len(chunks) + np.cumsum(~is_reused) - 1
    )
    ids = pa.concat_arrays([reused_ids, new_ids]).take(order)
    return Ragged.of_bytes(ids, codec.narrow_type), is_reused


def _hash_chunks(chunks: Ragged) -> list[bytes]:
    return list(map(xxh3_128_digest, objects(chunks.to_binary())))


def _compress(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array([compress(text) for text in Ragged.of_bytes(texts)], pa.binary())


def _decompress_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row_slice in iter_slices_by_size(
            batch["n_bytes"].to_numpy(), _ASSEMBLY_BATCH_BYTES
        ):
            texts = [
                decompress(compressed)
                for compressed in objects(batch["packed"][row_slice])
            ]
            yield batch[row_slice], Ragged.of_bytes(pa.array(texts, pa.large_binary()))
