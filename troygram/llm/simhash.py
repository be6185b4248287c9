"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments. Two fingerprints within a small Hamming distance are even
closer in at least one segment, so searching a small Hamming ball in each segment's table finds
every near-duplicate pair.

Each table is bucketed by its segment's high bits. Spark replicates each fingerprint to the buckets
that its Hamming ball overlaps, and a task enumerates the rest of the ball within its bucket.
Candidate pairs that are already connected are skipped, which keeps large duplicate groups cheap.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from troygram.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, split_words
from troygram.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from troygram.llm.steps import (
    DOC_KEY_COLUMNS,
    compute_bucket_count,
    doc_key_columns,
    salted_cogroup,
    join_materialized,
    materialize_with_cleanup,
    batched_text_udf,
)

_SEED = 42
_SHINGLES_PER_BATCH = 2**16
_PAIRS_PER_BATCH = 2**17

# Above this many fingerprints, the random collisions in three short segments cost more than the
# larger Hamming balls of two long ones. Both configurations find the same matches.
_THREE_SEGMENT_LIMIT = 2**27


@dataclass(frozen=True)
class _Segment:
    """A bit range of a fingerprint, whose highest ``cell_bits`` bits determine the bucket."""

    shift: int
    inner_bits: int
    cell_bits: int
    radius: int


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) per row.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``. A text
    that is null or has no words gets fingerprint zero and is matched like any other. Rows with a
    null or duplicate id are included; ``component_id`` is null only if all ids in the group are.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the full row with the minimum id in each group of :func:`group_near_duplicates`.

    Null ids sort last and ties are broken by text hash. Rows equal in both are deduplicated.
    """
    canonical_keys = _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        *(F.col("first")[name].alias(name) for name in DOC_KEY_COLUMNS)
    )
    return (
        docs.select(F.struct("*").alias("doc"), *doc_key_columns())
        .dropDuplicates(list(DOC_KEY_COLUMNS))
        .join(canonical_keys.distinct(), list(DOC_KEY_COLUMNS), "left_semi")
        .select("doc.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id and fingerprint, and its canonical document's key and id (``first``)."""
    fingerprints = docs.select(
        "doc_id",
        *doc_key_columns(),
        fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize_with_cleanup(fingerprints, "fingerprints")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
    )
    distinct = materialize_with_cleanup(distinct, "distinct-fingerprints")
    components = connected_components(link_fingerprints(distinct, max_distance))

    members = components.withColumnRenamed("node", "fingerprint")
    canonical_docs = (
        members.join(distinct, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("least"))
    )
    linked = join_materialized(
        members,
        materialize_with_cleanup(canonical_docs, "first-documents"),
        "component",
    )
    groups = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("first")
    )
    return join_materialized(
        fingerprints,
        materialize_with_cleanup(groups, "fingerprint-groups"),
        "fingerprint",
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, after lowercasing ASCII letters.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A text with fewer
    than ``shingle_words`` words is treated as a single shingle.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        words, n_words = split_words(Ragged.of_bytes(texts))
        normalized = np.insert(words.values, words.offsets[1:], 32).tobytes().lower()
        starts = words.offsets + np.arange(len(words) + 1)
        width = np.minimum(n_words, shingle_words)
        counts = np.where(n_words > 0, n_words - width + 1, 0)
        shingles = Ragged.of_lengths(
            concat_ranges(lengths_to_offsets(n_words)[:-1], counts), counts
        )
        row_indices = shingles.rows()
        bit_counts = np.zeros((len(texts), 64), np.int64)
        for offset in range(0, len(row_indices), _SHINGLES_PER_BATCH):
            batch = slice(offset, offset + _SHINGLES_PER_BATCH)
            first_word = shingles.values[batch]
            rows = row_indices[batch]
            bounds = zip(
                starts[first_word].tolist(),
                (starts[first_word + width[rows]] - 1).tolist(),
            )
            hashes = np.array(
                [xxh64_intdigest(normalized[a:b], _SEED) for a, b in bounds], "<u8"
            )
            unique_rows, row_starts = np.unique(rows, return_index=True)
            for byte, byte_values in enumerate(
                hashes.view(np.uint8).reshape(-1, 8).T.copy()
            ):
                for bit in range(8):
                    n_set = np.add.reduceat(
                        byte_values >> bit & 1, row_starts, dtype=np.int32
                    )
                    bit_counts[unique_rows, 8 * byte + bit] += n_set
        bits = np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        return pa.array(bits.view("<i8").ravel())

    return batched_text_udf(simhash, "long")(text)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int | None = None,
    tile_rows: int = 2**17,
) -> DataFrame:
    """Return enough edges to connect all distinct fingerprints within ``max_distance``."""
    n_fingerprints = fingerprints.count()
    n_segments = n_segments or (3 if n_fingerprints <= _THREE_SEGMENT_LIMIT else 2)
    n_buckets = compute_bucket_count(
        fingerprints.sparkSession, n_fingerprints * n_segments, tile_rows // 2 + 1
    )
    segments = _plan_segments(
        n_segments, max_distance, (n_buckets // n_segments).bit_length()
    )

    def assign_buckets(multi_probe: bool) -> DataFrame:
        buckets = [
            _bucket_keys(segment, i, len(segments), multi_probe)
            for i, segment in enumerate(segments)
        ]
        return fingerprints.select(
            "fingerprint", F.explode(F.concat(*buckets)).alias("cell")
        )

    def search(key: tuple, probes: pa.Table, table: pa.Table) -> pa.Table:
        segment = segments[key[0].as_py() % len(segments)]
        sides = (
            rows["fingerprint"].to_numpy().view(np.uint64) for rows in (probes, table)
        )
        return _search_bucket(*sides, segment, max_distance)

    cogrouped = salted_cogroup(
        assign_buckets(multi_probe=True), assign_buckets(multi_probe=False), tile_rows
    )
    return cogrouped.applyInArrow(search, EDGE_SCHEMA)


def _plan_segments(
    n_segments: int, max_distance: int, max_bucket_bits: int
) -> list[_Segment]:
    """Choose segments so that any pair within ``max_distance`` is within at least one's radius."""
    segments = []
    for i in range(min(n_segments, max_distance + 1)):
        shift = 64 * i // n_segments
        end = 64 * (i + 1) // n_segments
        bucket_bits = min(max_bucket_bits, end - shift)
        radius = (max_distance - i) // n_segments
        segments.append(_Segment(shift, end - shift - bucket_bits, bucket_bits, radius))
    return segments


def _bit_flip_masks(n_bits: int, distance: int) -> list[int]:
    return [
        sum(1 << bit for bit in bits) for bits in combinations(range(n_bits), distance)
    ]


def _bucket_keys(
    segment: _Segment, segment_index: int, n_segments: int, multi_probe: bool
) -> Column:
    """Return the key of the fingerprint's bucket or, with ``multi_probe``, of all buckets to probe.

    Probes cover the Hamming ball, but of each pair of buckets only the higher probes the lower.
    """
    high_bits = F.shiftrightunsigned("fingerprint", segment.shift + segment.inner_bits)
    home_bucket = high_bits.bitwiseAND(2**segment.cell_bits - 1)
    distances = range(segment.radius + 1 if multi_probe else 1)
    masks = [
        mask
        for distance in distances
        for mask in _bit_flip_masks(segment.cell_bits, distance)
    ]
    neighbours = F.transform(F.lit(masks), lambda mask: home_bucket.bitwiseXOR(mask))
    probed_buckets = F.filter(neighbours, lambda bucket: bucket <= home_bucket)
    return F.transform(
        probed_buckets, lambda bucket: bucket * n_segments + segment_index
    )


def _search_bucket(
    probes: np.ndarray, table: np.ndarray, segment: _Segment, max_distance: int
) -> pa.Table:
    def inner_keys(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints >> segment.shift & np.uint64(2**segment.inner_bits - 1)

    nodes = np.union1d(probes, table)
    union_find = UnionFind(len(nodes))
    if not len(table):
        return union_find.links(nodes.view(np.int64))
    table = table[np.argsort(inner_keys(table))]
    probes = probes[np.argsort(inner_keys(probes))]
    table_keys = inner_keys(table)
    table_nodes = np.searchsorted(nodes, table)
    bucket_diff = (probes ^ table[0]) >> (segment.shift + segment.inner_bits)
    bucket_distance = np.bitwise_count(
        bucket_diff & np.uint64(2**segment.cell_bits - 1)
    )
    for distance in range(segment.radius + 1):
        active_probes = probes[bucket_distance + distance <= segment.radius]
        probe_keys = inner_keys(active_probes)
        probe_nodes = np.searchsorted(nodes, active_probes)
        for mask in _bit_flip_masks(segment.inner_bits, distance):
            lookup_keys = probe_keys ^ np.uint64(mask)
            for a, b in union_find.unlinked_matches(
                table_keys, table_nodes, lookup_keys, probe_nodes, _PAIRS_PER_BATCH
            ):
                is_match = np.bitwise_count(nodes[a] ^ nodes[b]) <= max_distance
                union_find.unite(a[is_match], b[is_match])
    return union_find.links(nodes.view(np.int64))
