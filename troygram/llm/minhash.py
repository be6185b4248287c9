"""Vectorised character shingling, MinHash LSH banding and exact Jaccard similarity for lines."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from troygram.llm.arrays import (
    Ragged,
    combine_hashes,
    objects,
    rolling_hashes,
    run_offsets,
    mix64,
    iter_slices_by_size,
    iter_text_slices,
)

_EMPTY_BIN = np.uint32(2**32 - 1)
_SKETCH_BITS = 1024
_COUNTER_BITS = 20
_SHINGLES_PER_BATCH = 2**17


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH settings for near-duplicate line detection.

    Two lines with Jaccard similarity ``J`` collide in at least one band with probability
    ``1 - (1 - J ** band_size) ** bands``: by default 99.8% at 0.8 and over 99.99% at 0.85 or above.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 26
    band_size: int = 7

    def shingles(self, lines: pa.Array) -> Ragged:
        """Return each line's 64-bit shingle hashes, padding short lines to one full shingle."""
        width = self.shingle_chars
        padded = [
            line.decode(errors="replace").ljust(width, "\n")
            for line in objects(lines.cast(pa.large_binary()))
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, padded), np.int64, len(padded))
        hashes = rolling_hashes(code_points, width)
        within_line = np.ones(len(code_points), bool)
        within_line[np.cumsum(lengths)[:, None] - np.arange(1, width)] = False
        return Ragged.of_lengths(
            hashes[within_line[: len(hashes)]], lengths - width + 1
        )

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Return one hash per band of each line's MinHash signature."""
        signatures = _compute_signatures(self.shingles(lines), *self._donors)
        keys = np.tile(mix64(np.arange(self.bands)), (len(lines), 1))
        for values in np.split(signatures, self.band_size, axis=1):
            keys = combine_hashes(keys, values)
        return keys

    @cached_property
    def _donors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe order used for densification and each bin's rank in that order.

        Column ``i`` of the probe order is a fixed random permutation of all bins, with ``i`` first.
        """
        n_bins = self.bands * self.band_size
        sort_keys = mix64(np.arange(n_bins * n_bins)).reshape(n_bins, n_bins)
        np.fill_diagonal(sort_keys, 0)
        probe_order = np.argsort(sort_keys, axis=0)
        return probe_order, np.argsort(probe_order, axis=0).astype(
            np.min_scalar_type(n_bins)
        )


def _compute_signatures(
    shingles: Ragged, probe_order: np.ndarray, probe_ranks: np.ndarray
) -> np.ndarray:
    """Compute one-permutation MinHash signatures by taking the minimum hash in each bin.

    Densification (Shrivastava, 2017) fills each empty bin from the first non-empty bin in its
    ``probe_order``, so two lines match in any bin with probability equal to their Jaccard
    similarity.
    """
    n_bins = len(probe_order)
    hash_halves = shingles.values.view(np.uint32)
    slots = np.repeat(np.arange(len(shingles)) * n_bins, shingles.lengths)
    slots += (hash_halves[1::2] >> 16) * np.uint32(n_bins) >> 16
    min_hashes = np.full((len(shingles), n_bins), _EMPTY_BIN)
    np.minimum.at(min_hashes.ravel(), slots, hash_halves[::2] >> 1)
    signatures = min_hashes.copy()

    # With few non-empty bins, comparing their ranks is faster than probing bins one at a time.
    sparse_rows = np.flatnonzero(shingles.lengths < n_bins // 6)
    rows, filled_bins = np.nonzero(min_hashes[sparse_rows] != _EMPTY_BIN)
    min_ranks = np.minimum.reduceat(probe_ranks[filled_bins], run_offsets(rows)[:-1])
    signatures[sparse_rows] = min_hashes[
        sparse_rows[:, None], probe_order[min_ranks, np.arange(n_bins)]
    ]

    empty_slots = np.flatnonzero(signatures == _EMPTY_BIN)
    bins = empty_slots % n_bins
    for source_bins in probe_order[1:]:
        if not len(empty_slots):
            break
        fill_values = min_hashes.take(
            empty_slots + (source_bins - probe_order[0]).take(bins)
        )
        signatures.ravel()[empty_slots] = fill_values
        unfilled = np.flatnonzero(fill_values == _EMPTY_BIN)
        empty_slots = empty_slots.take(unfilled)
        bins = bins.take(unfilled)
    return signatures


class ShingleSets:
    """Shingle sets for a batch of lines, used for pairwise Jaccard comparisons."""

    def __init__(self, lines: pa.Array, similarity: LineSimilarity):
        self._threshold = similarity.threshold
        self._sets = []
        for row_slice in iter_text_slices(lines):
            for shingles in similarity.shingles(lines[row_slice]):
                shingles.sort()
                is_first = np.ones(len(shingles), bool)
                is_first[1:] = shingles[1:] != shingles[:-1]
                self._sets.append(shingles[is_first])
        self._sizes = np.fromiter(map(len, self._sets), np.int64, len(lines))
        self._sketches = np.empty((len(lines), _SKETCH_BITS // 64), np.uint64)
        for row_slice in iter_slices_by_size(self._sizes + 64, _SHINGLES_PER_BATCH):
            sets = Ragged.of_lengths(
                np.concatenate(self._sets[row_slice]), self._sizes[row_slice]
            )
            bits = np.zeros((len(sets), _SKETCH_BITS), bool)
            bits[sets.rows(), (sets.values >> 32).astype(np.int64) % _SKETCH_BITS] = (
                True
            )
            self._sketches[row_slice] = np.packbits(bits, axis=1).view(np.uint64)

    def rarest_shingles(self) -> tuple[Ragged, Ragged]:
        """Return a short and a long prefix of each line's shingle keys, rarest first.

        If two lines are similar, the smaller set's short prefix shares a key with the other's long
        prefix (prefix filtering; Xiao et al., 2008). This holds for any consistent ordering of the
        shingles, so approximate counts are sufficient.
        """
        counts = np.zeros(2**_COUNTER_BITS, np.uint64)
        shift = 64 - _COUNTER_BITS
        for shingles in self._sets:
            counts[shingles >> shift] += np.uint64(1)
        short_lengths, long_lengths = (
            np.minimum(
                self._sizes,
                self._sizes - (self._sizes * overlap_ratio).astype(np.int64) + 1,
            )
            for overlap_ratio in (
                2 * self._threshold / (1 + self._threshold),
                self._threshold,
            )
        )
        long_prefixes = Ragged.of_lengths(
            np.empty(long_lengths.sum(), np.uint64), long_lengths
        )
        for keys, shingles in zip(long_prefixes, self._sets):
            keys[:] = np.sort(counts[shingles >> shift] << 40 | shingles >> 24)[
                : len(keys)
            ]
        starts = long_prefixes.offsets[:-1]
        return long_prefixes.cut(starts, starts + short_lengths), long_prefixes

    def may_be_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Prefilter pairs cheaply using their bit sketches.

        There are no false negatives, because each differing bit implies a differing shingle.
        """
        differing_bits = np.bitwise_count(self._sketches[left] ^ self._sketches[right])
        sizes = self._sizes[left], self._sizes[right]
        max_overlap = (sum(sizes) - differing_bits.sum(axis=1, dtype=np.int64)) // 2
        return self._reaches_threshold(
            np.minimum.reduce([max_overlap, *sizes]), sum(sizes)
        )

    def similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's exact Jaccard similarity meets the threshold."""
        overlap = np.zeros(len(left), np.int64)
        for pair in np.flatnonzero(self.may_be_similar(left, right)).tolist():
            combined = np.concatenate([self._sets[left[pair]], self._sets[right[pair]]])
            combined.sort(kind="stable")
            overlap[pair] = np.count_nonzero(combined[1:] == combined[:-1])
        return self._reaches_threshold(overlap, self._sizes[left] + self._sizes[right])

    def _reaches_threshold(
        self, overlap: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        return overlap / (total_size - overlap) >= self._threshold
