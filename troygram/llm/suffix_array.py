"""Fixed-depth suffix array construction using two-stage sorting (Itoh and Tanaka, 1999)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from troygram.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

_SUFFIX_BATCH_SIZE = 2**12


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of a byte string's suffixes, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successors) are sorted by comparison. They are
    placed at the end of their first byte's bucket. A single scan over the buckets then induces the
    position of each remaining (L-type) suffix from that of its successor.
    """
    suffix_array = np.empty(len(text), np.int32)
    if not len(text):
        return suffix_array
    runs = run_offsets(text)
    run_lengths = np.diff(runs)
    run_bytes = text[runs[:-1]]
    is_s_type = np.append(run_bytes[:-1] < run_bytes[1:], False)
    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))

    s_suffixes = np.flatnonzero(np.repeat(is_s_type, run_lengths))
    s_suffixes = s_suffixes[np.argsort(text[s_suffixes], kind="stable")]
    prefixes = _prefixes(text, depth)
    for group in np.split(s_suffixes, run_offsets(text[s_suffixes])[1:])[:-1]:
        end = bucket_offsets[int(text[group[0]]) + 1]
        keys = prefixes[group].view(f"S{depth}").ravel()
        # Break ties by descending offset, since a suffix shorter than the depth must sort first.
        suffix_array[end - len(group) : end] = group[::-1][
            np.argsort(keys[::-1], kind="stable")
        ]

    _induced_sort(text, suffix_array, bucket_offsets, concat_ranges(1, run_lengths))
    return suffix_array


def _induced_sort(
    text: np.ndarray,
    suffix_array: np.ndarray,
    bucket_offsets: np.ndarray,
    run_lengths: np.ndarray,
) -> None:
    """Fill the head of each bucket with its L-type suffixes, in place.

    ``run_lengths`` holds the length of the run of equal bytes ending at each position.
    """
    bucket_heads = bucket_offsets[:-1].copy()
    suffix_array[bucket_heads[text[-1]]] = len(text) - 1
    bucket_heads[text[-1]] += 1
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        start, end = bucket_offsets[byte : byte + 2]
        # Runs of this byte would append to the current bucket one suffix at a time; vectorize that.
        placed = suffix_array[start : bucket_heads[byte]]
        steps = concat_ranges(0, run_lengths[placed])
        unrolled = np.repeat(placed, run_lengths[placed]) - steps
        suffix_array[start : start + len(steps)] = unrolled[
            np.argsort(steps, kind="stable")
        ]

        predecessors = suffix_array[start:end] - 1
        predecessors = predecessors[(predecessors >= 0) & (text[predecessors] > byte)]
        counts = np.bincount(text[predecessors], minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = predecessors[
            np.argsort(text[predecessors], kind="stable")
        ]
        bucket_heads += counts


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each sorted suffix's common prefix length with the previous one, up to ``depth``."""
    prefixes = _prefixes(text, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int32)
    for start in range(1, len(suffix_array), _SUFFIX_BATCH_SIZE):
        batch = suffix_array[start - 1 : start + _SUFFIX_BATCH_SIZE]
        batch_prefixes = prefixes[batch]
        mismatches = batch_prefixes[1:] != batch_prefixes[:-1]
        mismatches[:, depth] = True
        remaining_bytes = len(text) - np.maximum(batch[1:], batch[:-1])
        lcp[start : start + _SUFFIX_BATCH_SIZE] = np.minimum(
            mismatches.argmax(axis=1), remaining_bytes
        )
    return lcp


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.pad(text, (0, depth)), depth)
