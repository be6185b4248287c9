"""Vectorised byte-pair encoding (BPE) merges for batches of short words."""

import numpy as np

from troygram.llm.arrays import Ragged, run_offsets

_NO_MERGE = np.int32(2**31 - 1)
_EDGE = np.int32(2**30)
_SLOT_BITS = 19


class MergeTable:
    """BPE merge lookup table, built from (left id, right id, merged id) rows in priority order."""

    def __init__(self, rules: np.ndarray):
        keys = _pair_keys(rules[:, 0], rules[:, 1])
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = rules[:, 2].astype(np.int32)
        slots = np.arange(2**_SLOT_BITS) << (64 - _SLOT_BITS)
        self._first_in_slot = np.searchsorted(self._keys, slots).astype(np.int32)

    def apply(self, words: Ragged) -> Ragged:
        """Repeatedly merge each word's lowest-ranked, leftmost pair until no rule applies.

        Words of equal length are processed as rows of one matrix. Each merge moves a row to the
        matrix for the next shorter length.
        """
        by_length = np.argsort(words.lengths.astype(np.uint16), kind="stable")
        groups = np.split(by_length, run_offsets(words.lengths[by_length])[1:])[:-1]
        rows_by_length = {int(words.lengths[group[0]]): group for group in groups}
        finished = [(np.zeros(0, np.int64), np.zeros((0, 0), np.int32))]
        pending = []
        for length in range(max(rows_by_length, default=-1), -1, -1):
            if length in rows_by_length:
                pending.append(self._start(words, rows_by_length[length], length))
            rows, symbols, ranks = map(np.concatenate, zip(*pending))
            best_pos = ranks.argmin(axis=1)
            is_done = (
                ranks.ravel().take(np.arange(len(best_pos)) * (length + 1) + best_pos)
                == _NO_MERGE
            )
            finished.append((rows[is_done], symbols[is_done, 1:-1]))
            active = np.flatnonzero(~is_done)
            merged = self._merge(
                symbols.take(active, 0), ranks.take(active, 0), best_pos[active]
            )
            pending = [(rows[active], *merged)]

        order = np.empty(len(words), np.int64)
        order[np.concatenate([rows for rows, _ in finished])] = np.arange(len(words))
        values = np.concatenate([ids.ravel() for _, ids in finished])
        lengths = np.concatenate(
            [np.full(len(ids), ids.shape[1]) for _, ids in finished]
        )
        return Ragged.of_lengths(values, lengths).take(order)

    def _start(
        self, words: Ragged, rows: np.ndarray, length: int
    ) -> tuple[np.ndarray, ...]:
        symbols = np.full((len(rows), length + 2), _EDGE)
        symbols[:, 1:-1] = words.values.take(
            words.offsets[rows, None] + np.arange(length)
        )
        ranks = np.full((len(rows), length + 1), _NO_MERGE)
        ranks[:, 1:-1] = self._rank(symbols[:, 1:-2], symbols[:, 2:-1])
        return rows, symbols, ranks

    def _merge(
        self, symbols: np.ndarray, ranks: np.ndarray, best_pos: np.ndarray
    ) -> tuple:
        n_rows, width = ranks.shape
        symbols = symbols.ravel()
        ranks = ranks.ravel()
        rows = np.arange(n_rows)
        pair_indices = rows * width + best_pos
        left_indices = pair_indices + rows
        merged_ids = self._merged.take(ranks.take(pair_indices))
        symbols[left_indices] = merged_ids
        ranks[pair_indices - 1] = self._rank(symbols.take(left_indices - 1), merged_ids)
        ranks[pair_indices + 1] = self._rank(merged_ids, symbols.take(left_indices + 2))
        return (
            np.delete(symbols, left_indices + 1).reshape(n_rows, width),
            np.delete(ranks, pair_indices).reshape(n_rows, width - 1),
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right).ravel()
        indices = self._first_in_slot.take(
            keys >> (64 - _SLOT_BITS) & (2**_SLOT_BITS - 1)
        )
        collisions = np.flatnonzero(self._keys.take(indices) < keys)
        indices[collisions] = np.searchsorted(self._keys, keys[collisions])
        ranks = np.where(
            self._keys.take(indices) == keys, self._ranks.take(indices), _NO_MERGE
        )
        return ranks.reshape(left.shape)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash id pairs to evenly distributed keys. The odd multiplier keeps the keys unique."""
    return (left.astype(np.int64) << 31 | right) * 0x1E3779B97F4A7C15
