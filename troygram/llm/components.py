"""Connected components by distributed union-find."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.llm.arrays import key_bounds, concat_ranges, mix64, iter_slices_by_size
from troygram.llm.steps import join_materialized, materialize_with_cleanup

EDGE_SCHEMA = "left long, right long"

_INITIAL_SAMPLE_SIZE = 8
_SAMPLE_GROWTH = 4


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots[i]`` is the smallest member of ``i``'s set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.roots[left] != self.roots[right]

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.apart(left, right)).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def unlinked_matches(
        self,
        keys: np.ndarray,
        members: np.ndarray,
        probe_keys: np.ndarray,
        probes: np.ndarray,
        batch_size: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, member) pairs with equal keys for the caller to verify and merge.

        ``keys`` must be sorted. A pair is skipped only if it is already in the same set. A probe
        with many matches gets progressively larger samples until few candidates remain, and its
        own set is skipped as one range. This avoids comparing all pairs in a large cluster of
        near-duplicates.
        """
        low, high = key_bounds(keys, probe_keys)
        hits = np.flatnonzero(high > low)
        probes = probes[hits]
        low = low[hits]
        high = high[hits]
        skip_low = high
        skip_high = high
        sample_size = _INITIAL_SAMPLE_SIZE
        while True:
            n_skipped = skip_high - skip_low
            n_candidates = high - low - n_skipped
            needs_sampling = n_candidates > sample_size * _SAMPLE_GROWTH
            counts = np.where(needs_sampling, sample_size, n_candidates)
            random_values = (mix64(np.arange(len(probes)) + sample_size) >> 1).astype(
                np.int64
            )
            sample_starts = low + random_values % (n_candidates - counts + 1)
            n_before_skip = np.clip(skip_low - sample_starts, 0, counts)
            starts = np.column_stack(
                [sample_starts, sample_starts + n_before_skip + n_skipped]
            )
            lengths = np.column_stack([n_before_skip, counts - n_before_skip])
            for probe_slice in iter_slices_by_size(counts, batch_size):
                member_indices = concat_ranges(
                    starts[probe_slice].ravel(), lengths[probe_slice].ravel()
                )
                yield np.repeat(probes[probe_slice], counts[probe_slice]), members[
                    member_indices
                ]
            if not needs_sampling.any():
                return
            probes = probes[needs_sampling]
            low = low[needs_sampling]
            high = high[needs_sampling]
            composite_keys = np.searchsorted(keys, keys) << 32 | self.roots[members]
            order = np.argsort(composite_keys)
            skip_low, skip_high = key_bounds(
                composite_keys[order], low << 32 | self.roots[probes]
            )
            members = members[order]
            sample_size = sample_size * _SAMPLE_GROWTH

    def links(self, nodes: np.ndarray) -> pa.Table:
        """Return the edges of a spanning forest of the sets, using ``nodes`` as the member IDs."""
        is_non_root = nodes[self.roots] != nodes
        return pa.table(
            {"left": nodes[self.roots][is_non_root], "right": nodes[is_non_root]}
        )


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return each ``node`` in the edge list (``left``, ``right``) with its ``component``.

    A component is identified by one of its nodes. Each task runs union-find on a bounded partition
    of the edges. When tasks assign a node different roots, those roots are connected in the next,
    smaller graph, until the remaining edges fit in one partition. Roots are chosen at random, so
    long chains contract as fast as other topologies. The result is materialized.
    """
    edges = materialize_with_cleanup(edges, "links")
    levels = []
    while (n_edges := edges.count()) > edges_per_task:
        partitioned_edges = edges.repartitionByRange(
            n_edges // edges_per_task + 1, "left", "right"
        )
        roots = materialize_with_cleanup(
            _union_find_per_partition(partitioned_edges, len(levels)), "roots"
        )
        parents = roots.groupBy("node").agg(
            F.min_by("component", "draw").alias("parent")
        )
        levels.append(materialize_with_cleanup(parents, "parents"))
        edges = materialize_with_cleanup(
            roots.join(levels[-1], "node")
            .where(F.col("component") != F.col("parent"))
            .select(F.col("parent").alias("left"), F.col("component").alias("right"))
            .distinct(),
            "links",
        )

    final_roots = _union_find_per_partition(edges.coalesce(1), len(levels))
    components = materialize_with_cleanup(final_roots.drop("draw"), "components")
    for parents in reversed(levels):
        merged = join_materialized(
            parents, components.withColumnRenamed("node", "parent"), "parent"
        )
        component = F.coalesce("component", "parent").alias("component")
        components = materialize_with_cleanup(
            merged.select("node", component), "components"
        )
    return components


def _union_find_per_partition(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_components(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [np.stack([batch["left"], batch["right"]]) for batch in batches]
        if not endpoints:
            return
        endpoints = np.hstack(endpoints).ravel()
        priorities, first_indices, members = np.unique(
            mix64(mix64(endpoints) + np.uint64(seed)), True, True
        )
        union_find = UnionFind(len(priorities))
        union_find.unite(*members.reshape(2, -1))
        nodes = endpoints[first_indices]
        priorities = (priorities >> 1).astype(np.int64)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[union_find.roots],
                "draw": priorities[union_find.roots],
            }
        )

    return edges.mapInArrow(
        find_local_components, "node long, component long, draw long"
    )
