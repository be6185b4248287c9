"""Approximate maximum inner product search using balanced posting lists (Chen et al., 2021).

Centroids of equal-sized clusters are held in memory and searched through a graph. Each vector is
assigned to its nearest centroid's posting list, and vectors near a boundary are replicated to
neighbouring lists. A query probes the lists whose centroid distance is within a given ratio of the
distance to its nearest centroid.

An extra coordinate gives all vectors the same norm, so the maximum inner product corresponds to the
minimum distance. This is only used to select lists; scores are computed from the original vectors.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troygram.llm.arrays import Ragged, concat_ranges, run_offsets, iter_slices_by_size
from troygram.llm.centroids import CentroidGraph, fit_balanced_centroids
from troygram.llm.steps import (
    salted_cogroup,
    cache_per_worker,
    materialize_with_cleanup,
)

_MATCH_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"
_POSTING_BEAM = 16
# Lists with adjacent ids are close in vector space. Grouping them into a cell means a query is
# shuffled once per cell, with a bitmask of the lists it probes.
_LISTS_PER_CELL = 16
_SAMPLES_PER_LIST = 16
_VALUES_PER_BATCH = 2**20
# Added to distances between unit vectors to keep ratios finite when a point lies on a centroid.
_DISTANCE_EPSILON = 1e-3


@dataclass(frozen=True)
class PruningConfig:
    """Limits a query to its ``beam`` nearest lists within ``ratio`` times the minimum distance."""

    beam: int
    ratio: float


@dataclass(frozen=True)
class _VectorBounds:
    """Maximum dimensionality and maximum norm of the indexed vectors."""

    dimensions: int
    max_norm: float

    def matrix(self, column: pa.Array) -> np.ndarray:
        rows = Ragged.of_lists(column)
        if (rows.lengths == self.dimensions).all():
            return rows.values.reshape(-1, self.dimensions).astype(np.float64)
        padded = np.zeros((len(rows), max(self.dimensions, rows.lengths.max())))
        padded[rows.rows(), concat_ranges(0, rows.lengths)] = rows.values
        return padded[:, : self.dimensions]

    def lifted(self, column: pa.Array, are_queries: bool) -> np.ndarray:
        matrix = self.matrix(column)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        scale = np.where(norms > 0, norms, 1) if are_queries else self.max_norm or 1
        extra_coordinate = np.sqrt((1 - (norms / scale) ** 2).clip(0))
        return np.hstack([matrix / scale, extra_coordinate]).astype(np.float32)


@dataclass(frozen=True)
class VectorIndex:
    """Vectors with their posting list ids (``lists``, nearest first), plus the centroid graph."""

    postings: DataFrame
    space: _VectorBounds
    graph: Callable[[], CentroidGraph]
    list_sizes: np.ndarray


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    **index_settings,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the double-precision inner
    product, with ties broken by the smaller id. A query never matches its own id, and gets all
    candidates if there are at most ``k``. Rows with a null id are ignored, as are vectors that are
    null, all zero, or contain a null or non-finite value. Shorter vectors are zero-padded.
    Duplicate ids count once, with their highest score.
    """
    vectors = filter_valid_vectors(vectors)
    queries = materialize_with_cleanup(filter_valid_vectors(queries), "queries")
    if vectors.isEmpty() or queries.isEmpty():
        return vectors.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA)
    index = build_index(vectors, **index_settings)
    return search(
        index, queries, k, calibrate_pruning(index, queries, k, target_recall)
    )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    # Spark sorts NaN above infinity, so the upper bound excludes both.
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    return df.select(F.col("vec_id").cast("long"), "embedding").where(
        F.isnotnull("vec_id")
        & (min_value > -np.inf)
        & (max_value < np.inf)
        & ((min_value != 0) | (max_value != 0))
        & ~F.exists("embedding", F.isnull)
    )


def build_index(
    vectors: DataFrame,
    list_size: int = 128,
    max_replicas: int = 4,
    boundary_ratio: float = 1.03,
    sample_values: int = 2**23,
) -> VectorIndex:
    """Build an index over all the given vectors, which must already be valid.

    Centroids are fitted on a hash-based sample of at most ``sample_values`` scalar values. There is
    one centroid per ``list_size`` vectors, sample size permitting. Each vector is assigned to up to
    ``max_replicas`` lists whose centroid distance is within ``boundary_ratio`` times the minimum.
    """
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    n_vectors, *maxima = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    ).first()
    bounds = _VectorBounds(*maxima)
    rng = np.random.default_rng(0)

    sample_size = max(1, sample_values // bounds.dimensions)
    sample_key = F.xxhash64("vec_id", "embedding") / 2.0**64 + 0.5
    sample = (
        vectors.where(sample_key <= 2 * sample_size / n_vectors)
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )
    sample = sample if len(sample) else vectors.limit(1).toArrow()
    points = np.unique(bounds.lifted(sample["embedding"], are_queries=False), axis=0)
    n_lists = min(
        -(-n_vectors // list_size), len(points) // min(list_size, _SAMPLES_PER_LIST)
    )
    driver_graph = CentroidGraph.build(
        fit_balanced_centroids(points, n_lists, rng), rng
    )
    get_graph = cache_per_worker(
        vectors.sparkSession, CentroidGraph, driver_graph.centroids, driver_graph.links
    )

    def assign_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _blocks(batches, bounds.dimensions):
            points = bounds.lifted(chunk["embedding"], are_queries=False)
            list_ids, distances = get_graph().search(
                points, max(_POSTING_BEAM, max_replicas)
            )
            is_near = _distance_ratios(distances) <= boundary_ratio
            is_near[:, max_replicas:] = False
            yield chunk.append_column("lists", _select_lists(list_ids, is_near))

    postings = materialize_with_cleanup(
        _assign_posting_lists(vectors, assign_lists), "postings"
    )
    list_sizes = np.zeros(len(driver_graph.centroids), np.int64)
    by_nearest_list = postings.groupBy(F.col("lists")[0])
    for list_id, size in by_nearest_list.agg(F.count_distinct("vec_id")).collect():
        list_sizes[list_id] = size
    return VectorIndex(postings, bounds, get_graph, list_sizes)


def calibrate_pruning(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    n_trials: int = 200,
) -> PruningConfig:
    """Find the most aggressive pruning that reaches ``target_recall``.

    Recall is measured against brute-force search on a sample of ``n_trials`` queries.
    """
    sample = (
        queries.orderBy(F.xxhash64("vec_id", "embedding")).limit(n_trials).toArrow()
    )
    sample_ids, first_indices = np.unique(sample["vec_id"], return_index=True)
    sample = sample.take(first_indices)
    ground_truth = (
        index.postings.join(F.broadcast(exact_neighbours(index, sample, k)), "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("lists").alias("lists"))
        .toArrow()
    )
    if not len(ground_truth):
        return PruningConfig(_POSTING_BEAM, 1.0)
    neighbour_lists = Ragged.of_lists(ground_truth["lists"])
    query_indices = np.searchsorted(sample_ids, ground_truth["query_id"])[
        neighbour_lists.rows()
    ]
    points = index.space.lifted(sample["embedding"], are_queries=True)

    beam, ratio = _POSTING_BEAM, np.inf
    while np.isinf(ratio):
        beam *= 2
        list_ids, distances = index.graph().search(points, beam)
        ratios = np.full((len(points), len(index.list_sizes)), np.inf)
        np.put_along_axis(ratios, list_ids, _distance_ratios(distances), axis=1)
        required_ratios = np.minimum.reduceat(
            ratios[query_indices, neighbour_lists.values], neighbour_lists.offsets[:-1]
        )
        ratio = float(np.quantile(required_ratios, target_recall, method="higher"))
    return PruningConfig(beam, ratio)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    pruning: PruningConfig,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` matches for each query. Queries must already be valid.

    Long posting lists and large groups of queries are split into tiles.
    """
    bounds = index.space
    get_graph = index.graph
    list_sizes = index.list_sizes

    def select_probe_lists(points: np.ndarray, beam: int) -> pa.Array:
        list_ids, distances = get_graph().search(points, beam)
        cumulative_sizes = list_sizes[list_ids].cumsum(axis=1)
        if beam < len(list_sizes) and (cumulative_sizes[:, -1] <= k).any():
            return select_probe_lists(points, 2 * beam)
        needs_candidates = cumulative_sizes - list_sizes[list_ids] <= k
        return _select_lists(
            list_ids, (_distance_ratios(distances) <= pruning.ratio) | needs_candidates
        )

    def assign_probe_lists(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _blocks(batches, bounds.dimensions + pruning.beam):
            points = bounds.lifted(chunk["embedding"], are_queries=True)
            yield chunk.append_column("lists", select_probe_lists(points, pruning.beam))

    def scan_tile(query_table: pa.Table, postings: pa.Table) -> pa.Table:
        return _top_matches(query_table, postings, bounds, k)

    probes = materialize_with_cleanup(
        _assign_posting_lists(queries, assign_probe_lists), "probes"
    )
    tiles = salted_cogroup(
        _explode_by_cell(probes), _explode_by_cell(index.postings), tile_rows
    )
    return _merge_and_rank_matches(tiles.applyInArrow(scan_tile, _MATCH_SCHEMA), k)


def exact_neighbours(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact top ``k`` matches for a small set of queries by scanning all vectors."""
    bounds, queries = index.space, queries.append_column(
        "list_bits", pa.repeat(1, len(queries))
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = []
        for chunk in _blocks(batches, bounds.dimensions):
            top_k = [
                _merged(
                    pa.concat_tables([*top_k, _top_matches(queries, chunk, bounds, k)]),
                    k,
                )
            ]
        for matches in top_k:
            yield from matches.to_batches()

    single_list_postings = index.postings.select(
        "vec_id", "embedding", F.lit(1).alias("list_bits")
    )
    return _merge_and_rank_matches(
        single_list_postings.mapInArrow(scan_partition, _MATCH_SCHEMA), k
    )


def _blocks(
    batches: Iterable[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    step = _VALUES_PER_BATCH // values_per_row + 1
    return (
        batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
    )


def _assign_posting_lists(df: DataFrame, assign_fn: Callable) -> DataFrame:
    return df.mapInArrow(assign_fn, f"{df.schema.toDDL()}, lists array<long>")


def _explode_by_cell(df: DataFrame) -> DataFrame:
    cell_sql = f"list DIV {_LISTS_PER_CELL}"
    bit_sql = f"shiftleft(1, int(list % {_LISTS_PER_CELL}))"
    cells = F.explode(F.expr(f"array_distinct(transform(lists, list -> {cell_sql}))"))
    bitmask_sql = f"aggregate(lists, 0, (bits, list) -> IF({cell_sql} = cell, bits | {bit_sql}, bits))"
    return (
        df.withColumn("cell", cells)
        .withColumn("list_bits", F.expr(bitmask_sql))
        .drop("lists")
    )


def _distance_ratios(distances: np.ndarray) -> np.ndarray:
    return (distances + _DISTANCE_EPSILON) / (distances[:, :1] + _DISTANCE_EPSILON)


def _select_lists(list_ids: np.ndarray, is_selected: np.ndarray) -> pa.Array:
    return Ragged.of_lengths(list_ids[is_selected], is_selected.sum(axis=1)).to_lists()


def _top_matches(
    query_table: pa.Table, postings: pa.Table, bounds: _VectorBounds, k: int
) -> pa.Table:
    """Return each query's top ``k`` matches among the vectors in the lists it probes.

    One matrix product per list selects the candidates. They are then rescored with a fixed
    summation order, so scores are reproducible across machines.
    """

    def unpack_columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        in_list = (
            table["list_bits"].to_numpy() >> np.arange(_LISTS_PER_CELL)[:, None] & 1
        )
        return (
            table["vec_id"].to_numpy(),
            bounds.matrix(table["embedding"]),
            in_list.astype(bool),
        )

    query_ids, queries, query_masks = unpack_columns(query_table)
    ids, vectors, vector_masks = unpack_columns(
        _drop_excess_duplicates(postings, k + 1)
    )
    n_candidates = min(len(ids), k + len(ids) - len(np.unique(ids)))
    tolerance = 1e-12 * bounds.max_norm * np.linalg.norm(queries, axis=1, keepdims=True)
    results = [_select_top_k(ids[:0], ids[:0], np.zeros(0), k)]
    values_per_query = np.full(
        len(queries) if n_candidates else 0, len(ids) + bounds.dimensions
    )
    for row_slice in iter_slices_by_size(values_per_query, _VALUES_PER_BATCH):
        approx_scores = np.full((len(queries[row_slice]), len(ids)), -np.inf)
        for query_mask, vector_mask in zip(query_masks[:, row_slice], vector_masks):
            approx_scores[np.ix_(query_mask, vector_mask)] = (
                queries[row_slice][query_mask] @ vectors[vector_mask].T
            )
        approx_scores[query_ids[row_slice, None] == ids] = -np.inf
        cutoffs = (
            np.partition(approx_scores, -n_candidates, axis=1)[:, [-n_candidates]]
            - tolerance[row_slice]
        )
        query_indices, vector_indices = np.nonzero(
            approx_scores >= cutoffs.clip(np.finfo(float).min)
        )
        scores = np.zeros(len(query_indices))
        for query_values, vector_values in zip(queries[row_slice].T.copy(), vectors.T):
            scores += query_values[query_indices] * vector_values[vector_indices]
        results.append(
            _select_top_k(
                query_ids[row_slice][query_indices], ids[vector_indices], scores, k
            )
        )
    return pa.concat_tables(results)


def _drop_excess_duplicates(postings: pa.Table, max_copies: int) -> pa.Table:
    """Keep the ``max_copies`` smallest ids per distinct vector, since no other id can win a tie."""
    ids = postings["vec_id"].to_numpy()
    embedding_codes = (
        Ragged.of_lists(postings["embedding"])
        .to_binary()
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.lexsort([ids, embedding_codes])
    order = order[run_offsets(embedding_codes[order], ids[order])[:-1]]
    return postings.take(
        order[
            concat_ranges(0, np.diff(run_offsets(embedding_codes[order]))) < max_copies
        ]
    )


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` distinct ids in descending score order."""
    order = np.lexsort([-scores, ids, query_ids])
    order = order[run_offsets(query_ids[order], ids[order])[:-1]]
    order = order[np.lexsort([-scores[order], query_ids[order]])]
    order = order[concat_ranges(0, np.diff(run_offsets(query_ids[order]))) < k]
    offsets = run_offsets(query_ids[order])
    return pa.table(
        {
            "query_id": query_ids[order[offsets[:-1]]],
            "vec_ids": Ragged(ids[order], offsets).to_lists(),
            "scores": Ragged(scores[order], offsets).to_lists(),
        }
    )


def _merged(matches: pa.Table | pa.RecordBatch, k: int) -> pa.Table:
    ids = Ragged.of_lists(matches["vec_ids"])
    scores = Ragged.of_lists(matches["scores"])
    query_ids = matches["query_id"].to_numpy()
    # The lowest score in any partial result with k matches is a lower bound for that query's top k.
    query_indices = np.unique(query_ids, return_inverse=True)[1]
    cutoffs = np.full(len(ids), -np.inf)
    is_full = ids.lengths == k
    np.maximum.at(
        cutoffs, query_indices[is_full], scores.values[scores.offsets[1:][is_full] - 1]
    )
    rows = ids.rows()
    is_candidate = scores.values >= cutoffs[query_indices][rows]
    return _select_top_k(
        query_ids[rows[is_candidate]],
        ids.values[is_candidate],
        scores.values[is_candidate],
        k,
    )


def _merge_and_rank_matches(matches: DataFrame, k: int) -> DataFrame:
    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            top_k = _merged(pa.concat_tables([*pending, _merged(batch, k)]), k)
            pending = [top_k[-1:]]
            yield from top_k[:-1].to_batches()
        for top_k in pending:
            yield from top_k.to_batches()

    return (
        matches.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, _MATCH_SCHEMA)
        .select(
            "query_id",
            F.posexplode(F.arrays_zip("vec_ids", "scores")).alias("place", "match"),
        )
        .select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            F.col("match.vec_ids").alias("vec_id"),
            F.col("match.scores").alias("score"),
        )
    )
