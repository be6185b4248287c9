"""Deduplicate exact and near-duplicate lines across a corpus.

MinHash LSH assigns similar lines to buckets. Each line is compared exactly with the representative
(leader) of each of its buckets, which resolves a group of near duplicates in linear time. A line
that does not match a leader is then compared with that leader's other lines. Only pairs that are
already connected or provably dissimilar are skipped, so no candidate pair is lost. Union-find
groups the resulting edges into connected components.
"""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troygram.llm.arrays import (
    Ragged,
    key_bounds,
    mix64,
    iter_text_batches,
    combine_chunks,
)
from troygram.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from troygram.llm.minhash import LineSimilarity, ShingleSets
from troygram.llm.shared_keys import make_records, find_shared_keys
from troygram.llm.steps import (
    DOC_KEY_COLUMNS,
    compute_bucket_count,
    compute_max_group_size,
    doc_key_columns,
    salted_cogroup,
    join_materialized,
    materialize_with_cleanup,
    flatten_structs,
    apply_trimmed_text,
    attach_findings,
)

_TILE_BYTES = 2**22
_HASH_BATCH_SIZE = 2**18
_PAIRS_PER_BATCH = 2**12
_FEW_LINES = 256


def remove_duplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    tile_bytes: int = _TILE_BYTES,
) -> DataFrame:
    """Deduplicate the lines in ``text``, keeping the first of each group of similar lines.

    Lines are split on ``\\n``. Grouping is transitive, within and across documents. Occurrences are
    ordered by ``doc_id`` (nulls last, ties broken by a hash of the text), then by line number.
    Whitespace-only lines are always kept, and null text stays null. Rows with the same id and text
    are treated as one document and get the same result.

    Adds ``n_lines`` (the non-blank line count) and ``removed_lines`` (zero-based line numbers).
    Lines and shingles are identified by 64-bit hashes. ``tile_bytes`` limits the size of a task
    and does not affect the result.
    """
    return flatten_structs(
        _deduplicate_lines(docs, similarity, tile_bytes), "doc", "result"
    )


def drop_duplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    tile_bytes: int = _TILE_BYTES,
) -> DataFrame:
    """Like :func:`remove_duplicate_lines`, but add no columns and drop documents left blank.

    Updates the ``n_chars`` column if present.
    """
    return apply_trimmed_text(_deduplicate_lines(docs, similarity, tile_bytes))


def _deduplicate_lines(
    docs: DataFrame, similarity: LineSimilarity, tile_bytes: int
) -> DataFrame:
    duplicates = find_duplicate_lines(docs, similarity, tile_bytes)
    annotated_docs = attach_findings(docs, duplicates, F.col("line_no"))
    lines = F.col("lines")
    removed_line_nos = F.col("findings")
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_line_nos
    )
    result = F.struct(
        F.when(F.size(removed_line_nos) == 0, F.col("doc.text"))
        .otherwise(
            F.array_join(
                F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
            )
        )
        .alias("text"),
        F.coalesce(F.array_size(F.filter(lines, _has_content)), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        removed_line_nos.alias("removed_lines"),
    )
    docs_with_lines = annotated_docs.withColumn("lines", F.split("doc.text", "\n"))
    return docs_with_lines.select("doc", result.alias("result"))


def find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity, tile_bytes: int
) -> DataFrame:
    """Return the document key and ``line_no`` of every line that is not the first in its group."""
    lines = (
        docs.select(*doc_key_columns(), "text")
        .select(
            *DOC_KEY_COLUMNS,
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .where(_has_content(F.col("line")))
        .withColumn("node", F.xxhash64("line"))
    )
    occurrences = materialize_with_cleanup(lines.drop("line"), "line-places")
    candidates = materialize_with_cleanup(
        _find_lsh_candidates(lines, occurrences.count(), similarity), "line-candidates"
    )
    compared_pairs = materialize_with_cleanup(
        _compare_with_representatives(candidates, lines, occurrences, similarity),
        "line-pairs",
    )
    edges = compared_pairs.where("is_similar").select(
        F.col("leader").alias("left"), F.col("node").alias("right")
    )
    components = connected_components(
        edges.union(_link_unmatched_lines(compared_pairs, similarity, tile_bytes))
    )
    return _exclude_first_occurrences(occurrences, components)


def _exclude_first_occurrences(
    occurrences: DataFrame, components: DataFrame
) -> DataFrame:
    """Return all line occurrences except the first in each duplicate group.

    Most lines have no exact or near duplicate, so they are filtered out before any ordering.
    """
    repeated_nodes = occurrences.groupBy("node").count().where(F.col("count") > 1)
    groups = repeated_nodes.join(components, "node", "full").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    members = join_materialized(
        occurrences, materialize_with_cleanup(groups, "line-groups"), "node", "inner"
    )
    members = materialize_with_cleanup(members.drop("node"), "grouped-lines")
    position = F.struct(*DOC_KEY_COLUMNS, "line_no")
    first_occurrences = materialize_with_cleanup(
        members.groupBy("component").agg(F.min(position).alias("first")), "first-lines"
    )
    duplicates = join_materialized(
        members, first_occurrences, "component", "inner"
    ).where(position != F.col("first"))
    return duplicates.select(*DOC_KEY_COLUMNS, "line_no")


def _has_content(line: Column) -> Column:
    return F.ltrim(line, F.lit(string.whitespace)) != ""


def _find_lsh_candidates(
    lines: DataFrame, n_lines: int, similarity: LineSimilarity
) -> DataFrame:
    """Pair each distinct line (``node``) with the ``leader`` of every LSH bucket it shares."""

    def iter_band_records(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        deduped = (
            batch.take(np.unique(batch["node"], return_index=True)[1])
            for batch in batches
        )
        for chunk in iter_text_batches(deduped, "line", _HASH_BATCH_SIZE):
            keys = similarity.band_keys(chunk["line"])
            yield make_records(
                keys.ravel(), np.repeat(chunk["node"].to_numpy(), similarity.bands)
            )

    return (
        find_shared_keys(
            lines.select("node", "line"), iter_band_records, n_lines * similarity.bands
        )
        .where(F.col("owner") != F.col("leader"))
        .select(F.col("owner").alias("node"), "leader")
        .distinct()
    )


def _compare_with_representatives(
    candidates: DataFrame,
    lines: DataFrame,
    occurrences: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Compare each candidate with its leader, adding the ``line`` and ``is_similar`` columns."""

    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_batches(
            iter_text_batches(batches, "line"), "leading_line"
        ):
            _, shingle_sets, left, right = _distinct_lines(
                chunk["node"],
                chunk["line"],
                chunk["leader"],
                chunk["leading_line"],
                similarity,
            )
            is_similar = pa.array(shingle_sets.similar(left, right))
            yield chunk.select(["node", "leader", "line"]).append_column(
                "is_similar", is_similar
            )

    candidate_nodes = candidates.select(
        F.explode(F.array("node", "leader")).alias("node")
    ).distinct()
    candidate_lines = join_materialized(
        lines,
        materialize_with_cleanup(candidate_nodes, "wanted-lines"),
        "node",
        "inner",
        like=occurrences,
    )
    texts = materialize_with_cleanup(
        candidate_lines.select("node", "line").distinct(), "line-texts"
    )
    leader_texts = texts.toDF("leader", "leading_line")
    return (
        join_materialized(candidates, leader_texts, "leader", "inner")
        .join(texts.hint("shuffle_hash"), "node")
        .mapInArrow(
            compare_batches, "node long, leader long, line string, is_similar boolean"
        )
    )


def _link_unmatched_lines(
    compared_pairs: DataFrame, similarity: LineSimilarity, tile_bytes: int
) -> DataFrame:
    """Find similarity edges between lines that do not match a leader and its other lines."""

    def find_edges(unmatched: pa.Table, members: pa.Table) -> pa.Table:
        return _link_tile(unmatched, members, similarity)

    row_bytes = F.octet_length("line") + 64
    n_bytes = compared_pairs.agg(F.sum(row_bytes)).first()[0] or 0
    n_cells = compute_bucket_count(
        compared_pairs.sparkSession, n_bytes, tile_bytes // 4 + 1
    )
    members = compared_pairs.withColumn("cell", F.pmod("leader", n_cells))
    unmatched = members.where(~F.col("is_similar"))
    max_group_bytes = compute_max_group_size(
        compared_pairs.sparkSession, n_bytes, tile_bytes
    )
    return salted_cogroup(unmatched, members, max_group_bytes, row_bytes).applyInArrow(
        find_edges, EDGE_SCHEMA
    )


def _link_tile(
    unmatched: pa.Table, members: pa.Table, similarity: LineSimilarity
) -> pa.Table:
    by_leader = pa.concat_tables([unmatched, members]).group_by(
        "leader", use_threads=False
    )
    leaders, n_lines = map(
        np.asarray, by_leader.aggregate([("node", "count_distinct")])
    )
    leaders_with_pairs = np.intersect1d(leaders[n_lines > 1], unmatched["leader"])
    unmatched = unmatched.filter(np.isin(unmatched["leader"], leaders_with_pairs))
    members = members.filter(np.isin(members["leader"], leaders_with_pairs)).sort_by(
        "leader"
    )
    nodes, shingle_sets, unmatched_lines, lines = _distinct_lines(
        unmatched["node"],
        unmatched["line"],
        members["node"],
        members["line"],
        similarity,
    )

    # Lines that match their leader are already connected through it and need no further edges.
    union_find = UnionFind(len(nodes))
    leaders = members["leader"].to_numpy()
    matched = np.flatnonzero(members["is_similar"].to_numpy())
    union_find.unite(
        lines[matched],
        lines[matched[np.searchsorted(leaders[matched], leaders[matched])]],
    )
    initial_roots = nodes[np.unique(union_find.roots)]

    for keys, rows, probe_keys, probe_rows in _iter_candidate_searches(
        shingle_sets, leaders, lines, unmatched["leader"].to_numpy(), unmatched_lines
    ):
        probe_lines = unmatched_lines[probe_rows]
        for a, b in union_find.unlinked_matches(
            keys, lines[rows], probe_keys, probe_lines, _PAIRS_PER_BATCH
        ):
            is_disconnected = union_find.apart(a, b)
            left = a[is_disconnected]
            right = b[is_disconnected]
            is_similar = shingle_sets.similar(left, right)
            union_find.unite(left[is_similar], right[is_similar])
    edges = union_find.links(nodes)
    return edges.filter(np.isin(edges["right"], initial_roots))


def _iter_candidate_searches(
    shingle_sets: ShingleSets,
    leaders: np.ndarray,
    lines: np.ndarray,
    unmatched_leaders: np.ndarray,
    unmatched_lines: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (member keys, member rows, probe keys, probe rows) for the candidate joins.

    Together, the joins pair each unmatched line with every similar line under the same leader. The
    join key is the leader alone or, if that yields fewer candidates, the leader plus one of the
    line's rarest shingles (prefix filtering). This avoids most comparisons between lines generated
    from the same template.
    """

    def build_prefix_keys(
        prefixes: Ragged, leader_ids: np.ndarray, line_indices: np.ndarray
    ) -> tuple:
        shingles = prefixes.take(line_indices)
        rows = shingles.rows()
        keys = shingles.values ^ mix64(leader_ids)[rows]
        order = np.argsort(keys)
        return keys[order], rows[order]

    def count_matches(
        keys: np.ndarray, probe_keys: np.ndarray, probe_rows: np.ndarray
    ) -> np.ndarray:
        low, high = key_bounds(keys, probe_keys)
        return np.bincount(probe_rows, high - low, len(unmatched_lines))

    pending_rows = np.arange(len(unmatched_lines))
    n_members = count_matches(leaders, unmatched_leaders, pending_rows)
    if n_members.sum() > _FEW_LINES * (len(lines) + len(unmatched_lines)):
        prefix_lists = shingle_sets.rarest_shingles()
        searches = [
            (
                *build_prefix_keys(member_prefixes, leaders, lines),
                *build_prefix_keys(probe_prefixes, unmatched_leaders, unmatched_lines),
            )
            for member_prefixes, probe_prefixes in (prefix_lists, prefix_lists[::-1])
        ]
        use_prefix = (
            sum(count_matches(keys, *probe) for keys, _, *probe in searches) < n_members
        )
        for keys, rows, probe_keys, probe_rows in searches:
            yield keys, rows, probe_keys[use_prefix[probe_rows]], probe_rows[
                use_prefix[probe_rows]
            ]
        pending_rows = pending_rows[~use_prefix]
    yield leaders, np.arange(len(lines)), unmatched_leaders[pending_rows], pending_rows


def _distinct_lines(
    left_nodes: pa.Array,
    left_lines: pa.Array,
    right_nodes: pa.Array,
    right_lines: pa.Array,
    similarity: LineSimilarity,
) -> tuple[np.ndarray, ShingleSets, np.ndarray, np.ndarray]:
    """Return the distinct nodes, their shingle sets, and each side's indices into them."""
    nodes, first_indices, inverse = np.unique(
        np.concatenate([left_nodes, right_nodes]), True, True
    )
    lines = pa.concat_arrays(
        [combine_chunks(left_lines), combine_chunks(right_lines)]
    ).take(first_indices)
    return nodes, ShingleSets(lines, similarity), *np.split(inverse, [len(left_nodes)])
