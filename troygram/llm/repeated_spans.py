"""Remove passages that occur earlier in the corpus, using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. The corpus suffix array is too large for a single
task, so it is built in partitions that co-locate equal windows:

1. A window's *anchor* (minimizer) is the minimum hash of its short substrings. Equal windows have
   equal anchors, so a window whose anchor occurs nowhere else is unique and needs no sorting.
2. The remaining windows are grouped by *leader*, the text segment with the smallest id that has
   their anchor. Adjacent windows usually share a leader, so they are shuffled as one passage.
3. Each task sorts the suffixes of its passages. In each run of suffixes with a long enough common
   prefix, all windows but the earliest are duplicates.
4. A group too large for one task is split into shards. The first occurrences in each shard are
   processed again, using the whole window's hash as the anchor, until no group is oversized.

Hashes only determine partitioning; duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from troygram.llm.arrays import (
    Ragged,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    iter_text_batches,
)
from troygram.llm.shared_keys import make_records, find_shared_keys
from troygram.llm.steps import (
    DOC_KEY_COLUMNS,
    compute_bucket_count,
    doc_key_columns,
    join_materialized,
    materialize_with_cleanup,
    flatten_structs,
    apply_trimmed_text,
    attach_findings,
)
from troygram.llm.suffix_array import compute_lcp_array, sort_suffixes

_SEGMENT_SCHEMA = "doc_rank long, doc_digest long, start long, bytes binary"
_REMAINDER_TYPE = pa.struct(
    {
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_bytes": pa.binary(),
        "text": pa.binary(),
    }
)
_TASK_BYTES = 2**21
_ANCHOR_BYTES = 32
_HASH_BATCH_SIZE = 2**15


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, task_bytes: int = _TASK_BYTES
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs earlier in the corpus.

    Texts are compared as UTF-8 bytes. Matches may overlap but never cross documents. Earlier means
    a smaller ``doc_id`` (nulls last, ties broken by a hash of the text) or a smaller offset in the
    same text. Rows with the same id and text count as one document and get the same result.

    Adds ``n_bytes``, ``removed`` (the maximal removed ranges, ``start`` to ``end`` exclusive) and
    ``kept_bytes``. ``text`` is replaced by the remainder, dropping partially removed characters.
    Null text is treated as empty and stays null. ``task_bytes`` limits the size of each suffix
    array and does not affect the result.
    """
    return flatten_structs(
        _deduplicate_spans(docs, min_bytes, task_bytes), "doc", "result"
    )


def drop_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, task_bytes: int = _TASK_BYTES
) -> DataFrame:
    """Like :func:`remove_repeated_spans`, but add no columns and drop documents it leaves blank.

    Updates the ``n_chars`` column if present.
    """
    return apply_trimmed_text(_deduplicate_spans(docs, min_bytes, task_bytes))


def _deduplicate_spans(docs: DataFrame, min_bytes: int, task_bytes: int) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_REMAINDER_TYPE))
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        columns = Ragged.of_bytes(texts), Ragged.of_lists(starts), Ragged.of_lists(ends)
        remainders = [
            _remove_byte_ranges(*row) if len(row[1]) else None for row in zip(*columns)
        ]
        return pa.array(remainders, _REMAINDER_TYPE)

    spans_df = find_repeated_spans(docs, min_bytes, task_bytes)
    text, spans = F.col("doc.text"), F.col("findings")
    data = F.coalesce(text.cast("binary"), F.lit(b""))
    remainder = remove_spans(
        F.when(F.size(spans) > 0, text), spans["start"], spans["end"]
    )
    result = F.struct(
        F.coalesce(
            F.coalesce(remainder["text"], remainder["kept_bytes"]).cast("string"), text
        ).alias("text"),
        F.length(data).cast("long").alias("n_bytes"),
        F.coalesce(remainder["removed"], spans).alias("removed"),
        F.coalesce(remainder["kept_bytes"], data).alias("kept_bytes"),
    )
    annotated_df = attach_findings(docs, spans_df, F.struct("start", "end"))
    return annotated_df.select("doc", result.alias("result"))


def _remove_byte_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Remove ranges sorted by start. ``text`` is set only if it differs from ``kept_bytes``."""
    text, removed = data.tobytes(), []
    for start, end in zip(starts.tolist(), ends.tolist()):
        if removed and start <= removed[-1][1]:
            start, end = removed[-1][0], max(end, removed.pop()[1])
        removed.append((start, end))
    bounds = [0, *chain.from_iterable(removed), len(text)]
    parts = [text[start:end] for start, end in batched(bounds, 2)]
    kept_bytes = b"".join(parts)
    valid_utf8 = "".join(part.decode(errors="ignore") for part in parts).encode()
    return {
        "removed": removed,
        "kept_bytes": kept_bytes,
        "text": None if valid_utf8 == kept_bytes else valid_utf8,
    }


def find_repeated_spans(docs: DataFrame, min_bytes: int, task_bytes: int) -> DataFrame:
    """Return duplicate byte ranges (``start``, ``end``) by document key. Ranges may overlap."""
    # Keep segments small enough that every shard of an oversized group contains a duplicate,
    # so the loop below terminates.
    stride = max(1, task_bytes // (3 * min_bytes))
    segments_df = (
        docs.where(F.octet_length("text") >= min_bytes)
        .select(*doc_key_columns(), F.col("text").cast("binary").alias("bytes"))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(0), F.length("bytes") - min_bytes, F.lit(stride))
            ),
        )
        .withColumn(
            "bytes", F.substring("bytes", F.col("start") + 1, stride + min_bytes - 1)
        )
    )
    anchor_bytes = min(_ANCHOR_BYTES, (min_bytes + 1) // 2)
    span_dfs = []
    while True:
        passages_df = materialize_with_cleanup(
            _find_candidate_passages(segments_df, min_bytes, anchor_bytes), "passages"
        )
        ranges_df = materialize_with_cleanup(
            _sort_in_groups(passages_df, min_bytes, task_bytes), "repeats"
        )
        span_dfs.append(ranges_df.where(F.isnull("bytes")).drop("bytes"))
        segments_df = ranges_df.where(F.isnotnull("bytes")).drop("end")
        anchor_bytes = min_bytes
        if segments_df.isEmpty():
            return reduce(DataFrame.unionByName, span_dfs)


def _find_candidate_passages(
    segments_df: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the passages that may contain duplicate windows, each with its anchors' ``leader``."""

    def emit_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in iter_text_batches(batches, "bytes", _HASH_BATCH_SIZE):
            texts = Ragged.of_bytes(batch["bytes"])
            keys, starts, counts = _find_anchor_runs(texts, window, anchor_bytes)
            row_idx = texts.row_at(starts)
            first = (starts - texts.offsets[row_idx]).astype(np.uint32)
            owners = batch["owner"].to_numpy()[row_idx]
            yield make_records(
                keys, owners, first=first, count=counts.astype(count_type)
            )

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, "bytes"):
            row_idx = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
            first, count, leader = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            merged_offsets = run_offsets(
                row_idx, leader, first + count - np.cumsum(count)
            )
            first_runs = merged_offsets[:-1]
            last_runs = merged_offsets[1:] - 1
            texts, source_idx = Ragged.of_bytes(batch["bytes"]), row_idx[first_runs]
            base = texts.offsets[source_idx]
            end = first[last_runs] + count[last_runs] + window - 1
            yield pa.record_batch(
                {name: batch[name].take(source_idx) for name in DOC_KEY_COLUMNS}
                | {
                    "start": batch["start"].to_numpy()[source_idx] + first[first_runs],
                    "bytes": texts.cut(
                        base + first[first_runs], base + end
                    ).to_binary(),
                    "leader": leader[first_runs],
                }
            )

    count_type = np.min_scalar_type(window).str
    keyed_df = segments_df.withColumn(
        "owner", F.xxhash64(*DOC_KEY_COLUMNS, "start", F.length("bytes"))
    )
    n_bytes = segments_df.agg(F.sum(F.length("bytes"))).first()[0] or 0
    shared_anchors_df = find_shared_keys(
        keyed_df.select("owner", "bytes"),
        emit_anchors,
        expected=2 * n_bytes // (window - anchor_bytes + 2),
        details=[("first", "u4"), ("count", count_type)],
    )
    runs_df = shared_anchors_df.groupBy("owner").agg(
        F.sort_array(F.collect_set(F.struct("first", "count", "leader"))).alias("runs")
    )
    # If two segment hashes collide, each also gets the other's runs; keep only those within bounds.
    n_windows = F.col("size") - window + 1
    return (
        keyed_df.withColumn("size", F.length("bytes"))
        .join(runs_df.hint("shuffle_hash"), "owner")
        .withColumn(
            "runs",
            F.filter("runs", lambda run: run["first"] + run["count"] <= n_windows),
        )
        .mapInArrow(extract_passages, f"{_SEGMENT_SCHEMA}, leader long")
    )


def _find_anchor_runs(
    texts: Ragged, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, start and length of each run of windows sharing an anchor occurrence."""
    hashes = rolling_hashes(texts.values, anchor_bytes)
    minimizers, covered = hashes, anchor_bytes
    while covered < window:
        step = min(covered - anchor_bytes + 1, window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    start_limits = texts.offsets[1:] - window + 1
    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = (minimizers[1:] != minimizers[:-1]) | (
        minimizers == hashes[: len(minimizers)]
    )[:-1]
    is_boundary[texts.offsets[:-1]] = is_boundary[start_limits] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1]
    in_bounds = starts < start_limits[texts.row_at(starts)]
    return minimizers[starts[in_bounds]], starts[in_bounds], np.diff(bounds)[in_bounds]


def _sort_in_groups(passages_df: DataFrame, window: int, task_bytes: int) -> DataFrame:
    """Return duplicate ranges, plus each shard's first occurrences (with ``bytes``) to recheck."""

    def find_duplicates(table: pa.Table) -> pa.Table:
        texts = Ragged.of_bytes(table["bytes"])
        duplicates, earliest = _compare_windows(
            texts, _corpus_positions(table, texts), window
        )
        is_shard = table["shard"][0].is_valid
        return pa.concat_tables(
            [
                _windows_to_ranges(table, texts, duplicates, window, with_bytes=False),
                _windows_to_ranges(
                    table, texts, earliest[: None if is_shard else 0], window, True
                ),
            ]
        )

    size = F.sum(F.length("bytes"))
    oversized_df = passages_df.groupBy("leader").agg(
        F.ceil(size / task_bytes).alias("n_shards")
    )
    oversized_df = materialize_with_cleanup(
        oversized_df.where(F.col("n_shards") > 1), "crowded-groups"
    )
    n_bytes = passages_df.agg(size).first()[0] or 0
    n_buckets = compute_bucket_count(
        passages_df.sparkSession, n_bytes, task_bytes // 8 + 1
    )
    is_small = F.isnull("n_shards")
    return (
        join_materialized(passages_df, oversized_df, "leader")
        .withColumn(
            "cell",
            F.when(is_small, F.pmod("leader", n_buckets)).otherwise(F.col("leader")),
        )
        .withColumn("shard", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS, "start"), "n_shards"))
        .groupBy("cell", "shard")
        .applyInArrow(find_duplicates, f"{_SEGMENT_SCHEMA}, end long")
    )


def _corpus_positions(table: pa.Table, texts: Ragged) -> np.ndarray:
    """Return a corpus-order sort key for each byte of the passages."""
    _, doc_idx = np.unique(
        np.column_stack([table[name] for name in DOC_KEY_COLUMNS]),
        return_inverse=True,
        axis=0,
    )
    return concat_ranges(
        (doc_idx.ravel() << 32) + table["start"].to_numpy(), texts.lengths
    )


def _compare_windows(
    texts: Ragged, positions: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return start offsets of duplicate windows and of each distinct window's first occurrence."""
    order = sort_suffixes(texts.values, window)
    group_ids = np.cumsum(
        compute_lcp_array(texts.values, order, window) < window, dtype=np.int32
    )
    is_window = np.zeros(len(order), bool)
    is_window[concat_ranges(texts.offsets[:-1], texts.lengths - window + 1)] = True
    order, group_ids = order[is_window[order]], group_ids[is_window[order]]

    positions = positions[order]
    runs = run_offsets(group_ids)
    is_duplicate = positions > np.repeat(
        np.minimum.reduceat(positions, runs[:-1]), np.diff(runs)
    )
    return (
        order[is_duplicate],
        order[~is_duplicate][run_offsets(group_ids[~is_duplicate])[:-1]],
    )


def _windows_to_ranges(
    table: pa.Table, texts: Ragged, starts: np.ndarray, window: int, with_bytes: bool
) -> pa.Table:
    """Merge consecutive windows into byte ranges, one row per range."""
    starts = np.sort(starts).astype(np.int64)
    row_idx = texts.row_at(starts)
    runs = run_offsets(starts - np.arange(len(starts)), row_idx)
    first, end, row_idx = (
        starts[runs[:-1]],
        starts[runs[1:] - 1] + window,
        row_idx[runs[:-1]],
    )
    shift = (table["start"].to_numpy() - texts.offsets[:-1])[row_idx]
    data = (
        texts.cut(first, end).to_binary()
        if with_bytes
        else pa.nulls(len(end), pa.binary())
    )
    return pa.table(
        {name: table[name].take(row_idx) for name in DOC_KEY_COLUMNS}
        | {"start": first + shift, "bytes": data, "end": end + shift}
    )
