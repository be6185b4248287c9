import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm import plain
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_row_counts,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from troygram.llm.queries import near_duplicate_groups
from troygram.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in plain.split_words(text)]
    shingles = [
        words[start : start + 4] for start in range(max(1, len(words) - 3)) if words
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_similar_fingerprints(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    )
    return plain.components(fingerprints, edges)


def brute_force_simhash_groups(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = group_similar_fingerprints({value for _, value in fingerprints}, 4)
    min_id_by_group = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_id_by_group.setdefault(groups[value], doc_id)
    return Counter(
        (doc_id, value, min_id_by_group.get(groups[value]))
        for doc_id, value in fingerprints
    )


def test_groups_match_reference_on_edge_cases(spark, either_join):
    rows = [
        (1, generate_text(1, 900)),
        (2, generate_text(1, 900).title() + " more"),
        *make_edge_case_texts(),
    ]
    actual = group_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert Counter(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == brute_force_simhash_groups(rows)


@pytest.mark.parametrize(
    ("distance", "n_segments", "tile_rows"),
    [(4, 3, 2**17), (4, 2, 2**17), (4, 3, 60), (7, 4, 500)],
)
def test_connected_components_match_brute_force_hamming_search(
    spark, distance, n_segments, tile_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(500)]
    fingerprints = {
        flip_random_bits(centre, n)
        for centre in centres
        for n in (0, distance, distance + 1)
    }
    fingerprints |= {flip_random_bits(centres[0], 3) for _ in range(300)}
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(signed_rows, "fingerprint long")
    edges = link_fingerprints(
        fingerprints_df, distance, n_segments, tile_rows
    ).collect()
    unsigned_edges = [(left % 2**64, right % 2**64) for left, right in edges]
    assert plain.components(fingerprints, unsigned_edges) == group_similar_fingerprints(
        fingerprints, distance
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, text_a),
        (2, text_a),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (None, text_c),
        (9, ""),
        (8, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, text_a), (7, text_b), (None, text_c), (8, None)]
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_empty_input(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample, sample_dir):
    expected = brute_force_simhash_groups(sample("documents", "doc_id", "text"))
    expected_hex = Counter(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected.elements()
    )
    assert collect_row_counts(near_duplicate_groups(spark, sample_dir)) == expected_hex
