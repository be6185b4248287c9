import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_row_counts,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from troygram.llm.line_dedup import drop_duplicate_lines, remove_duplicate_lines
from troygram.llm.minhash import LineSimilarity, ShingleSets
from troygram.llm.queries import deduplicated_lines, read_corpus_table


def shingles(line: str) -> set[str]:
    return {line[start : start + 5] for start in range(max(1, len(line) - 4))}


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_line_dedup(rows: list[tuple]) -> Counter:
    lines = {
        line
        for _, text in rows
        for line in (text or "").split("\n")
        if plain.split_words(line)
    }
    shingle_sets = {line: shingles(line) for line in lines}
    edges = (
        (a, b)
        for a, b in combinations(
            sorted(lines, key=lambda line: len(shingle_sets[line])), 2
        )
        if 5 * len(shingle_sets[a]) >= 4 * len(shingle_sets[b])
        and jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    component_by_line = plain.components(lines, edges)
    seen = set()
    results = {}
    for doc_id, text in sorted(set(rows), key=plain.corpus_order):
        retained_lines = []
        for line in (text or "").split("\n"):
            if line not in lines or component_by_line[line] not in seen:
                retained_lines.append(line)
                seen.add(component_by_line.get(line))
        results[doc_id, text] = (doc_id, text and "\n".join(retained_lines))
    return Counter(results[row] for row in rows)


def mutate_line(line: str, rng: random.Random, n_edits: int) -> str:
    characters = list(line)
    for _ in range(n_edits):
        characters[rng.randrange(len(line))] = rng.choice("0123456789")
    return "".join(characters)


def test_lsh_finds_pairs_near_threshold_and_verification_is_exact():
    rng = random.Random(0)
    similarity = LineSimilarity()
    lines = [generate_text(seed, rng.randint(4, 40)) for seed in range(3000)]
    mutated_lines = [mutate_line(line, rng, len(line) // 45 + 1) for line in lines]
    exact_jaccard = np.array(
        [jaccard(shingles(a), shingles(b)) for a, b in zip(lines, mutated_lines)]
    )
    band_keys = [
        similarity.band_keys(pa.array(side)) for side in (lines, mutated_lines)
    ]
    near_threshold = (exact_jaccard >= 0.8) & (exact_jaccard < 0.83)
    assert near_threshold.sum() > 200
    assert (band_keys[0] == band_keys[1]).any(axis=1)[near_threshold].mean() >= 0.98

    shingle_sets = ShingleSets(pa.array(lines + mutated_lines), similarity)
    indices = np.arange(len(lines))
    assert (
        shingle_sets.similar(indices, indices + len(lines)) == (exact_jaccard >= 0.8)
    ).all()


def test_handles_edge_cases_blank_lines_and_transitive_duplicates(spark, either_join):
    line = generate_text(1, 40)
    chain = [line[shift : shift + 120] for shift in (0, 10, 20, 30)]
    rows = [
        (1, f"{chain[0]}\n\n  \nok\nok"),
        (2, f"{chain[3]}\n\nok\nno"),
        (3, "\n".join(chain)),
    ]
    rows += make_edge_case_texts()
    result = remove_duplicate_lines(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert collect_row_counts(result, "doc_id", "text") == brute_force_line_dedup(rows)
    second_doc = result.where("doc_id = 2").first()
    assert (second_doc.text, second_doc.n_lines, second_doc.removed_lines) == (
        "\nno",
        3,
        [0, 2],
    )


@pytest.mark.parametrize("tile_bytes", [4000, 2**22])
def test_large_near_duplicate_cluster_matches_brute_force(spark, tile_bytes):
    rng, line = random.Random(2), generate_text(2, 25)
    rows = [
        (doc_id, mutate_line(line, rng, rng.randint(0, 6))) for doc_id in range(400)
    ]
    high_recall_similarity = LineSimilarity(bands=32, band_size=4)
    result = remove_duplicate_lines(
        make_documents_df(spark, rows), high_recall_similarity, tile_bytes
    )
    assert collect_row_counts(result, "doc_id", "text") == brute_force_line_dedup(rows)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_prefix_filter_retains_all_similar_pairs(threshold):
    rng, line = random.Random(3), generate_text(3, 20)
    lines = [
        mutate_line(line[: rng.randint(1, 90)], rng, rng.randint(0, 2))
        for _ in range(500)
    ]
    shingle_sets = ShingleSets(pa.array(lines), LineSimilarity(threshold))
    short_prefixes, long_prefixes = (
        list(map(set, keys)) for keys in shingle_sets.rarest_shingles()
    )
    exact_shingles = list(map(shingles, lines))
    pairs_by_size = combinations(
        sorted(range(len(lines)), key=lambda index: len(exact_shingles[index])), 2
    )
    similar_pairs = [
        (a, b)
        for a, b in pairs_by_size
        if jaccard(exact_shingles[a], exact_shingles[b]) >= threshold
    ]
    assert similar_pairs and all(
        short_prefixes[smaller] & long_prefixes[larger]
        for smaller, larger in similar_pairs
    )


def test_finds_sparse_duplicates_among_templated_lines(spark):
    rng = random.Random(4)
    template = generate_text(4, 20)
    lines = [f"{template} {rng.getrandbits(128):032x}" for _ in range(1500)]
    lines += [mutate_line(line, rng, 2) for line in lines[:100]] + [
        line[:-22] for line in lines[:9]
    ]
    rows = list(enumerate(lines))
    result = remove_duplicate_lines(
        make_documents_df(spark, rows), LineSimilarity(bands=32, band_size=4)
    )
    assert collect_row_counts(result, "doc_id", "text") == brute_force_line_dedup(rows)


def test_drops_emptied_documents_and_updates_n_chars(spark):
    rows = [
        (1, "one\n\ntwo"),
        (2, "two\n\none"),
        (3, "two\nthree"),
        (4, " "),
        (5, None),
    ]
    result = drop_duplicate_lines(make_documents_df(spark, rows))
    assert collect_row_counts(result, "doc_id", "text", "n_chars") == Counter(
        [(1, "one\n\ntwo", 8), (3, "three", 5), (4, " ", 1), (5, None, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    rows = list(
        collect_row_counts(
            read_corpus_table(spark, sf_dir, "documents"), "doc_id", "text"
        ).elements()
    )
    assert collect_row_counts(
        deduplicated_lines(spark, sf_dir), "doc_id", "text"
    ) == brute_force_line_dedup(rows)
