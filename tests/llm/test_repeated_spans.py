import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_edge_case_texts,
    collect_row_counts,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import corpus_order
from troygram.llm.queries import repeated_passages
from troygram.llm.repeated_spans import drop_repeated_spans, remove_repeated_spans
from troygram.llm.suffix_array import compute_lcp_array, sort_suffixes


def brute_force_span_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return the document ID, byte length, removed spans and remaining bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=corpus_order):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(substring)
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (doc_id, len(data), spans, kept_bytes)
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, window, **options):
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in remove_repeated_spans(docs, window, **options).collect()
    )
    assert actual == Counter(brute_force_span_dedup(rows, window))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_and_lcp_array_is_exact(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffix_array = sort_suffixes(text, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise([b"", *prefixes])]
    assert compute_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


def test_handles_edge_cases_and_matches_at_length_threshold(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=200))
    rows = [
        (1, passage),
        (2, "<" + passage[:99] + ">"),
        (3, "[" + passage[50:150] + "]"),
        (4, passage[:60]),
        (5, passage[60:120]),
        (6, generate_text(6, 30) + "wxyz" * 26 + generate_text(7, 30)),
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_texts(), 100)


@pytest.mark.parametrize("window", [5, 24])
def test_splitting_skewed_groups_preserves_result(spark, window):
    rng = random.Random(window)
    boilerplate = generate_text(0, 12)
    rows = [
        (n, f"{generate_text(n, 3)} {boilerplate} {''.join(rng.choices('ab', k=30))}")
        for n in range(200)
    ]
    assert_matches_brute_force(spark, rows + [rows[0]] * 50, window, task_bytes=3000)


def test_respects_utf8_boundaries_and_drops_fully_duplicated_documents(spark):
    shared_text = generate_text(1, 40)
    rows = [
        (1, f"é{shared_text}è"),
        (2, f"a ũ{shared_text}ê z"),
        (3, f"é{shared_text}è"),
        (4, ""),
        (5, None),
    ]
    result = drop_repeated_spans(make_documents_df(spark, rows))
    assert collect_row_counts(result, "doc_id", "text", "n_chars") == Counter(
        [(*rows[0], len(shared_text) + 2), (2, "a  z", 4), (4, "", 0), (5, None, None)]
    )


def test_long_document_with_thousands_of_repeats(spark):
    text = "".join(
        f"{generate_text(0, 25)} {generate_text(seed, 30)} " for seed in range(1, 8000)
    )
    assert_matches_brute_force(spark, [(1, text)], 100)


def test_empty_input(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample, sample_dir):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_span_dedup(
            sample("documents", "doc_id", "text"), 100
        )
    )
    assert collect_row_counts(repeated_passages(spark, sample_dir)) == expected
