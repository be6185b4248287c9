import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_edge_case_texts,
    collect_row_counts,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from troygram.llm.packing import RoundRobin, assemble_sequences, pack_documents
from troygram.llm.queries import BYTE_VOCABULARY, packed_pieces
from troygram.llm.tokens import resolve_vocabulary_path


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_vocabulary_path(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_gapless_and_full(pieces: list, window: int) -> None:
    n_packed_tokens = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(n_packed_tokens, window)
        assert 0 < piece.length <= window - piece.offset
        n_packed_tokens += piece.length


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 300), st.integers(1, 9)), min_size=1, max_size=5),
    st.integers(1, 40),
    st.integers(0, 30),
)
def test_round_robin_resumes_with_accumulated_deficits(queues, window, resume_at):
    sizes, weights = zip((7, 1), *queues)
    scheduler = RoundRobin.plan(window, sizes, weights)
    _, allocations = scheduler.run(0, scheduler.n_rounds + resume_at)
    assert allocations.min() >= 0 and allocations.sum(axis=1).tolist() == list(sizes)
    assert (allocations.sum(axis=0)[: scheduler.n_rounds - 1] == window).all()
    start_offsets, resumed_allocations = scheduler.run(resume_at, scheduler.n_rounds)
    assert (start_offsets == allocations[:, :resume_at].sum(axis=1)).all()
    assert (resumed_allocations == allocations[:, resume_at:]).all()


def test_round_robin_is_exact_for_trillions_of_tokens():
    sizes = [3 * 10**13 + 1, 10**13 + 7]
    start_offsets, allocations = RoundRobin.plan(2048, sizes, sizes).run(10**10, 5000)
    assert start_offsets.sum() == 2048 * 10**10
    assert np.abs(allocations - [[1536], [512]]).max() <= 1


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, vocabulary, ids_of):
    rows = [
        (*row, None, [None, "a", "b"][n % 3])
        for n, row in enumerate(make_edge_case_texts())
    ]
    pieces = pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabulary, 1
    ).collect()
    assert_gapless_and_full(pieces, 2048)
    assert Counter(
        (piece.doc_id, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (row[0], *indexed_token)
        for row in rows
        for indexed_token in enumerate(ids_of(row[1]))
    )


def test_sequences_match_target_mixture_until_a_source_is_exhausted(spark, vocabulary):
    rows = [
        (n, generate_text(n, 60), None, ["web", "books", "code"][n % 3])
        for n in range(90)
    ]
    weights = {"web": 5, "books": 2, None: 1, "absent": 3}
    single_partition_result, multi_partition_result = (
        pack_documents(make_documents_df(spark, rows, n), vocabulary, 1, 100, weights)
        for n in (1, 7)
    )
    assert collect_row_counts(single_partition_result) == collect_row_counts(
        multi_partition_result
    )
    pieces = single_partition_result.collect()
    mixtures = defaultdict(Counter)
    assert_gapless_and_full(pieces, 100)
    for piece in pieces:
        mixtures[piece.sequence_id][piece.source] += piece.length
    last_web_sequence_id = max(
        sequence_id for sequence_id, mixture in mixtures.items() if mixture["web"]
    )
    assert last_web_sequence_id > 50
    for sequence_id in range(last_web_sequence_id):
        assert mixtures[sequence_id] == pytest.approx(
            {"web": 62.5, "books": 25, "code": 12.5}, abs=1.5
        )


def test_pads_sequences_unless_length_is_power_of_two(spark, vocabulary):
    for n_docs, expected_last in ((12, [1] * 4), (11, [1] * 3 + [0] * 5)):
        docs = make_documents_df(spark, [(n, "") for n in range(n_docs)])
        sequences = assemble_sequences(
            pack_documents(docs, vocabulary, 1, 8), pad_id=0, window=8
        )
        actual = [
            np.frombuffer(row.ids, "<u4").tolist()
            for row in sorted(sequences.collect())
        ]
        assert actual == [[1] * 8, expected_last]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary, 1).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample, sample_dir, ids_of):
    ids_by_doc = {
        doc_id: ids_of(text) for doc_id, text in sample("documents", "doc_id", "text")
    }
    pieces = sorted(packed_pieces(spark, sample_dir).collect())
    packed_counts = Counter()
    assert_gapless_and_full(pieces, 2048)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        expected_ids = ids_by_doc[piece.doc_id][
            piece.start : packed_counts[piece.doc_id]
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
