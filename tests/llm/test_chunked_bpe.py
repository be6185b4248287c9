import hashlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpora import (
    make_edge_case_texts,
    collect_row_counts,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from troygram.llm.arrays import Ragged, objects, lengths_to_offsets
from troygram.llm.chunked_bpe import (
    split_into_chunks,
    decoded,
    encode_documents,
    repair_chunk_boundaries,
)
from troygram.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, token_digests
from troygram.llm.tokens import Codec, resolve_vocabulary_path

parametrize_vocabularies = pytest.mark.parametrize(
    "name", [WORD_VOCABULARY, BYTE_VOCABULARY]
)

FRAGMENTS = [*" \n\t  \x85\x1ć'sÉΣİ1.金😀", "  ", "the", "ll", "<|endof", "text|>"]
CHUNK_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=6).map(
    "".join
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(name))


@cache
def codec(name: str) -> Codec:
    return Codec(Path(resolve_vocabulary_path(name)).read_text(encoding="utf-8"))


def reference_round_trip(name: str, text: str | None) -> tuple[bytes, str]:
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), library(name).decode(
        ids, skip_special_tokens=False
    )


@parametrize_vocabularies
@settings(max_examples=400, deadline=None)
@example([["a\n\n"], ["b\n\n", "c"]])
@given(st.lists(st.lists(CHUNK_STRATEGY, max_size=8), min_size=1, max_size=3))
def test_boundary_repair_matches_unchunked_encoding_for_any_split(name, chunked_texts):
    full_texts = ["".join(parts) for parts in chunked_texts]
    texts = Ragged.of_bytes(pa.array(full_texts))
    chunk_sizes = [len(part.encode()) for parts in chunked_texts for part in parts]
    chunks = Ragged(texts.values, lengths_to_offsets(chunk_sizes))
    repaired = repair_chunk_boundaries(
        texts, chunks, codec(name).encode(chunks), codec(name)
    )
    assert objects(repaired.astype("<u4").to_binary()) == [
        reference_round_trip(name, t)[0] for t in full_texts
    ]


@parametrize_vocabularies
def test_codec_matches_reference_tokenizer_on_common_characters(name):
    texts = [f" {c} a{c}b {c}{c}, x{c} {c}'s\n{c}" for c in map(chr, range(0x3100))]
    ids = codec(name).encode(Ragged.of_bytes(pa.array(texts))).astype("<u4")
    assert objects(ids.to_binary()) == [
        reference_round_trip(name, text)[0] for text in texts
    ]


def test_chunk_boundaries_are_shift_invariant():
    passage = generate_text(0, 12_000)
    original_chunks, shifted_chunks = (
        objects(split_into_chunks(Ragged.of_bytes(pa.array([text])), 128).to_binary())
        for text in (passage, generate_text(1, 77) + passage + " tail")
    )
    assert len(original_chunks) > 300 and set(original_chunks[2:-1]) <= set(
        shifted_chunks
    )


@parametrize_vocabularies
def test_encodes_edge_cases_and_reuses_shared_passages(spark, name):
    rows = [
        (n, f"{generate_text(n, 20)} {generate_text(0, 300)} {generate_text(-n, 5)}")
        for n in range(1, 30)
    ]
    rows += make_edge_case_texts()
    path = resolve_vocabulary_path(name)
    encoded = encode_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), path, chunk_bytes=64
    )
    actual_rows = encoded.withColumn("decoded", decoded(spark, "ids", path)).collect()
    assert Counter(
        (row.doc_id, bytes(row.ids), row.decoded) for row in actual_rows
    ) == Counter((doc_id, *reference_round_trip(name, text)) for doc_id, text in rows)
    assert all(
        row.reused_bytes > 1400 for row in actual_rows if row.doc_id in range(1, 30)
    )


def test_rejects_tokenizer_that_merges_across_words():
    model = models.BPE({"o": 0, " ": 1, "o ": 2}, [("o", " ")])
    with pytest.raises(ValueError, match="independently"):
        Codec(Tokenizer(model).to_str())


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            make_documents_df(spark, []), resolve_vocabulary_path(WORD_VOCABULARY)
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(spark, sample, sample_dir):
    expected = Counter()
    for doc_id, text in sample("documents", "doc_id", "text"):
        ids, decoded_text = reference_round_trip(WORD_VOCABULARY, text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, decoded_text.encode())
        )
        expected[doc_id, len(ids) // 4, *digests] += 1
    assert (
        collect_row_counts(token_digests(spark, sample_dir).drop("reused_bytes"))
        == expected
    )
