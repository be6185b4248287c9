from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_row_counts,
    make_documents_df,
    with_conflicting_columns,
)
from troygram.llm.queries import read_corpus_table
from troygram.llm.steps import materialize_with_cleanup

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_texts()))
    result = STAGES[name](spark, docs, sample_dir)
    if name != "packing":
        assert result.dtypes == docs.dtypes
    assert set(collect_row_counts(result, "doc_id")) <= set(
        collect_row_counts(docs, "doc_id")
    )
    assert STAGES[name](spark, docs.limit(0), sample_dir).collect() == []


def test_each_stage_consumes_previous_stage_output(spark, sample, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    stage_texts = [dict(sample("documents", "doc_id", "text"))]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_with_cleanup(stage(spark, docs, sample_dir), name)
        rows = docs.collect()
        assert all(
            row.n_chars == len(row.text) <= len(stage_texts[-1][row.doc_id])
            for row in rows
        )
        stage_texts.append({row.doc_id: row.text for row in rows})

    labels = dict(sample("labels", "doc_id", "quality"))
    assert Counter(labels[doc_id] for doc_id in stage_texts[1].keys() & labels)[0] <= 1
    assert (
        len(set(stage_texts[-1].values()))
        == len(stage_texts[-1])
        > 0.7 * len(stage_texts[0])
    )
    packed_df = corpus_pipeline.run(spark, sample_dir)
    assert {
        doc_id for (doc_id,) in collect_row_counts(packed_df, "doc_id")
    } == stage_texts[-1].keys()
