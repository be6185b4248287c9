import re
from collections import Counter

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_row_counts,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from troygram.llm.boosted_trees import GradientBoosting
from troygram.llm.quality import drop_low_quality, fit_quality_model, evaluate_quality
from troygram.llm.queries import document_quality, read_corpus_table

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABEL_SCHEMA = "doc_id long, quality int"


def reference_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = plain.split_words(text)
    lines = [line for line in (text or "").split("\n") if plain.split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_reference_on_edge_cases(spark):
    phrase = generate_text(1, 9)
    rows = [
        (1, f"{phrase} {generate_text(2, 42)} {phrase}"),
        (2, f"{phrase} {generate_text(2, 41)} {phrase}"),
        (3, "a <b>\n \n \na <b>\na <b>\r\n\n#$%&*|\n \n "),
        (4, generate_text(4, 19)),
        (5, generate_text(4, 20)),
        *make_edge_case_texts(),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    labels = [
        (1, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (901, 0),
        (911, 1),
        (911, 0),
        (77, 1),
    ]
    model = fit_quality_model(
        docs, with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    expected = Counter(reference_statistics(*row) for row in rows)
    assert collect_row_counts(evaluate_quality(docs, model), *BASE_COLUMNS) == expected


def test_falls_back_to_rule_based_filtering_without_labels(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, generate_text(1, 30)), (2, "short"), (3, None)])
    )
    filtered_df = drop_low_quality(
        docs, fit_quality_model(docs, spark.createDataFrame([], LABEL_SCHEMA))
    )
    assert collect_row_counts(filtered_df) == collect_row_counts(
        docs.where("doc_id = 1")
    )


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    model = fit_quality_model(docs, spark.createDataFrame([(1, 1)], LABEL_SCHEMA))
    assert evaluate_quality(docs, model).collect() == []


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_with_non_monotonic_labels(direction):
    rng = np.random.default_rng(0)
    features = rng.random((2000, 3))
    labels = (
        np.sin(9 * features[:, 0]) + direction * features[:, 0] + 2 * features[:, 1] > 1
    )
    grid = np.repeat(rng.random((50, 1, 3)), 100, axis=1)
    grid[:, :, 0] = np.linspace(0, 1, 100)

    def compute_score_deltas(constraints: list[int]) -> np.ndarray:
        model = GradientBoosting(depth=4).fit(features, labels, constraints)
        return direction * np.diff(
            model.probability(grid.reshape(-1, 3)).reshape(50, 100)
        )

    assert compute_score_deltas([0, 0, 0]).min() < -0.1
    assert compute_score_deltas([direction, 0, 0]).min() >= -1e-12
    assert compute_score_deltas([direction, 0, 0]).max() > 0


def test_held_out_accuracy(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where("doc_id % 2 = 0"))
    predictions_df = evaluate_quality(docs, model).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        predictions_df.where("not base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_query_matches_reference_on_sample_data(spark, sample, sample_dir):
    expected = Counter(
        reference_statistics(*row) for row in sample("documents", "doc_id", "text")
    )
    assert (
        collect_row_counts(document_quality(spark, sample_dir), *BASE_COLUMNS)
        == expected
    )
