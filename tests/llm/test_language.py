import zlib

from tests.llm.corpora import (
    make_edge_case_texts,
    collect_row_counts,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from troygram.llm.language import fit_language_model, identify_language
from troygram.llm.queries import document_languages

# Synthetic languages labelled with real codes. Related languages share all but two syllables.
SYLLABLES = {
    "da": "sk ge rd en et hv øj".split(),
    "sv": "sk ge rd en et ck ät".split(),
    "no": "sk ge rd en et kj øy".split(),
    "es": "la do ra me qu ño ll".split(),
    "pt": "la do ra me qu ão lh".split(),
    "xx": "金 の 価 格 は 上".split(),
}


def make_labelled_rows(
    first_id: int, docs_per_language: int, n_words: int
) -> list[tuple]:
    languages = list(SYLLABLES) * docs_per_language
    return [
        (doc_id, generate_text(doc_id, n_words, SYLLABLES[language]), language)
        for doc_id, language in enumerate(languages, first_id)
    ]


def test_distinguishes_languages_within_a_family(spark, either_join):
    model = fit_language_model(
        make_documents_df(spark, make_labelled_rows(0, 40, 40)), examples_per_side=30
    )
    assert model.families == [["da", "no", "sv"], ["es", "pt"], ["xx"]]
    assert [len(weights) for weights in (model.between, *model.within)] == [3, 3, 1, 0]
    predictions = identify_language(
        make_documents_df(spark, make_labelled_rows(1000, 30, 12)), model
    ).collect()
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.98 * len(
        predictions
    )


def test_handles_edge_cases_and_scores_full_text(spark):
    mostly_swedish = generate_text(1, 500, SYLLABLES["es"]) + generate_text(
        2, 90_000, SYLLABLES["sv"]
    )
    rows = [
        *make_edge_case_texts(),
        (920, "12 + 3 = 15 €"),
        (921, mostly_swedish),
        (922, None, "da"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows + make_labelled_rows(0, 10, 30))
    )
    predictions = identify_language(docs, fit_language_model(docs)).collect()
    assert len(predictions) == len(rows) + 60 and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined_ids = {row.doc_id for row in predictions if row.lang_pred == "und"}
    assert undetermined_ids == {None, 901, 902, 903, 920, 922}
    assert [row.lang_pred for row in predictions if row.doc_id == 921] == ["sv"]


def test_handles_single_language_and_empty_training_sets(spark):
    docs = make_documents_df(spark, [(1, "some words", "en")])
    empty_docs = make_documents_df(spark, [])
    for training_docs, expected in ((docs, ("en", 1.0)), (empty_docs, ("und", 0.0))):
        model = fit_language_model(training_docs)
        assert collect_row_counts(
            identify_language(docs, model), "lang_pred", "score"
        ) == {expected: 1}
        assert identify_language(empty_docs, model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample, sample_dir):
    labels = dict(sample("documents", "doc_id", "lang"))
    predictions = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
