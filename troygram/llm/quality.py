"""Filter out low-quality documents using two fixed rules and boosted trees over text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troygram.llm.arrays import Ragged, objects, rolling_hashes, mix64, split_words
from troygram.llm.boosted_trees import GradientBoosting, TreeEnsemble
from troygram.llm.steps import batched_text_udf, flatten_structs

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Model features and their monotonic constraints on the score: -1 decreasing, 1 increasing, 0 none.
FEATURES = {
    "n_words": 0,
    "word_length": 0,
    "words_per_line": 0,
    "short_word_share": 0,
    "distinct_word_share": 0,
    "letter_share": 1,
    "digit_share": 0,
    "upper_case_share": -1,
    "symbol_share": -1,
    "exclamation_share": -1,
    "top_word_share": -1,
    "echoed_word_share": -1,
    "repeated_word_share": -1,
    "duplicate_line_share": -1,
}

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_exclamations": b"!",
    "n_digits": string.digits.encode(),
    "n_upper_case": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_continuation_bytes": bytes(range(0x80, 0xC0)),
}
_REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    boosting: GradientBoosting = GradientBoosting(),
) -> TreeEnsemble:
    """Fit trees to predict ``labels.quality`` (1 high, 0 low) on at most ``max_examples`` ids.

    Sampling is by a hash of ``doc_id``. Null ids, labels and texts are dropped, and the minimum
    label per id is used. With no training examples, the model rejects nothing.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(compute_text_statistics(texts))
        return Ragged.of_lengths(
            matrix.ravel(), np.full(len(matrix), len(FEATURES))
        ).to_lists()

    sample_df = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sample_df), "doc_id")
        .withColumn(
            "features", batched_text_udf(extract_features, "array<double>")("text")
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = Ragged.of_lists(examples["features"]).values.reshape(-1, len(FEATURES))
    return boosting.fit(
        matrix, examples["quality"].to_numpy() > 0, list(FEATURES.values())
    )


def evaluate_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Annotate each document with full-text statistics and the quality filter result.

    Words are delimited by ASCII whitespace; a null text has none. Adds ``n_words``, ``word_chars``
    (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
    one), ``n_repeat_words`` (words in 8-grams repeated within the text), ``base_failed``
    (under 20 words, or over 30% of them repeated), the model's ``quality_score``, and ``kept``.
    """
    scored_df = docs.select(
        F.struct("*").alias("doc"), _predict_quality(model, min_score).alias("verdict")
    )
    return flatten_structs(scored_df, "doc", "verdict")


def drop_low_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, unchanged."""
    return docs.where(_predict_quality(model, min_score)["kept"])


def _predict_quality(model: TreeEnsemble, min_score: float) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        counts = compute_text_statistics(texts)
        n_words = counts["n_words"]
        score = model.probability(_build_feature_matrix(counts))
        too_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
        fails_rules = (n_words < MIN_WORDS) | too_repetitive
        flags = {
            "base_failed": fails_rules,
            "kept": ~fails_rules & (score >= min_score),
        }
        columns = (
            {name: counts[name] for name in _REPORTED_STATISTICS}
            | flags
            | {"quality_score": score}
        )
        return pa.record_batch(columns).to_struct_array()

    count_fields = "".join(f"{name} long, " for name in _REPORTED_STATISTICS)
    schema = count_fields + "base_failed boolean, kept boolean, quality_score double"
    return batched_text_udf(score_texts, schema)("text")


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute character, word and line counts for each text."""
    data = Ragged.of_bytes(texts)
    words, n_words = split_words(data)
    row_idx = np.repeat(np.arange(len(data)), n_words)

    def count_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(data)).astype(np.int64)

    histograms = np.array([np.bincount(text, minlength=256) for text in data])
    counts = {
        name: histograms[:, list(members)].sum(axis=1)
        for name, members in _CHARACTER_CLASSES.items()
    }
    # Assign one id per distinct (text, word) pair, so ids are never shared across texts.
    word_ids = row_idx << 32 | words.to_binary().dictionary_encode().indices.to_numpy()
    distinct_ids, frequencies = np.unique(word_ids, return_counts=True)
    top_word_counts = np.zeros(len(data), np.int64)
    np.maximum.at(top_word_counts, distinct_ids >> 32, frequencies)
    lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in objects(data.to_binary())
    ]
    return counts | {
        "n_words": n_words,
        "word_chars": count_per_text(row_idx, words.lengths)
        - counts["n_continuation_bytes"],
        "n_short_words": count_per_text(row_idx[words.lengths <= 3]),
        "n_distinct_words": count_per_text(distinct_ids >> 32),
        "n_top_word": top_word_counts,
        "n_echoed_words": count_per_text(row_idx[1:][word_ids[1:] == word_ids[:-1]]),
        "n_repeat_words": count_per_text(row_idx[_mark_repeated_words(word_ids)]),
        "n_lines": np.array([len(doc_lines) for doc_lines in lines]),
        "n_dup_lines": np.array(
            [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines]
        ),
    }


def _mark_repeated_words(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated n-grams. An n-gram spanning two texts never matches."""
    hashes = rolling_hashes(mix64(word_ids), REPEAT_WINDOW)
    order = np.argsort(hashes)
    ties = np.flatnonzero(np.diff(hashes[order]) == 0)
    starts = order[np.concatenate([ties, ties + 1])]
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return is_repeated


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    words, chars, lines = (
        counts[name].clip(1) for name in ("n_words", "word_chars", "n_lines")
    )
    features = {
        "n_words": words,
        "word_length": chars / words,
        "words_per_line": words / lines,
        "short_word_share": counts["n_short_words"] / words,
        "distinct_word_share": counts["n_distinct_words"] / words,
        "letter_share": 1 - (counts["n_digits"] + counts["n_punctuation"]) / chars,
        "digit_share": counts["n_digits"] / chars,
        "upper_case_share": counts["n_upper_case"] / chars,
        "symbol_share": counts["n_symbols"] / chars,
        "exclamation_share": counts["n_exclamations"] / chars,
        "top_word_share": counts["n_top_word"] / words,
        "echoed_word_share": counts["n_echoed_words"] / words,
        "repeated_word_share": counts["n_repeat_words"] / words,
        "duplicate_line_share": counts["n_dup_lines"] / lines,
    }
    return np.column_stack([features[name] for name in FEATURES])
