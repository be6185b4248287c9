"""Hierarchical language identification: predict the family, then the language within it.

Each stage uses one-vs-one voting among linear support vector machines (SVMs) over hashed byte
n-grams. A classifier trained on only two related languages can use all its weights to distinguish
them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troygram.llm.arrays import Ragged, objects
from troygram.llm.boosted_trees import logistic
from troygram.llm.steps import (
    join_materialized,
    cache_per_worker,
    materialize_with_cleanup,
    batched_text_udf,
    flatten_structs,
)

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 13
_MAX_NGRAM_LENGTH = 4
_COUNT_BATCH_SIZE = 2**18
_SCORE_BATCH_SIZE = 256
_MAX_EPOCHS = 40
# Scales margins before the logistic function: a text on a classifier's margin scores about 0.95.
_MARGIN_SCALE = 3.0
# Lowercases ASCII letters, maps other ASCII bytes to spaces and leaves non-ASCII bytes unchanged.
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with the between-family and within-family SVM weights.

    Weight matrices have one row per class pair, in ``itertools.combinations`` order.
    """

    families: Sequence[Sequence[str]]
    between: np.ndarray
    within: Sequence[np.ndarray]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's language and the product of its family and language confidences."""
        predicted_families, scores = _vote_one_vs_one(
            features, self.between, len(self.families)
        )
        languages = np.empty(len(features), object)
        for family in np.unique(predicted_families):
            family_languages = self.families[family]
            mask = predicted_families == family
            predictions, confidence = _vote_one_vs_one(
                features[mask], self.within[family], len(family_languages)
            )
            languages[mask] = np.array(family_languages, object)[predictions]
            scores[mask] *= confidence
        return languages, scores


def fit_language_model(
    docs: DataFrame,
    examples_per_side: int = 400,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    penalty: float = 1.0,
) -> LanguageModel:
    """Train a model using only ``text`` and ``lang``, with one task per binary classifier.

    Each classifier uses at most ``examples_per_side`` distinct texts per class, sampled by hash,
    plus an excerpt of a few words from each so that it generalizes to short texts. Rows with no
    language label or no letters are dropped.
    """
    examples = materialize_with_cleanup(
        _sample_examples(docs, examples_per_side), "language-examples"
    )
    family_by_language = {
        code: (True, name) for name, codes in families.items() for code in codes
    }
    languages_by_family = {}
    for (language,) in sorted(examples.select("lang").distinct().collect()):
        languages_by_family.setdefault(
            family_by_language.get(language, (False, language)), []
        ).append(language)
    groups = list(languages_by_family.values())

    class_sets = [groups, *([[language] for language in group] for group in groups)]
    class_pairs = [list(combinations(classes, 2)) for classes in class_sets]
    assignments = [
        (classifier_id, language, label, -(-examples_per_side // len(class_languages)))
        for classifier_id, pair in enumerate(
            pair for pairs in class_pairs for pair in pairs
        )
        for class_languages, label in zip(pair, (1, -1))
        for language in class_languages
    ]

    def train_classifier(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), ("sign", "ascending")])
        weights = _train_svm(rows["text"], rows["sign"].to_numpy(), penalty)
        return pa.table(
            {"machine": rows["machine"][:1], "weights": [weights.tobytes()]}
        )

    training_plan = docs.sparkSession.createDataFrame(
        assignments, "machine int, lang string, sign int, quota int"
    )
    classifiers = (
        examples.join(training_plan, "lang")
        .where(F.col("rank") <= F.col("quota"))
        .groupBy("machine")
        .applyInArrow(train_classifier, "machine int, weights binary")
        .toArrow()
        .sort_by("machine")
    )
    weights = Ragged.of_bytes(classifiers["weights"], np.float32).values.reshape(
        -1, 2**_FEATURE_BITS
    )
    between, *within = np.split(
        weights, np.cumsum([len(pairs) for pairs in class_pairs])[:-1]
    )
    return LanguageModel(groups, between, within)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based on each document's full text.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    model had no training data.
    """
    get_model = cache_per_worker(
        docs.sparkSession, LanguageModel, model.families, model.between, model.within
    )

    def predict(texts: pa.Array) -> pa.Array:
        text_bytes = objects(Ragged.of_bytes(texts).to_binary())
        results = []
        for start in range(0, len(text_bytes), _SCORE_BATCH_SIZE):
            columns = get_model().predict(
                _ngram_features(text_bytes[start : start + _SCORE_BATCH_SIZE])
            )
            results.append(pa.StructArray.from_arrays(columns, ["lang_pred", "score"]))
        return pa.concat_arrays(results)

    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model.families:
        model_prediction = batched_text_udf(predict, "lang_pred string, score double")(
            "text"
        )
        prediction = F.when(F.col("text").rlike(r"\p{L}"), model_prediction).otherwise(
            prediction
        )
    return flatten_structs(
        docs.select(F.struct("*").alias("doc"), prediction.alias("guess")),
        "doc",
        "guess",
    )


def _sample_examples(docs: DataFrame, max_per_language: int) -> DataFrame:
    """Sample distinct texts with their per-language ``rank``. Only hashes are ranked, not texts."""
    labelled_docs = docs.where(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).select(F.col("lang").cast("string"), F.xxhash64("text").alias("draw"), "text")
    text_hashes = materialize_with_cleanup(
        labelled_docs.select("lang", "draw").distinct(), "language-draws"
    )
    language_counts = materialize_with_cleanup(
        text_hashes.groupBy("lang").count(), "language-sizes"
    )
    # Hashes are uniformly distributed, so only the smallest need ranking for a frequent language.
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    sampled_hashes = (
        join_materialized(text_hashes, language_counts, "lang")
        .where(expected_rank <= 2 * max_per_language + 50)
        .drop("count")
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("rank") <= max_per_language)
    )
    return join_materialized(
        labelled_docs,
        materialize_with_cleanup(sampled_hashes, "drawn-texts"),
        ["lang", "draw"],
        "inner",
    ).distinct()


def _ngram_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return the L2-normalized square roots of hashed byte n-gram counts, for n from 2 to 4."""
    counts = np.zeros((len(texts), 2**_FEATURE_BITS), np.float32)
    for row, text in zip(counts, texts):
        normalized = np.frombuffer(
            b" %b " % b" ".join(text.translate(_BYTE_NORMALIZATION_TABLE).split()),
            np.uint8,
        )
        for start in range(0, len(normalized), _COUNT_BATCH_SIZE):
            batch = normalized[
                start : start + _COUNT_BATCH_SIZE + _MAX_NGRAM_LENGTH - 1
            ]
            codes, ngrams = batch.astype(np.uint32), []
            for shift in range(1, _MAX_NGRAM_LENGTH):
                codes = codes[:-1] << 8 | batch[shift:]
                ngrams.append(codes[:_COUNT_BATCH_SIZE])
            buckets = np.concatenate(ngrams) * np.uint32(0x9E3779B1) >> (
                32 - _FEATURE_BITS
            )
            row += np.bincount(buckets, minlength=len(row))
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True), out=counts)


def _train_svm(
    texts: pa.ChunkedArray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit linear SVM weights with hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    rng, examples = np.random.default_rng(0), []
    for text in objects(texts.cast(pa.binary())):
        words = text.split()
        start = rng.integers(len(words))
        examples += [text, b" ".join(words[start : start + rng.integers(1, 9)])]
    features = _ngram_features(examples)
    labels = np.repeat(labels, 2).astype(np.float32)

    hessian = features @ features.T * np.outer(labels, labels)
    duals = np.zeros(len(labels), np.float32)
    residuals = np.ones(len(labels), np.float32)
    for _ in range(_MAX_EPOCHS):
        previous_duals = duals.copy()
        for index in rng.permutation(len(labels)):
            if step := min(
                max(residuals[index], -duals[index]), penalty - duals[index]
            ):
                duals[index] += step
                residuals -= step * hessian[index]
        if np.abs(duals - previous_duals).max() < 1e-3:
            break
    return (duals * labels) @ features


def _vote_one_vs_one(
    features: np.ndarray, weights: np.ndarray, n_classes: int
) -> tuple[np.ndarray, ...]:
    """Return the class with the most pairwise votes for each row, and its confidence.

    Confidence comes from the class's smallest pairwise margin and is also used to break ties.
    """
    if n_classes == 1:
        return np.zeros(len(features), np.int64), np.ones(len(features))
    margins = (features @ weights.T).astype(np.float64)
    pairwise_margins = np.full((len(features), n_classes, n_classes), np.inf)
    first, second = np.triu_indices(n_classes, 1)
    pairwise_margins[:, first, second], pairwise_margins[:, second, first] = (
        margins,
        -margins,
    )
    confidence = logistic(_MARGIN_SCALE * pairwise_margins.min(axis=2))
    predictions = ((pairwise_margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
    return predictions, confidence[np.arange(len(features)), predictions]
