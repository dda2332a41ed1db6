"""Document quality classifier: a linear SVM on binary n-gram features scaled by naive Bayes log-count ratios (NBSVM).

The model follows Wang and Manning, "Baselines and bigrams", 2012, and the solver follows Hsieh et al., "A dual
coordinate descent method for large-scale linear SVM", 2008.

There are two families of hashed features: word unigrams and bigrams, and word shape n-grams up to length four. A shape
encodes the classes of a word's first and last characters and whether it repeats the previous word. Shapes let signals
such as all-caps text, symbol noise and repeated words generalize to unseen words and languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    size,
    xxhash64,
)

from funnelworks.llm.corpus import select_doc_texts, limit_arrow_batch_bytes, map_texts
from funnelworks.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    run_starts,
    mix64,
    sorted_distinct,
    iter_text_chunks,
)
from funnelworks.sources.folders import materialise

_FAMILY_BITS = 19
_N_FEATURES = 2 << _FAMILY_BITS
_CALIBRATION_FOLDS = 3

# Character class of each byte: uppercase, digit, one class per ASCII punctuation mark, and lowercase for the rest.
_CHAR_CLASSES = (
    dict.fromkeys(ascii_uppercase, "A")
    | dict.fromkeys(digits, "0")
    | {char: char for char in punctuation}
)
_BYTE_CLASSES = np.array(
    [ord(_CHAR_CLASSES.get(chr(byte), "a")) for byte in range(256)], np.uint64
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and solver hyperparameters for training.

    Training uses a deterministic random sample of at most `max_examples` labelled documents, fewer if their total
    n-gram count exceeds `max_ngrams` (4 bytes each). `cost` is the SVM's C parameter, which trades hinge loss against
    regularization. The solver stops after `max_passes` passes, or once all projected gradients are within `tolerance`.
    """

    max_examples: int = 8_000
    max_ngrams: int = 12_000_000
    cost: float = 0.5
    max_passes: int = 15
    tolerance: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Linear model of the log-odds of good quality, with an `intercept` and hashed n-gram `weights` (4 MB total)."""

    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability of label 1 predicted from its full text alone.

        Null and empty texts get the same score, duplicate rows are each scored, and empty input produces empty output.
        """
        return select_doc_texts(docs).select(
            "doc_id", self._text_score(docs.sparkSession).alias("score")
        )

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows that score at least `min_score`, with all columns. Texts are read once and never shuffled."""
        return docs.filter("doc_id IS NOT NULL").filter(
            self._text_score(docs.sparkSession) >= min_score
        )

    def _text_score(self, spark: SparkSession) -> Column:
        limit_arrow_batch_bytes(spark)
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        intercept = self.intercept

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            margins = [
                broadcast_weights.value[ngrams] @ _normalize_features(ngrams)
                for chunk in iter_text_chunks([pa.record_batch({"text": texts})])
                for ngrams in extract_ngram_features(chunk["text"])
            ]
            return pa.array(_sigmoid(np.array(margins) + intercept))

        return score_texts(coalesce("text", lit("")))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the documents that have a `quality` of 0 or 1 in `labels`.

    Null, invalid and conflicting labels are ignored, as are labels without a matching document. Duplicate rows count
    once. With no examples every score is 0.5, and with a single class it is the smoothed class prior. Margins are
    calibrated to probabilities with Platt scaling, fitted on out-of-fold margins.
    """
    examples = _sample_training_examples(docs, labels, config)
    features = [ngrams.values.to_numpy() for ngrams in examples["ngrams"]]
    is_positive = examples["quality"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return QualityModel(
            np.zeros(_N_FEATURES, np.float32),
            float(np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))),
        )

    folds = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % _CALIBRATION_FOLDS
    )
    margins = np.zeros(len(features))
    for fold in range(_CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        weights, bias = _fit_margins(
            [features[row] for row in train_indices], is_positive[train_indices], config
        )
        for row in np.flatnonzero(folds == fold):
            margins[row] = (
                weights[features[row]] @ _normalize_features(features[row]) + bias
            )
    slope, offset = _platt_scaling(margins, is_positive)
    weights, bias = _fit_margins(features, is_positive, config)
    return QualityModel(
        (slope * weights).astype(np.float32), float(slope * bias + offset)
    )


def extract_ngram_features(texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted indices of each text's active features: word n-grams first, then shape n-grams."""
    words = TokenizedTexts(texts)
    word_hashes = words.hashes()
    is_repeat = ~(run_starts(word_hashes) | run_starts(words.rows))
    shape_hashes = mix64(
        _BYTE_CLASSES[words.first_bytes] << 16
        | _BYTE_CLASSES[words.last_bytes] << 8
        | is_repeat
    )
    keys = []
    for family, ngrams in enumerate(
        [words.ngrams(word_hashes, 2), words.ngrams(shape_hashes, 4)]
    ):
        offsets = (2 * words.rows + family) << _FAMILY_BITS
        keys += [
            offsets + ((hashes * GOLDEN_GAMMA) >> (64 - _FAMILY_BITS)).view(np.int64)
            for hashes in ngrams
        ]
    keys = sorted_distinct(np.concatenate(keys))
    split_indices = np.searchsorted(keys, np.arange(1, len(texts)) * _N_FEATURES)
    return np.split((keys & (_N_FEATURES - 1)).astype(np.int32), split_indices)


def log_count_ratios(features: list[np.ndarray], is_positive: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of positive to negative examples, or 0 for unseen features."""
    counts = np.zeros((2, _N_FEATURES))
    for ngrams, label in zip(features, is_positive):
        counts[int(label)][ngrams] += 1
    seen = counts.any(axis=0)
    likelihoods = (counts[:, seen] + 1) / (counts[:, seen] + 1).sum(
        axis=1, keepdims=True
    )
    ratios = np.zeros(_N_FEATURES)
    ratios[seen] = np.log(likelihoods[1] / likelihoods[0])
    return ratios


def fit_linear_svm(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    n_features: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on sparse (indices, values) rows by dual coordinate descent and return its weights and bias."""
    weights = np.zeros(n_features)
    bias = 0.0
    alphas = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(config.max_passes):
        max_violation = 0.0
        for row in rng.permutation(len(rows)):
            indices, values = rows[row]
            gradient = signed_labels[row] * (weights.take(indices) @ values + bias) - 1
            step = (
                min(max(alphas[row] - gradient / hessian_diag[row], 0), config.cost)
                - alphas[row]
            )
            if step:
                alphas[row] += step
                weights[indices] += step * signed_labels[row] * values
                bias += step * signed_labels[row]
                max_violation = max(max_violation, abs(gradient))
        if max_violation <= config.tolerance:
            break
    return weights, bias


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect a size-limited training sample with `quality` and `ngrams` columns, ordered by sampling key."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ngrams = pa.array(
                extract_ngram_features(chunk["text"]), pa.list_(pa.int32())
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "quality": chunk["quality"],
                    "ngrams": ngrams,
                }
            )

    texts = select_doc_texts(docs)
    sampling_key = xxhash64("doc_id")
    sample = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(sampling_key)
        .limit(config.max_examples)
    )
    sampled_texts = (
        texts.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
    )
    examples = materialise(
        map_texts(
            sampled_texts,
            featurize_batches,
            "doc_id bigint, quality double, ngrams array<int>",
        )
    )
    ids_within_budget = (
        examples.select(
            "doc_id",
            F.sum(size("ngrams")).over(Window.orderBy(sampling_key)).alias("n_so_far"),
        )
        .filter(col("n_so_far") <= config.max_ngrams)
        .select("doc_id")
    )
    return (
        examples.join(broadcast(ids_within_budget), "doc_id")
        .orderBy(sampling_key)
        .toArrow()
    )


def _normalize_features(ngrams: np.ndarray) -> np.ndarray:
    """Return a text's feature values, L2-normalized per family so that long and short texts are comparable."""
    n_word_features = np.searchsorted(ngrams, np.int32(1 << _FAMILY_BITS))
    counts = np.array([n_word_features, len(ngrams) - n_word_features])
    return np.repeat(np.maximum(counts, 1) ** -0.5, counts)


def _fit_margins(
    features: list[np.ndarray], is_positive: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit the SVM on features scaled by log-count ratios, and fold the scaling into the returned weights."""
    ratios = log_count_ratios(features, is_positive)
    rows = [
        (ngrams, (ratios[ngrams] * _normalize_features(ngrams)).astype(np.float32))
        for ngrams in features
    ]
    weights, bias = fit_linear_svm(
        rows, np.where(is_positive, 1.0, -1.0), _N_FEATURES, config
    )
    return weights * ratios, bias


def _platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the slope and offset that map margins to log-odds. A prior keeps them near 2 and 0 on small samples."""
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    prior = coefficients = np.array([2.0, 0.0])
    # Use an upper bound on the Hessian so that steps never overshoot.
    inverse_hessian = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    while True:
        step = inverse_hessian @ (
            inputs.T @ (is_positive - _sigmoid(inputs @ coefficients))
            + prior
            - coefficients
        )
        coefficients = coefficients + step
        if np.abs(step).max() < 1e-5:
            return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
