"""A text quality classifier trained with positive-unlabelled (PU) learning.

Each text is described by nine features that need no word list, and each feature is discretised into
four bins. The corpus therefore aggregates into at most 4^9 cells, and training needs only their
counts: it covers every document, while the data collected to the driver stays bounded at any corpus
size.

The class prior (the fraction of high-quality documents) is estimated from the purest region found
by a positive-versus-unlabelled classifier (best-bin estimation; Garg et al., 2021). One weight per
bin is then fitted by minimising the non-negative unbiased risk (Kiryo et al., 2017).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from blocktime.llm.arrays import (
    flatten_to_bytes,
    is_run_start,
    splitmix64,
    split_words,
    make_text_udf,
)
from blocktime.llm.corpus import text_or_empty
from blocktime.llm.descent import minimise_with_adam, sigmoid

DEFAULT_QUALITY_THRESHOLD = 0.3

# Lower edges of the second, third and fourth bin of each feature.
FEATURE_BIN_EDGES = {
    "words": (4, 16, 64),
    "characters_per_word": (3, 8, 12),
    "capitals_per_letter": (0.15, 0.3, 0.6),
    "digits_per_character": (0.05, 0.15, 0.4),
    "symbols_per_word": (0.1, 0.3, 0.6),
    "sentence_ends_per_word": (0.01, 0.3, 0.6),
    "words_per_line": (3, 6, 12),
    "stuttered_words": (0.1, 0.3, 0.6),
    "repeated_word_pairs": (0.2, 0.4, 0.7),
}

_NUM_BINS = 4
_NUM_PARAMETERS = 1 + _NUM_BINS * len(FEATURE_BIN_EDGES)
_LETTER, _CAPITAL, _DIGIT, _SYMBOL, _SENTENCE_END, _PAUSE, _NEWLINE, _UNCOUNTED = range(
    8
)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A logistic model with a bias and one weight per feature bin, plus the class prior."""

    weights: np.ndarray
    prior: float

    def score(self) -> Column:
        """Return the probability that the ``text`` as a whole is high quality."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(_one_hot_encode_cells(_compute_cell_ids(texts)) @ self.weights)
            )

        return make_text_udf(score_texts, "double")(text_or_empty())


def fit_quality_model(
    docs: DataFrame,
    positives: DataFrame,
    prior: float | None = None,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit a model on all ``docs``, labelling those whose ``doc_id`` is in ``positives`` positive.

    The positives should be a representative sample of the high-quality documents. ``prior``
    overrides the estimated class prior, and ``penalty`` is the weight decay, relative to one
    positive document. Duplicate ids in ``positives`` count once, and null ids never match. With no
    positive documents there is nothing to fit, and every text scores 0.5.
    """
    cell_id = make_text_udf(lambda texts: pa.array(_compute_cell_ids(texts)), "long")(
        text_or_empty()
    )
    positive_ids = positives.select("doc_id", lit(True).alias("trusted")).distinct()
    binned_docs = docs.select("doc_id", cell_id.alias("cell")).join(
        positive_ids, "doc_id", "left"
    )
    counts = binned_docs.groupBy("cell").agg(
        count("trusted").alias("p"), count("*").alias("u")
    )
    cell_ids, positive_counts, total_counts = (
        c.to_numpy() for c in counts.toArrow().sort_by("cell").columns
    )
    if not positive_counts.any():
        return QualityModel(np.zeros(_NUM_PARAMETERS), 0.5 if prior is None else prior)

    features = _one_hot_encode_cells(cell_ids)
    weight_decay = penalty / positive_counts.sum()
    if prior is None:
        prior = _estimate_prior(features, positive_counts, total_counts, weight_decay)
    positive_mass = prior * positive_counts / positive_counts.sum()
    total_mass = total_counts / total_counts.sum()
    return QualityModel(
        _minimise_risk(features, positive_mass, total_mass, weight_decay), prior
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``, else 0.

    A null text is scored as an empty string. Rows and other columns are preserved, and existing
    columns named ``score`` or ``predicted`` are overwritten.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, unchanged."""
    return docs.filter(model.score() >= threshold)


def _estimate_prior(
    features: np.ndarray,
    positive_counts: np.ndarray,
    total_counts: np.ndarray,
    weight_decay: float,
) -> float:
    """Estimate the class prior by best-bin estimation.

    In a region that contains only high-quality documents, the fraction of all documents equals the
    prior times the fraction of labelled positives.
    """
    positive_dist = positive_counts / positive_counts.sum()
    unlabelled_dist = total_counts / total_counts.sum()

    def gradient(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(features @ weights)
        return (
            unlabelled_dist * probs - positive_dist * (1 - probs)
        ) @ features + weight_decay * weights

    score_order = np.argsort(
        -features @ minimise_with_adam(gradient, np.zeros(_NUM_PARAMETERS)),
        kind="stable",
    )
    positive_cdf = np.cumsum(positive_dist[score_order]).clip(min=1e-12)
    unlabelled_cdf = np.cumsum(unlabelled_dist[score_order])
    # With 90% confidence, this bounds the error of both empirical CDFs over all regions at once.
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (positive_counts, total_counts)
    )
    best_idx = np.argmin((unlabelled_cdf + error_bound) / positive_cdf)
    return float(min(unlabelled_cdf[best_idx] / positive_cdf[best_idx], 1))


def _minimise_risk(
    features: np.ndarray,
    positive_mass: np.ndarray,
    total_mass: np.ndarray,
    weight_decay: float,
) -> np.ndarray:
    """Minimise the logistic risk on positives plus the risk on negatives, clamped at zero."""
    negative_mass = total_mass - positive_mass

    def gradient(weights: np.ndarray) -> np.ndarray:
        logits = features @ weights
        probs = sigmoid(logits)
        if negative_mass @ np.logaddexp(0, logits) < 0:
            # True risk is never negative, so this indicates overfitting. Undo it by gradient ascent.
            return -(negative_mass * probs) @ features + weight_decay * weights
        return (
            negative_mass * probs - positive_mass * (1 - probs)
        ) @ features + weight_decay * weights

    return minimise_with_adam(gradient, np.zeros(_NUM_PARAMETERS))


def _build_byte_class_table() -> np.ndarray:
    """Map each byte to a character class. A non-ASCII character counts as one lowercase letter."""
    byte_classes = np.full(256, _UNCOUNTED, np.uint8)
    byte_classes[0xC0:] = _LETTER
    for byte_class, characters in (
        (_LETTER, string.ascii_lowercase),
        (_CAPITAL, string.ascii_uppercase),
        (_DIGIT, string.digits),
        (_SYMBOL, string.punctuation),
        (_SENTENCE_END, ".!?"),
        (_PAUSE, ",;:'\"-()"),
        (_NEWLINE, "\n"),
    ):
        byte_classes[list(characters.encode())] = byte_class
    return byte_classes


def _extract_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_to_bytes(texts)
    histogram_idx = np.repeat(
        8 * np.arange(len(texts)), np.diff(offsets)
    ) + _build_byte_class_table().take(data)
    class_counts = np.bincount(histogram_idx, minlength=8 * len(texts)).reshape(-1, 8).T
    char_counts = class_counts[:_NEWLINE].sum(axis=0)

    _, word_ids, doc_idx = split_words(texts)
    word_counts = np.bincount(doc_idx, minlength=len(texts))
    is_same_doc = doc_idx[1:] == doc_idx[:-1]
    left_ids = word_ids[:-1][is_same_doc]
    right_ids = word_ids[1:][is_same_doc]
    doc_idx = doc_idx[1:][is_same_doc]
    consecutive_repeats = np.bincount(
        doc_idx[left_ids == right_ids], minlength=len(texts)
    )
    bigram_hashes = splitmix64(
        left_ids.astype(np.uint64) << 32 | right_ids.astype(np.uint64)
    )
    bigram_keys = np.sort(doc_idx << 40 | (bigram_hashes >> 24).astype(np.int64))
    bigram_repeats = np.bincount(
        bigram_keys[~is_run_start(bigram_keys)] >> 40, minlength=len(texts)
    )

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / denominator.clip(min=1)

    return {
        "words": word_counts,
        "characters_per_word": safe_divide(char_counts, word_counts),
        "capitals_per_letter": safe_divide(
            class_counts[_CAPITAL], class_counts[_CAPITAL] + class_counts[_LETTER]
        ),
        "digits_per_character": safe_divide(class_counts[_DIGIT], char_counts),
        "symbols_per_word": safe_divide(class_counts[_SYMBOL], word_counts),
        "sentence_ends_per_word": safe_divide(class_counts[_SENTENCE_END], word_counts),
        "words_per_line": safe_divide(word_counts, class_counts[_NEWLINE] + 1),
        "stuttered_words": safe_divide(consecutive_repeats, word_counts),
        "repeated_word_pairs": safe_divide(bigram_repeats, word_counts),
    }


def _compute_cell_ids(texts: pa.Array) -> np.ndarray:
    """Return each text's cell id: an integer whose base-4 digits are its feature bin indices."""
    features = _extract_features(texts)
    bin_indices = [
        np.digitize(features[name], edges) for name, edges in FEATURE_BIN_EDGES.items()
    ]
    return np.ravel_multi_index(bin_indices, [_NUM_BINS] * len(FEATURE_BIN_EDGES))


def _one_hot_encode_cells(cell_ids: np.ndarray) -> np.ndarray:
    """Return one row per cell, with a bias term followed by each feature's one-hot encoded bin."""
    bin_indices = np.unravel_index(cell_ids, [_NUM_BINS] * len(FEATURE_BIN_EDGES))
    return np.hstack(
        [
            np.ones((len(cell_ids), 1)),
            *(np.eye(_NUM_BINS)[bin_idx] for bin_idx in bin_indices),
        ]
    )
