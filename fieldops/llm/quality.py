"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) over document statistics.

Each class is modelled as a Gaussian over transformed statistics. Its covariance is shrunk toward the pooled
covariance and toward the identity, with both shrinkage parameters chosen by cross-validation. The score is the
posterior from the difference of the two log densities, whose Cholesky factors are precomputed at fit time.
"""

import itertools
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    to_list_array,
)
from fieldops.llm.examples import (
    NUM_FOLDS,
    MAX_EXAMPLES,
    collect_examples,
    held_out,
    sample_labelled_examples,
    sigmoid,
)
from fieldops.llm.rows import row_struct
from fieldops.llm.tables import read_documents, read_labels
from fieldops.llm.tasks import map_column
from fieldops.llm.words import slice_by_bytes, split_words

QUALITY_THRESHOLD = 0.5
POOLING_GRID = (0.0, 0.01, 0.1, 0.5)
RIDGE_GRID = (0.001, 0.01, 0.03, 0.1, 0.3)

# Language-independent word patterns. The fraction of words matching each one is a feature.
WORD_PATTERNS = {
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "bare_symbol": r"^[^\p{L}\p{N}]+$",
    "symbol_run": r"[^\p{L}\p{N}\p{M}]{2}",
    "sentence_end": r"[\p{L}\p{N}][.?!]$",
    "short": r"^\p{L}{1,3}$",
}
STATISTICS = (
    *WORD_PATTERNS,
    "stuttered",
    "repeated",
    "commonest",
    "words",
    "word_length",
)
# Pseudocount of plain words added to each text, to smooth the ratios of very short texts.
_PRIOR_WORDS = 5


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    vocabulary, codes, offsets = split_words(texts)
    word_counts = np.diff(offsets)
    row_indices = offsets_to_row_indices(offsets)
    masks = (
        np.asarray(pc.match_substring_regex(vocabulary, pattern))
        for pattern in WORD_PATTERNS.values()
    )
    counts = [row_sums(mask[codes], offsets) for mask in masks]

    row_word_keys = row_indices << 32 | codes
    counts.append(
        word_counts
        - np.bincount(
            row_indices[run_offsets(row_word_keys)[:-1]], minlength=len(texts)
        )
    )
    runs = run_offsets(np.sort(row_word_keys))
    counts.append(
        word_counts - np.bincount(row_indices[runs[:-1]], minlength=len(texts))
    )
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, row_indices[runs[:-1]], np.diff(runs) - 1)

    ratios = (
        np.column_stack([*counts, max_repeats]) / (word_counts + _PRIOR_WORDS)[:, None]
    )
    char_counts = row_sums(np.asarray(pc.utf8_length(vocabulary))[codes], offsets)
    mean_word_length = (char_counts + 5 * _PRIOR_WORDS) / (word_counts + _PRIOR_WORDS)
    return np.column_stack(
        [
            np.arcsin(np.sqrt(ratios)),
            np.log1p(np.log1p(word_counts)),
            np.log(mean_word_length),
        ]
    )


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per full text, with ratios arcsine-transformed and sizes log-transformed."""
    return np.concatenate(
        [_compute_batch_statistics(texts[chunk]) for chunk in slice_by_bytes(texts)]
    )


class _Gaussian(NamedTuple):
    """``whitening`` is the inverse Cholesky factor; ``log_weight`` is the log prior minus half the log determinant."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square(
            np.einsum("ij,kj->ik", features - self.mean, self.whitening)
        ).sum(axis=1)
        return self.log_weight - squared_mahalanobis / 2


class Discriminant(NamedTuple):
    bad: _Gaussian
    good: _Gaussian

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, pooling: float, ridge: float
    ) -> Self:
        """Fit one Gaussian per class. If either class has no examples, fall back to the smoothed priors."""
        classes = [features[labels == label] for label in (0, 1)]
        identity = np.eye(features.shape[1])
        log_priors = [
            np.log((len(samples) + 1) / (len(features) + 2)) for samples in classes
        ]
        if not all(map(len, classes)):
            return cls(
                *(
                    _Gaussian(np.zeros(len(identity)), 0 * identity, log_prior)
                    for log_prior in log_priors
                )
            )

        covariances = [np.cov(samples.T, bias=True) for samples in classes]
        pooled = np.average(covariances, axis=0, weights=list(map(len, classes)))
        # Shrinkage target: the identity scaled by feature variance, with a floor for constant features.
        target = identity * (features.var(axis=0) + 1e-3)

        def fit_gaussian(
            samples: np.ndarray, covariance: np.ndarray, log_prior: float
        ) -> _Gaussian:
            factor = np.linalg.cholesky(
                (1 - ridge) * ((1 - pooling) * covariance + pooling * pooled)
                + ridge * target
            )
            return _Gaussian(
                samples.mean(axis=0),
                np.linalg.inv(factor),
                log_prior - np.log(factor.diagonal()).sum(),
            )

        return cls(*map(fit_gaussian, classes, covariances, log_priors))

    @classmethod
    def tune(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Grid-search the shrinkage parameters and fit with those that minimise the cross-validated Brier score."""
        folds = [
            np.arange(len(features)) % NUM_FOLDS == fold for fold in range(NUM_FOLDS)
        ]

        def brier_score(shrinkage: tuple[float, float]) -> float:
            fold_models = (
                (cls.fit(features[~fold], labels[~fold], *shrinkage), fold)
                for fold in folds
            )
            return sum(
                np.square(model.scores(features[fold]) - labels[fold]).sum()
                for model, fold in fold_models
            )

        return cls.fit(
            features,
            labels,
            *min(itertools.product(POOLING_GRID, RIDGE_GRID), key=brier_score)
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.good.log_density(features) - self.bad.log_density(features))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> Discriminant:
    """Train the classifier on at most ``max_examples`` labelled documents; see :func:`sample_labelled_examples`.

    With no labels, every score is 0.5. With only one class, every score is the smoothed class prior.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            compute_document_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * len(STATISTICS),
        )

    statistics = map_column(
        docs.sparkSession, extract_features, "text", "array<double>"
    ).alias("statistics")
    examples = collect_examples(
        sample_labelled_examples(docs, labels, label, max_examples).select(
            "draw", "label", statistics
        )
    )
    features = from_list_array(examples["statistics"])[0].reshape(-1, len(STATISTICS))
    return Discriminant.tune(features, np.asarray(examples["label"]))


def score_quality(
    docs: DataFrame, model: Discriminant, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is high quality, and ``predicted``. Requires no shuffle.

    Texts are never truncated. Null text is scored as empty text, whose ratios are all 0. Identical texts get
    identical scores, the threshold is inclusive, and empty input gives empty output. Other columns pass
    through unchanged, including nulls; existing columns with the output names are overwritten.
    """
    spark = docs.sparkSession
    score = map_column(
        spark,
        lambda texts: pa.array(model.scores(compute_document_statistics(texts))),
        "text",
        "double",
    )
    scored_df = docs.withColumn("score", score)
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: Discriminant, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_quality` classifies as high quality, preserving all input columns."""
    scored_df = score_quality(docs.select("text", row_struct()), model, threshold)
    return scored_df.where("predicted = 1").select("row.*")


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels for evaluation."""
    docs = read_documents(spark, input_dir)
    model = fit_quality(docs, read_labels(spark, input_dir).where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out(), "score", "predicted")
