"""Score document quality with regularised quadratic discriminant analysis (QDA) on text features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from spokewise.functions.values import deterministic_uniform
from spokewise.llm.batches import sum_over_batches, sanitized_text, with_arrow_columns
from spokewise.llm.documents import pack_documents
from spokewise.llm.words import split_words
from spokewise.operators.joins import lookup
from spokewise.runtime import materialize

THRESHOLD = 0.3

WORD_KINDS = {
    "capital_words": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "symbol_words": r"[#*$%&|<>!{}\[\]=^~\\]",
    "lone_marks": r"^[^\pL\pN]*$",
    "sentence_ends": r"[.?]$",
}
FEATURE_NAMES = [
    "words",
    "word_length",
    *WORD_KINDS,
    "stutters",
    "repeated_words",
    "repeated_triples",
]

# Additive smoothing: ratios assume this many extra ordinary words, so short texts do not produce extreme values.
SMOOTHING_WORDS = 4
ORDINARY_WORD_BYTES = 5


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitening`` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(cholesky_factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary QDA model with one Gaussian each for the features of ``poor`` and ``good`` documents."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, ridge: float
    ) -> "QualityModel":
        """Fit from each class's sum of ``x x^T``, where ``x`` is a document's feature vector with a 1 appended.

        Each class covariance is shrunk by ``pooling`` towards the pooled covariance, then by ``ridge`` towards the
        diagonal of the overall variances. If either class has no examples, both get the same distribution and the
        score equals the prior.
        """
        counts = moments[:, -1, -1]
        sums = moments[:, -1, :-1]
        products = moments[:, :-1, :-1]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(
                *(
                    Gaussian.of(np.zeros(sums.shape[1]), np.eye(sums.shape[1]), prior)
                    for prior in priors
                )
            )
        means = sums / counts[:, None]
        scatter_matrices = products - sums[:, :, None] * means[:, None, :]
        pooled_covariance = scatter_matrices.sum(axis=0) / counts.sum()
        variances = products.sum(axis=0).diagonal() / counts.sum() - np.square(
            sums.sum(axis=0) / counts.sum()
        )
        shrunk_covariances = (1 - pooling) * scatter_matrices / counts[
            :, None, None
        ] + pooling * pooled_covariance
        covariances = (1 - ridge) * shrunk_covariances + np.diag(
            ridge * variances + 1e-6
        )
        return cls(*map(Gaussian.of, means, covariances, priors))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the ``good`` class for each row of features."""
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.3,
    ridge: float = 0.05,
    max_labels: int = 500_000,
) -> QualityModel:
    """Train on documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``. Features use only ``text``.

    Null labels and ids with conflicting labels are ignored. Labels are downsampled by id hash to at most roughly
    ``max_labels``, so they can be joined without shuffling the corpus. Tasks return only partial sums.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    consistent_labels = materialize(
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    sampled_labels = consistent_labels.filter(
        deterministic_uniform(0, "doc_id") * consistent_labels.count() < max_labels
    )
    examples = lookup(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"], "inner"
    )
    schema = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    features = with_arrow_columns(
        examples,
        lambda texts: list(extract_text_features(texts).T),
        schema,
        sanitized_text(),
    )

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.column_stack(
            [*(batch[name] for name in FEATURE_NAMES), np.ones(len(batch))]
        )
        rows_by_class = (rows[batch["quality"].to_numpy() == label] for label in (0, 1))
        return np.array([class_rows.T @ class_rows for class_rows in rows_by_class])

    dim = len(FEATURE_NAMES) + 1
    moments = sum_over_batches(
        materialize(features.select("quality", *FEATURE_NAMES)),
        compute_moments,
        (2, dim, dim),
    )
    return QualityModel.from_moments(moments, pooling, ridge)


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for the full ``text``, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Texts with no words, including null texts, have no meaningful features and score 0.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        has_words = np.asarray(pc.match_substring_regex(texts, r"[^ \t-\r]"))
        return [model.score(extract_text_features(texts)) * has_words]

    scored = with_arrow_columns(docs, score_batch, "score double", sanitized_text())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return (
        with_quality(pack_documents(docs, "text"), model, threshold)
        .filter("predicted = 1")
        .select("doc.*")
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` values per text.

    Sizes get a log transform and ratios an arcsine square root transform, to make them closer to Gaussian.
    """
    words = split_words(texts, fold_case=False)
    text_idx = words.owners()
    word_ids = words.ids.astype(np.uint64)
    vocabulary = words.vocabulary.view(pa.string())
    kind_masks = (
        np.asarray(pc.match_substring_regex(vocabulary, pattern))
        for pattern in WORD_KINDS.values()
    )
    counts = [words.sum_by_text(mask[words.ids]) for mask in kind_masks]

    def count_adjacent_duplicates(
        values: np.ndarray, group_idx: np.ndarray
    ) -> np.ndarray:
        is_duplicate = (values[1:] == values[:-1]) & (group_idx[1:] == group_idx[:-1])
        return np.bincount(group_idx[1:][is_duplicate], minlength=len(texts))

    def count_duplicates(values: np.ndarray, group_idx: np.ndarray) -> np.ndarray:
        groups = np.split(values, np.searchsorted(group_idx, np.arange(1, len(texts))))
        return count_adjacent_duplicates(
            np.concatenate([np.sort(group) for group in groups]), group_idx
        )

    in_same_text = text_idx[2:] == text_idx[:-2]
    trigrams = (word_ids[:-2] << 42 ^ word_ids[1:-1] << 21 ^ word_ids[2:])[in_same_text]
    counts.append(count_adjacent_duplicates(word_ids, text_idx))
    counts.append(count_duplicates(word_ids, text_idx))
    counts.append(count_duplicates(trigrams, text_idx[2:][in_same_text]))

    smoothed_totals = words.counts + SMOOTHING_WORDS
    mean_word_length = (
        words.sum_by_text(words.ends - words.starts)
        + ORDINARY_WORD_BYTES * SMOOTHING_WORDS
    ) / smoothed_totals
    return np.column_stack(
        [
            np.log(smoothed_totals),
            np.log(mean_word_length),
            *np.arcsin(np.sqrt(np.array(counts) / smoothed_totals)),
        ]
    )
