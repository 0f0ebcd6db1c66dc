"""Train a quality model on labelled documents and score documents with it.

Random Fourier features approximate a Gaussian kernel over each text's statistics. Ridge regression
on them needs only sums over the rows, so every labelled document is used and the data collected to
the driver depends only on model size. Isotonic regression then calibrates ridge scores into
probabilities. It is fitted on out-of-fold scores, which are also used to select the ridge penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.text_statistics import STATISTICS, text_statistics
from castlake.llm.workers import make_row_udf
from castlake.runtime.scratch import materialize, save, scratch_scope

THRESHOLD = 0.3

_FOLDS = 4
_RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0)
_CALIBRATION_BINS = 1000
_ROWS_PER_BATCH = 4096

# Prevents a statistic with near-zero variance in the training data from dominating the distances.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Cosines of random projections, whose inner products approximate a Gaussian kernel."""

    center: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, center: np.ndarray, bandwidths: np.ndarray, feature_count: int, seed: int
    ):
        """Sample random features for the kernel exp(-|(x - y) / bandwidths|² / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(center), feature_count)) / bandwidths[:, None]
        )
        return cls(center, frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Map each row of statistics to features, appending an intercept column of ones."""
        angles = (statistics - self.center) @ self.frequencies + self.phases
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(angles)
        return np.column_stack([cosine_features, np.ones(len(statistics))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the monotonic calibration curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knot_scores: np.ndarray
    knot_probabilities: np.ndarray

    def score(self, text: str | None) -> float:
        """Return the probability that the text is labelled good, or zero if it has no words."""
        if not text or text.isspace():
            return 0.0
        [ridge_score] = self.features(np.array([text_statistics(text)])) @ self.weights
        return float(np.interp(ridge_score, self.knot_scores, self.knot_probabilities))


def fit_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    feature_count: int = 384,
    bandwidth: float = 5.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels_df``.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Null ids and null
    labels are ignored, and multiple labels for one id are averaged. With no labels, the model
    predicts 0.5 for every text that has words. Duplicate texts are assigned to the same fold.
    """
    spark = docs.sparkSession
    statistics_udf = make_row_udf(spark, text_statistics, "array<double>")
    fold = F.pmod(F.xxhash64("text"), F.lit(_FOLDS))
    stats_df = docs.select(
        "doc_id", fold.alias("fold"), statistics_udf("text").alias("statistics")
    )
    valid_labels_df = labels_df.select(
        "doc_id", F.col("quality").cast("double")
    ).dropna()
    columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]

    with scratch_scope(spark):
        targets_df = materialize(
            valid_labels_df.groupBy("doc_id").agg(F.avg("quality").alias("label"))
        )
        examples = save(
            stats_df.join(targets_df, "doc_id").select("fold", "statistics", "label"),
            center=F.array(
                *(F.coalesce(F.avg(column), F.lit(0.0)) for column in columns)
            ),
            spread=F.array(
                *(F.greatest(F.std(c), F.lit(_MIN_STDDEV)) for c in columns)
            ),
        )
        mean, stddev = (
            np.array(examples.metrics[name]) for name in ("center", "spread")
        )
        features = FourierFeatures.draw(mean, bandwidth * stddev, feature_count, seed)
        if not examples.count:
            return QualityModel(
                features, np.zeros(feature_count + 1), np.zeros(1), np.full(1, 0.5)
            )
        weights, fold_weights = _solve_ridge(_compute_moments(examples.rows, features))
        calibration_bins = _compute_calibration_bins(
            examples.rows, features, fold_weights
        )
    return QualityModel(features, weights, *isotonic_fit(*calibration_bins))


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    Scoring reads only ``text``, in full, and needs no shuffle. Null, empty and blank texts score 0.
    """
    # Mark the UDF nondeterministic so a downstream filter doesn't make Spark evaluate it twice.
    score_udf = make_row_udf(
        docs.sparkSession, model.score, "double"
    ).asNondeterministic()
    scored_df = docs.withColumn("score", score_udf("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def isotonic_fit(
    scores: np.ndarray, means: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on ascending scores. Return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for score, mean, count in zip(scores, means, counts):
        pool = count * np.array([score, mean, 1.0])
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, label_sums, sizes = np.array(pools).T
    return score_sums / sizes, (label_sums / sizes).clip(0, 1)


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple]:
    """Yield a partition's folds, features and labels in batches of bounded size."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            statistics = (
                rows["statistics"].flatten().to_numpy().reshape(rows.num_rows, -1)
            )
            yield rows["fold"].to_numpy(), features(statistics), rows[
                "label"
            ].to_numpy()


def _compute_moments(examples_df: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute each fold's Gram matrix of (features, label): both sides of the normal equations."""
    size = len(features.phases) + 2
    upper = np.triu_indices(size)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_FOLDS, size, size))
        for folds, inputs, labels in _iter_feature_batches(batches, features):
            augmented = np.column_stack([inputs, labels])
            for fold in range(_FOLDS):
                rows = augmented[folds == fold]
                sums[fold] += rows.T @ rows
        values = sums[:, upper[0], upper[1]].ravel()
        nonzero_indices = np.flatnonzero(values)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": values[nonzero_indices]}
        )

    partial_sums_df = examples_df.mapInArrow(
        aggregate_partition, "cell bigint, value double"
    )
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    packed = np.zeros((_FOLDS, len(upper[0])))
    packed.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    moments = np.zeros((_FOLDS, size, size))
    moments[:, upper[0], upper[1]] = moments[:, upper[1], upper[0]] = packed
    return moments


def _solve_ridge(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return full-data and leave-one-fold-out weights at the best cross-validated penalty."""
    total = moments.sum(axis=0)

    def solve(sums: np.ndarray, penalty: float) -> np.ndarray:
        return np.linalg.solve(
            sums[:-1, :-1] + penalty * np.eye(len(sums) - 1), sums[:-1, -1]
        )

    def compute_cv_error(penalty: float) -> float:
        residual_coefs = (np.append(weights, -1) for weights in fold_weights[penalty])
        return sum(coefs @ fold @ coefs for coefs, fold in zip(residual_coefs, moments))

    fold_weights = {
        p: np.array([solve(total - fold, p) for fold in moments])
        for p in _RIDGE_PENALTIES
    }
    best_penalty = min(_RIDGE_PENALTIES, key=compute_cv_error)
    return solve(total, best_penalty), fold_weights[best_penalty]


def _compute_calibration_bins(
    examples_df: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> np.ndarray:
    """Return the mean score, mean label and example count for each bin of out-of-fold scores."""

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for folds, inputs, labels in _iter_feature_batches(batches, features):
            scores = np.einsum("ij,ij->i", inputs, fold_weights[folds])
            yield pa.record_batch({"score": scores.clip(-1, 2), "label": labels})

    bins_df = (
        examples_df.mapInArrow(score_out_of_fold, "score double, label double")
        .groupBy(F.floor(F.col("score") * _CALIBRATION_BINS).alias("step"))
        .agg(F.avg("score"), F.avg("label"), F.count("*"))
    )
    return np.array(sorted(bins_df.drop("step").collect())).T
