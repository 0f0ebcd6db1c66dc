"""Regression of film attributes on target-encoded categorical features (the ``clue`` column).

A feature's effect is the smoothed mean deviation of its training films from the global mean. A
prediction is the global mean plus a weighted sum of the film's average effect per feature type.
The weights are fit by ridge regression on leave-one-out effects to avoid target leakage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.functions.scalar import coalesce_default
from castlake.learning.evidence import SMOOTHING, is_of_kind, with_clue_values
from castlake.operators.skew import skew_join
from castlake.runtime.folders import Folder
from castlake.runtime.scratch import materialize, save
from castlake.sources.commits import CommitLog

_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class FeatureEffectModel:
    """Fitted ``means`` by target, ``weights`` by feature type and ``effects`` by feature."""

    means: Mapping[str, float]
    weights: Mapping[str, float]
    effects: DataFrame

    @staticmethod
    def fit(
        labels_df: DataFrame,
        features_df: DataFrame,
        feature_types: Sequence[str],
        default: float = 0.0,
    ) -> FeatureEffectModel:
        """Fit each ``labels_df`` column except ``film_id``; with no rows, predict ``default``."""
        targets = [name for name in labels_df.columns if name != "film_id"]
        saved_labels = save(
            labels_df,
            means=F.array(*map(F.avg, targets)),
            spread=sum(F.max(name) - F.min(name) for name in targets),
        )
        averages = (
            saved_labels.metrics["means"]
            if saved_labels.count
            else [default] * len(targets)
        )
        means = dict(zip(targets, averages))
        training_df = materialize(skew_join(features_df, saved_labels.rows, "film_id"))
        totals_df = materialize(
            training_df.groupBy("clue").agg(
                F.count("*").alias("films"),
                *(F.sum(name).alias(f"{name}_sum") for name in targets),
            )
        )

        # Raw values and sums compress much better, so mean-center them after the shuffles.
        centered_values = {name: F.col(name) - means[name] for name in targets}
        centered_sums = {
            f"{t}_sum": F.col(f"{t}_sum") - F.col("films") * means[t] for t in targets
        }
        weights = dict.fromkeys(feature_types, 0.0)
        if saved_labels.metrics["spread"]:
            centered_df = with_clue_values(
                training_df, totals_df, features_df
            ).withColumns(centered_values | centered_sums)
            weights = _fit_weights(centered_df, targets, feature_types)
        effects = [
            (centered_sums[f"{t}_sum"] / (F.col("films") + SMOOTHING)).alias(t)
            for t in targets
        ]
        return FeatureEffectModel(means, weights, totals_df.select("clue", *effects))

    def predict(self, films: DataFrame, features_df: DataFrame) -> DataFrame:
        """Add one column per target to ``films``. Features unseen in training have zero effect."""
        film_features_df = materialize(
            skew_join(features_df, films.select("film_id"), "film_id", "left_semi")
        )
        offsets = [
            sum(
                weight
                * _mean_for_feature_type(feature_type, coalesce_default(target, 0.0))
                for feature_type, weight in self.weights.items()
            ).alias(target)
            for target in self.means
        ]
        film_effects_df = with_clue_values(film_features_df, self.effects, features_df)
        return films.join(
            film_effects_df.groupBy("film_id").agg(*offsets), "film_id", "left"
        ).withColumns(
            {
                name: mean + coalesce_default(name, 0.0)
                for name, mean in self.means.items()
            }
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, replacing any existing model."""
        log = CommitLog(Folder(self.effects.sparkSession, path))
        with log.replacing(means=self.means, weights=self.weights) as folder:
            self.effects.write.parquet(folder.path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> FeatureEffectModel:
        log = CommitLog(Folder(spark, path))
        commit = log.latest()
        if commit is None:
            raise FileNotFoundError(f"no model is stored in {path}")
        effects_df = spark.read.parquet(log.path(commit["folder"]))
        return FeatureEffectModel(commit["means"], commit["weights"], effects_df)


def _fit_weights(
    training_df: DataFrame, targets: Sequence[str], feature_types: Sequence[str]
) -> dict[str, float]:
    """Regress all targets jointly on mean effects by feature type, one row per film and target."""
    samples = []
    for target in targets:
        leave_one_out_effect = (F.col(f"{target}_sum") - F.col(target)) / (
            F.col("films") - 1 + SMOOTHING
        )
        features = [
            _mean_for_feature_type(name, leave_one_out_effect).alias(name)
            for name in feature_types
        ]
        samples.append(F.struct(F.max(target).alias("label"), *features))
    samples_df = (
        training_df.groupBy("film_id")
        .agg(F.array(*samples).alias("cases"))
        .select(F.inline("cases"))
    )
    # With so few features, the normal equations need only one small aggregation in the same pass.
    products = [
        F.avg(F.col(a) * F.col(b))
        for a in feature_types
        for b in (*feature_types, "label")
    ]
    moments = np.reshape(
        list(samples_df.agg(*products).first()), (len(feature_types), -1)
    )
    weights = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(feature_types)), moments[:, -1]
    )
    return dict(zip(feature_types, weights.tolist()))


def _mean_for_feature_type(feature_type: str, value: Column) -> Column:
    return coalesce_default(F.avg(F.when(is_of_kind(feature_type), value)), 0.0)
