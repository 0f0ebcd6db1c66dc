"""Tests for the quality classifier. All low-quality texts are synthetic."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from castlake.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    isotonic_fit,
    with_quality,
)
from castlake.llm.queries import quality_scores
from castlake.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    are_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, run_sql, table

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXTS = [
    generate_text(n, 60, 3) if n % 3 else generate_text(n).upper().replace(" ", "!! ")
    for n in range(90)
]
QUALITY_LABELS = [(n, int(n % 3 > 0)) for n in range(90)]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(np.ones(3), bandwidths, 40_000, seed=0)(points)[
        :, :-1
    ]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_pools_are_weighted_means():
    scores, means = isotonic_fit(
        [0, 1, 2, 3, 4], [0.1, 0.6, 0.8, 0.1, 0.9], [1, 1, 1, 2, 5]
    )
    assert (scores.tolist(), means.tolist()) == (
        [0, 2.25, 4],
        pytest.approx([0.1, 0.4, 0.9]),
    )


@settings(max_examples=300)
@given(st.none() | st.text())
def test_text_statistics_are_always_finite(text):
    values = text_statistics(text)
    assert len(values) == len(STATISTICS) and np.isfinite(values).all()


def test_distributed_fit_solves_global_ridge_regression(spark):
    model = fit_quality_model(
        create_documents_df(spark, TEXTS).repartition(7),
        table(spark, LABELS_SCHEMA, QUALITY_LABELS),
    )
    features = model.features(np.array([text_statistics(text) for text in TEXTS]))
    gradient = features.T @ (np.array(QUALITY_LABELS)[:, 1] - features @ model.weights)
    penalty = gradient[-1] / model.weights[-1]
    assert penalty > 0 and gradient == pytest.approx(penalty * model.weights, abs=1e-8)


def test_handles_edge_case_rows_and_labels_and_preserves_extra_columns(spark):
    edge_case_rows = [
        (None, TEXTS[1]),
        (100, None),
        (101, ""),
        (102, " \n"),
        (1, TEXTS[1]),
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            DOCUMENT_SCHEMA,
            [*enumerate(TEXTS), *edge_case_rows, (103, generate_text(7, 100, 2000))],
        )
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [*QUALITY_LABELS, (None, 0), (1, None), (2, 1), (4, 0), (999, 1)],
    )
    result = with_quality(
        docs, fit_quality_model(docs, with_conflicting_columns(labels_df))
    ).collect()
    assert len(result) == 96 and are_conflicting_columns_preserved(result)
    scores = {row.doc_id: row.score for row in result}
    assert scores[100] == scores[101] == scores[102] == 0 and scores[None] == scores[1]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    assert [(n, int(scores[n] >= 0.3)) for n in range(90)] == QUALITY_LABELS


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1), ([(0, 0), (1, 0)], 0)]
)
def test_insufficient_labels_yield_constant_score(spark, labels, score):
    docs = create_documents_df(spark, TEXTS[:4])
    model = fit_quality_model(docs, table(spark, LABELS_SCHEMA, labels))
    assert rows(with_quality(docs, model).select("score")) == [(score,)] * 4
    assert with_quality(create_documents_df(spark, []), model).isEmpty()


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    result = sorted(quality_scores(spark, medium_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    true_labels = dict(rows(run_sql(medium_dir, "SELECT doc_id, quality FROM labels")))
    holdout_rows = [row for row in result if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in holdout_rows])
        >= 0.95
    )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in holdout_rows])
        <= 0.04
    )

    docs, labels_df = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flip_mask = F.col("doc_id").isin([row.doc_id for row in holdout_rows]).cast("int")
    flipped_labels_df = labels_df.withColumn(
        "quality", F.col("quality").bitwiseXOR(flip_mask)
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    retrained_result = sorted(quality_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in retrained_result] == pytest.approx(
        [row.score for row in result], abs=1e-6
    )
