"""Test the quality and toxicity classifiers for held-out accuracy and label leakage."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import row_multiset, rows
from tillstar.llm import queries, text_cnn, toxicity
from tillstar.llm.quality import train_quality_model
from tillstar.llm.training import TrainingSample, held_out, get_valid_labels

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
CLASSIFIERS = [
    (queries.document_quality, "quality"),
    (queries.document_toxicity, "toxic"),
]


@pytest.mark.parametrize(("query", "label"), CLASSIFIERS)
def test_held_out_accuracy(spark, data_root, query, label):
    sf_dir = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = query(spark, sf_dir).join(labels, "doc_id").toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored.doc_id
    ]
    holdout = scored[scored.held_out]
    is_correct = holdout.predicted == holdout[label]
    assert is_correct.mean() >= 0.98
    assert is_correct.groupby(holdout[label]).mean().min() >= 0.9


@pytest.mark.parametrize(("query", "label"), CLASSIFIERS)
def test_scores_ignore_held_out_labels_and_other_columns(
    spark, data_root, tmp_path, query, label
):
    sf_dir = str(data_root / "sf0.001")
    flipped_label = F.when(held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").withColumn(
        label, flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").repartition(3)
    docs.withColumns({"lang": F.lit("x"), "source": F.lit("y")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_scores, modified_scores = (
        dict(rows(query(spark, path), "doc_id", "score")) for path in (sf_dir, tmp_path)
    )
    assert original_scores == pytest.approx(modified_scores)


@pytest.mark.parametrize(
    "known", [[], [(3, 1, 0), (4, 0, 1), (0, 0, 0), (1, None, None), (None, 1, 1)]]
)
def test_handles_edge_case_rows_and_sparse_labels(spark, known):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "x", "x"], [*range(6), 3, None])
    )
    labels = table(spark, known, LABEL_SCHEMA)
    model = toxicity.train_toxicity_model(docs, labels)
    thresholds = toxicity.calibrate_thresholds(docs, labels, model)
    for score_fn in (
        train_quality_model(docs, labels).score,
        lambda df: toxicity.flag_toxic(df, model, thresholds),
    ):
        scored = rows(score_fn(docs), "text", "score")
        score_by_text = dict(scored)
        assert len(scored) == 8 and len(set(scored)) == len(score_by_text)
        assert score_by_text[None] == score_by_text[""]
        assert all(0 <= score <= 1 for score in score_by_text.values())
        assert score_fn(documents(spark, [])).isEmpty()


def test_training_sample_is_bounded_and_uses_only_valid_labels(spark):
    docs = documents(
        spark, [f"text {n:03}" for n in range(100)] + ["text 005"], [*range(100), 5]
    )
    records = [(n, n % 2, 0) for n in range(50)] + [
        (0, 1, 0),
        (1, 1, 0),
        (60, 7, 0),
        (61, None, 0),
    ]
    labels = get_valid_labels(table(spark, records, LABEL_SCHEMA), "quality")
    full_sample = TrainingSample.draw(docs, labels, 1000, 1000, seed=0)
    assert sorted(zip(full_sample.texts.to_pylist(), full_sample.labels)) == [
        (f"text {n:03}", n % 2) for n in range(1, 50)
    ]
    assert len(TrainingSample.draw(docs, labels, 7, 1000, seed=0).labels) == 7
    assert len(TrainingSample.draw(docs, labels, 1000, 39, seed=0).labels) == 4


@pytest.fixture(scope="module")
def network() -> text_cnn.TextCnn:
    texts = [
        f"{generate_text(n, 20)} {'Zorkhead!' * (n % 4 == 0)} {generate_text(-n, 20)}"
        for n in range(200)
    ]
    sample = TrainingSample(pa.array(texts), (np.arange(200) % 4 == 0).astype(int))
    return text_cnn.TextCnn.fit(sample, np.random.default_rng(0))


def test_detects_single_toxic_word_at_end_of_long_text(network):
    clean_text = generate_text(999, 50_000)
    clean_score, toxic_score = network.probabilities(
        pa.array([clean_text, f"{clean_text} “zorkhead”"])
    )
    assert clean_score < 0.5 < toxic_score


def test_scores_are_independent_of_batching(network, monkeypatch):
    texts = pa.array([generate_text(n, n) + " zorkhead" * (n % 2) for n in range(30)])
    unbatched_scores = [network.probabilities(texts[n : n + 1])[0] for n in range(30)]
    monkeypatch.setattr(text_cnn, "_WORDS_PER_STEP", 7)
    assert network.probabilities(texts) == pytest.approx(unbatched_scores, abs=1e-6)


class StubScoringModel:
    """Stub model that parses each text as a float and returns it as the score."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return texts.cast(pa.float64()).to_numpy()


def test_calibrates_threshold_per_language(spark):
    scores = {"en": ("0.1", "0.9"), "de": ("0.05", "0.31"), None: ("0.69", "0.95")}
    cases = [(lang, toxic) for lang in scores for toxic in (0, 1)] * 100
    records = [
        (n, scores[lang][toxic], lang, "web", 4)
        for n, (lang, toxic) in enumerate(cases)
    ]
    labels = table(
        spark, [(n, 1, toxic) for n, (_, toxic) in enumerate(cases)], LABEL_SCHEMA
    )
    docs = table(spark, records, DOCUMENT_SCHEMA)

    thresholds = toxicity.calibrate_thresholds(docs, labels, StubScoringModel())
    assert dict(rows(thresholds)) == {"en": 0.5, "de": 0.3, None: 0.7}
    flagged_df = toxicity.flag_toxic(docs, StubScoringModel(), thresholds).join(
        labels, "doc_id"
    )
    assert set(row_multiset(flagged_df, "rejected", "toxic")) == {(False, 0), (True, 1)}
    unseen_lang_df = table(spark, [(1, "0.5", "fr", "web", 3)], DOCUMENT_SCHEMA)
    assert rows(
        toxicity.flag_toxic(unseen_lang_df, StubScoringModel(), thresholds), "rejected"
    ) == [(True,)]
