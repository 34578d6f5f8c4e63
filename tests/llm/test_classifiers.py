"""Test the quality and toxicity classifiers against reference formulas and held-out labels."""

import math
import random
import re
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest

from quarterlens.llm import discriminant, jobs, toxicity
from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows, random_text, write_corpus
from tests.support import collect_column, read_rows, collect_records

LABELS_SCHEMA = "doc_id BIGINT, label INT"
JOBS = [(jobs.score_quality, "quality", 0.7), (jobs.score_toxicity, "toxic", 0.3)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def toxicity_scores(docs, labels, **options):
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels, toxicity.TrainingConfig(**options))
    )


@pytest.mark.parametrize(("job", "label", "threshold"), JOBS)
def test_classifies_held_out_documents_accurately(spark, sample, job, label, threshold):
    data_dir = Path(sample).with_name("sf0.1")
    rows = {row["doc_id"]: row for row in collect_records(job(spark, str(data_dir)))}
    assert len(rows) == spark.read.parquet(str(data_dir / "documents.parquet")).count()
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in rows.items())
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= threshold)
        for row in rows.values()
    )
    held_out = [
        row
        for row in read_rows(data_dir / "labels.parquet")
        if is_held_out(row["doc_id"])
    ]
    y_true, y_pred = np.array(
        [(row[label], rows[row["doc_id"]]["predicted"]) for row in held_out]
    ).T
    assert (y_true == y_pred).mean() > 0.96
    assert min(y_pred[y_true == 1].mean(), 1 - y_pred[y_true == 0].mean()) > 0.85


@pytest.mark.parametrize("job", [job for job, *_ in JOBS])
def test_scores_are_independent_of_source_and_held_out_labels(
    spark, tmp_path_factory, job
):
    rng = random.Random(5)
    texts = [random_text(rng, 30) + " ##" * (n % 2) for n in range(80)]

    def compute_scores(flip_held_out, source):
        labels = [
            (n, *[n % 2 ^ (flip_held_out and is_held_out(n))] * 2) for n in range(80)
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            [(*row, source) for row in enumerate(texts)],
            labels,
        )
        return collect_column(job(spark, data_dir), "score", "doc_id")

    assert compute_scores(False, "a") == pytest.approx(compute_scores(True, None))


def test_quality_scores_match_regularized_gaussian_posterior(frame):
    rng = random.Random(9)
    texts = [random_text(rng, rng.randint(5, 90)) for _ in range(150)]
    labels = np.array([n % 3 > 0 for n in range(150)])
    features = np.array(discriminant.text_statistics([text.encode() for text in texts]))
    class_covariances = np.array(
        [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    )
    densities = []
    for label, pooled in enumerate(
        0.6 * class_covariances + 0.4 * class_covariances.mean(axis=0)
    ):
        covariance = 0.8 * pooled + np.diag(0.2 * pooled.diagonal() + 1e-4)
        centered = features - features[labels == label].mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(covariance), centered
        )
        densities.append(
            ((labels == label).sum() + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    docs = frame("doc_id BIGINT, text STRING", enumerate(texts))
    scores_df = discriminant.score_quality(
        docs,
        frame(LABELS_SCHEMA, enumerate(map(int, labels))),
        pooling=0.4,
        shrinkage=0.2,
    )
    assert collect_column(scores_df, "score", "doc_id") == pytest.approx(
        densities[1] / sum(densities), abs=1e-6
    )


def test_ftrl_updates_match_published_formula():
    rng = random.Random(10)
    config = toxicity.TrainingConfig(alpha=0.5, beta=1.0, l1=0.7, l2=0.2)
    state = np.zeros((6, 2))
    z = [0.0] * 6
    n = [0.0] * 6
    for _ in range(200):
        features = rng.sample(range(6), 3)
        label = int(0 in features)
        inverse_rates = {i: (1 + math.sqrt(n[i])) / 0.5 + 0.2 for i in features}
        w = {
            i: (
                0
                if abs(z[i]) <= 0.7
                else -(z[i] - math.copysign(0.7, z[i])) / inverse_rates[i]
            )
            for i in features
        }
        g = 1 / (1 + math.exp(-sum(w.values()))) - label
        for i in features:
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / 0.5 * w[i]
            n[i] += g * g
        config.learn(state, np.array(features), label)
    assert state.T.ravel().tolist() == pytest.approx(z + n)


def test_distributed_training_learns_trailing_skip_gram_with_sparse_weights(frame):
    # Both classes contain the same synthetic words; only their order differs.
    rng = random.Random(11)
    texts = [
        f"{random_text(rng, 30)} "
        + ("Blorp {} snarf" if n % 2 else "snarf {} BLORP").format(n)
        for n in range(1200)
    ]
    docs = frame(
        "doc_id BIGINT, text STRING",
        enumerate([*texts, random_text(rng, 20_000) + " blorp, new snarf!"]),
    )
    labels = frame(LABELS_SCHEMA, [(n, n % 2) for n in range(1000)])
    model = toxicity.fit_toxicity(
        docs, labels, toxicity.TrainingConfig(task_rows=300, max_train_rows=900)
    )
    scores = collect_column(toxicity.score_toxicity(docs, model), "score", "doc_id")
    assert [score > 0.5 for score in scores[1000:]] == [False, True] * 100 + [True]
    assert len(model.weights) < 100


@pytest.mark.parametrize("score", [discriminant.score_quality, toxicity_scores])
def test_edge_case_documents_and_labels_produce_valid_scores(
    frame, odd_docs, no_docs, score
):
    labels = frame(
        LABELS_SCHEMA,
        [(1, 1), (1, 1), (3, 0), (7, 0), (6, None), (None, 1), (9, 1), (99, 0)],
    )
    scored = collect_records(score(odd_docs, labels))
    scores_by_id = {row["doc_id"]: row["score"] for row in scored}
    assert len(scored) == len(edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in scored
    )
    assert (scores_by_id[1], scores_by_id[3]) == pytest.approx(
        (scores_by_id[2], scores_by_id[4])
    )
    assert collect_column(
        score(odd_docs, frame(LABELS_SCHEMA, [])), "score"
    ) == pytest.approx([0.5] * len(edge_case_rows()))
    assert score(no_docs, labels).collect() == []


def test_single_class_quality_score_equals_smoothed_prior(frame):
    docs = frame(
        DOCUMENTS_SCHEMA, [(1, "One.", None), (2, "Two words.", None), (3, None, None)]
    )
    scores_df = discriminant.score_quality(docs, frame(LABELS_SCHEMA, [(1, 1), (2, 1)]))
    assert collect_column(scores_df, "score") == pytest.approx([0.75] * 3)


def test_toxicity_scores_match_reference_ftrl_on_unhashed_ngrams(frame):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return {
            (),
            *zip(words),
            *zip(words, words[1:]),
            *((a, None, b) for a, b in zip(words, words[2:])),
        }

    def compute_weight(z: float, n: float) -> float:
        return (
            0.0 if abs(z) <= 0.4 else (math.copysign(0.4, z) - z) / (1 + math.sqrt(n))
        )

    @cache
    def feature_value(ngram: tuple) -> float:
        ngram_labels = [
            label for text, label in zip(texts, labels) if ngram in extract_ngrams(text)
        ]
        clean, toxic = (
            ngram_labels.count(label) * (len(labels) + 2) / (labels.count(label) + 1)
            + 8
            for label in (0, 1)
        )
        return (
            abs(math.log(toxic / clean)) * (1 if len(ngram) == 1 else 0.25)
            if ngram
            else 1
        )

    def score(state: dict, text: str) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(*state.get(ngram, (0, 0))) * feature_value(ngram)
                    for ngram in extract_ngrams(text)
                )
            )
        )

    rng = random.Random(9)
    texts = [
        " ".join(
            rng.choices(["Rude,", "kind", "not", "été!", "very"], k=rng.randint(0, 7))
        )
        for _ in range(60)
    ]
    labels = [int("Rude, very" in text) for text in texts]
    docs = frame(
        DOCUMENTS_SCHEMA, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    training_order, state = (
        sorted(docs.selectExpr("xxhash64(doc_id, 137)", "doc_id").collect()),
        {},
    )
    for _ in range(2):
        task_states = [defaultdict(lambda: (0, 0), state) for _ in range(3)]
        for doc_hash, doc_id in training_order * 3:
            task_state = task_states[doc_hash % 3]
            error = score(task_state, texts[doc_id]) - labels[doc_id]
            for ngram in extract_ngrams(texts[doc_id]):
                (z, n), gradient = task_state[ngram], error * feature_value(ngram)
                task_state[ngram] = (
                    z
                    + gradient
                    - (math.sqrt(n + gradient**2) - math.sqrt(n))
                    * compute_weight(z, n),
                    n + gradient**2,
                )
        state = {
            ngram: np.mean([task_state[ngram] for task_state in task_states], axis=0)
            for ngram in set().union(*task_states)
        }

    scores_df = toxicity_scores(
        docs,
        frame(LABELS_SCHEMA, enumerate(labels)),
        l1=0.4,
        task_rows=20,
        epochs=2,
        passes=3,
    )
    assert collect_column(scores_df, "score", "doc_id") == pytest.approx(
        [score(state, text) for text in texts], abs=1e-4
    )
