"""Toxicity scoring with FTRL-Proximal logistic regression over hashed word n-grams and skip-grams.

FTRL (McMahan et al., KDD 2013) is an online algorithm with per-coordinate learning rates. Its L1 threshold
leaves nearly all weights at exactly zero, which keeps the model small. Training is data-parallel: each learner
processes one shard of the examples, and the learners' states are averaged after every epoch.

A text has hundreds of n-grams, but a single rare word may determine its label. To keep the other n-grams from
diluting that word's gradient, each is scaled by its log-count ratio between the classes (Wang and Manning,
ACL 2012). These scales are multiplied into the final weights, so they are not needed for scoring.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import aggregate_by
from quarterlens.llm.batches import map_texts, sigmoid, splitmix64
from quarterlens.llm.formulas import utf8
from quarterlens.llm.tables import num_partitions, checkpoint_and_free_shuffles

# Translation table that maps every non-alphanumeric ASCII byte to a space.
_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# Word offsets for each feature type: unigram, bigram and 1-skip bigram.
_GRAM_OFFSETS = ((0,), (0, 1), (0, 2))

_STATE_SLICES = 16
_BATCH_EXAMPLES = 4096

# One (feature indices, label) pair per text.
_Examples = Iterator[tuple[np.ndarray, int]]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and the FTRL update rule.

    Attributes:
        hash_bits: the model has 2 ** hash_bits coordinates, which bounds the data broadcast or collected.
        alpha, beta: the per-coordinate learning rate is alpha / (beta + sqrt(sum of squared gradients)).
        l1, l2: regularization strengths.
        prior_rows: pseudo-count added to each n-gram's class counts, so rare n-grams are not upweighted by chance.
        pair_value: scale of a two-word n-gram relative to a unigram with the same counts.
        max_train_rows: maximum number of labelled documents to use, selected by seeded sampling.
        task_rows: average number of examples per learner.
        epochs: number of rounds of training and state averaging.
        passes: number of passes a learner makes over each batch per epoch.
        seed: seed for sampling and ordering the examples.
    """

    hash_bits: int = 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    prior_rows: float = 8.0
    pair_value: float = 0.25
    max_train_rows: int = 50_000
    task_rows: int = 4096
    epochs: int = 3
    passes: int = 3
    seed: int = 137

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the FTRL accumulators ``z`` (adjusted gradients) and ``n`` (squared gradients)."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def values(self, counts: np.ndarray) -> np.ndarray:
        """Compute each feature's log-count ratio scale from its row of per-class example counts."""
        class_priors = (counts[0] + 1) / (counts[0].sum() + 2)
        scales = np.abs(
            np.diff(np.log(counts / class_priors + self.prior_rows))
        ).ravel()
        scales[len(scales) // 2 :] *= self.pair_value
        scales[0] = 1
        return scales

    def learn(
        self,
        state: np.ndarray,
        features: np.ndarray,
        label: int,
        scales: np.ndarray | float = 1.0,
    ) -> None:
        """Apply one example's FTRL update in place to ``state``, which has a ``(z, n)`` row per coordinate."""
        z, n = state.take(features, axis=0).T
        weights = self.weights(z, n)
        gradient = (sigmoid((weights * scales).sum()) - label) * scales
        updated_n = n + gradient**2
        state[features, 0] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[features, 1] = updated_n


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model, stored as its non-zero weights and their indices."""

    hash_bits: int
    coordinates: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on documents with a ``label`` of 0 or 1. An id with both labels is treated as 1.

    With no training examples, all weights are zero and every score is 0.5.
    """
    doc_hash = F.xxhash64("doc_id", F.lit(config.seed))
    deduplicated_labels = aggregate_by(
        labels.filter("label IN (0, 1)"), ["doc_id"], label="int(max(label))"
    )
    sample = checkpoint_and_free_shuffles(
        deduplicated_labels.orderBy(doc_hash).limit(config.max_train_rows)
    )
    examples = docs.selectExpr("doc_id", f"{utf8('text')} AS text").join(
        F.broadcast(sample), "doc_id"
    )
    sharded = examples.withColumn(
        "learner",
        F.pmod(doc_hash, F.lit(num_partitions(sample.count(), config.task_rows))),
    )
    examples = checkpoint_and_free_shuffles(
        sharded.repartition("learner").sortWithinPartitions("learner", doc_hash, "text")
    )

    scales = config.values(_class_counts(examples, config.hash_bits))
    state = _zero_sums(config.hash_bits)
    for _ in range(config.epochs):
        state = _run_epoch(examples, state, scales, config)
    weights = config.weights(*state.T) * scales
    return ToxicityModel(
        config.hash_bits, np.flatnonzero(weights), weights[weights != 0]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1.

    Each row is scored independently on its full text, and null text is treated as empty.
    Other columns are ignored, and empty input produces empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        {"coordinates": model.coordinates, "weights": model.weights}
    )
    hash_bits = model.hash_bits

    def score_batch(texts: list[bytes]) -> list[float]:
        params = model_bc.value
        if "table" not in params:
            params["table"] = np.bincount(
                params["coordinates"], params["weights"], 2**hash_bits
            )
        return [
            sigmoid(params["table"][hash_ngrams(text, hash_bits)].sum())
            for text in texts
        ]

    return docs.select("doc_id", map_texts(score_batch, "double").alias("score"))


def hash_ngrams(text: bytes, hash_bits: int) -> np.ndarray:
    """Return the sorted, distinct feature indices of a text's n-grams, always including 0 (the intercept).

    The lower half of the hash space is reserved for unigrams to avoid collisions with the far more numerous pairs.
    """
    words = (
        text.decode(errors="replace").lower().encode().translate(_SEPARATORS).split()
    )
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    index_arrays = [np.zeros(1, np.uint64)]
    for ngram_type, offsets in enumerate(_GRAM_OFFSETS, start=1):
        ngram_hashes = np.full(
            max(len(words) - offsets[-1], 0), ngram_type << 32, np.uint64
        )
        for offset in offsets:
            ngram_hashes = splitmix64(
                ngram_hashes ^ word_hashes[offset : offset + len(ngram_hashes)]
            )
        index_arrays.append(
            (ngram_hashes >> 65 - hash_bits) + (len(offsets) > 1) * 2 ** (hash_bits - 1)
        )
    indices = np.sort(np.concatenate(index_arrays).astype(np.int32))
    return indices[np.diff(indices, prepend=-1) > 0]


def _zero_sums(hash_bits: int) -> np.ndarray:
    return np.zeros((2**hash_bits, 2), np.float32)


def _class_counts(examples: DataFrame, hash_bits: int) -> np.ndarray:
    """Count the examples that contain each feature, separately for labels 0 and 1."""

    def count_shard(shard: _Examples) -> np.ndarray:
        counts = _zero_sums(hash_bits)
        for features, label in shard:
            counts[features, label] += 1
        return counts

    return _aggregate_learners(examples, hash_bits, count_shard, np.sum)


def _run_epoch(
    examples: DataFrame, state: np.ndarray, scales: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train each learner starting from ``state`` and return the average of their final states."""
    params_bc = examples.sparkSession.sparkContext.broadcast(
        {"state": state, "values": scales}
    )

    def train_shard(shard: _Examples) -> np.ndarray:
        local_state = params_bc.value["state"].copy()
        while batch := list(islice(shard, _BATCH_EXAMPLES)):
            for features, label in batch * config.passes:
                config.learn(
                    local_state,
                    features,
                    label,
                    params_bc.value["values"].take(features),
                )
        return local_state

    averaged_state = _aggregate_learners(
        examples, config.hash_bits, train_shard, np.mean
    )
    params_bc.destroy()
    return averaged_state


def _aggregate_learners(
    examples: DataFrame,
    hash_bits: int,
    map_fn: Callable[[_Examples], np.ndarray],
    reduce_fn: Callable[..., np.ndarray],
) -> np.ndarray:
    """Map each learner's shard to two sums per coordinate, then reduce each slice in a deterministic order."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["learner"], batch["text"], batch["label"])
        )
        for _, shard in groupby(rows, key=lambda row: row[0].as_py()):
            shard_sums = map_fn(
                (hash_ngrams(text.as_py(), hash_bits), label.as_py())
                for _, text, label in shard
            )
            slices = [
                part.tobytes() for part in np.array_split(shard_sums, _STATE_SLICES)
            ]
            yield pa.record_batch({"slice": np.arange(_STATE_SLICES), "sums": slices})

    def reduce_slice(slices: pa.Table) -> pa.Table:
        sums = [
            np.frombuffer(part, np.float32)
            for part in sorted(slices["sums"].to_pylist())
        ]
        return pa.table(
            {"slice": slices["slice"][:1], "sums": [reduce_fn(sums, axis=0).tobytes()]}
        )

    schema = "slice BIGINT, sums BINARY"
    slices = sorted(
        examples.mapInArrow(map_partition, schema)
        .groupBy("slice")
        .applyInArrow(reduce_slice, schema)
        .collect()
    )
    if not slices:
        return _zero_sums(hash_bits)
    return np.frombuffer(b"".join(row.sums for row in slices), np.float32).reshape(
        -1, 2
    )
