"""Filter out documents that are too short, repetitive, or mostly boilerplate.

A conditional random field (CRF) labels each line as content or boilerplate. It is weakly supervised and needs
no annotations: heuristics label the clear cases in a corpus sample, and the CRF learns from them to classify
ambiguous lines using their features and neighbours. A line's frequency across documents is deliberately not
a feature, because it would cause every copy of a good document to be dropped.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.batches import map_texts
from quarterlens.llm.crf import UNKNOWN, LinearChainCRF
from quarterlens.llm.text_counts import (
    TextCounts,
    count_lines,
    sum_by_text,
    count_repeated_words,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_CHAIN_LINES = 16
_PRIOR_PRECISION = 10.0

# Weight of each line feature before training. Positive weights favour content.
_PRIOR_WEIGHTS = {
    "constant": -0.5,
    "log of words": 1.0,
    "ends a sentence": 1.0,
    "repeats an earlier line": -4.0,
    "symbols per word": -8.0,
    "exclamations per word": -4.0,
    "capitals per letter": -5.0,
    "digits per character": -4.0,
    "echoes per word": -8.0,
}
PRIOR_MODEL = LinearChainCRF(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([[0.5, 0.0], [0.0, 0.5]])
)

_QUALITY_RESULT_SCHEMA = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,"
    " base_failed: boolean, kept: boolean, content_share: double, content_lines: array<boolean>>"
)


def fit_line_model(
    docs: DataFrame, max_train_chains: int = 2048, seed: int = 137
) -> LinearChainCRF:
    """Fit the CRF on a seeded sample of at most ``max_train_chains`` chains of up to 16 consecutive lines.

    Returns ``PRIOR_MODEL`` if the sample contains no lines.
    """

    def build_chains(texts: list[bytes]) -> list[list[bytes]]:
        line_stats, text_indices = count_lines(texts)
        lines_by_text = _split_by_text(
            np.column_stack(
                [_extract_line_features(line_stats), _assign_weak_labels(line_stats)]
            ),
            text_indices,
            len(texts),
        )
        return [
            [
                lines[start : start + _CHAIN_LINES].tobytes()
                for start in range(0, len(lines), _CHAIN_LINES)
            ]
            for lines in lines_by_text
        ]

    sampled_docs = docs.filter(
        f"pmod(xxhash64(doc_id, {seed}), {max(docs.count() // max_train_chains, 1)}) = 0"
    )
    distinct_chains = (
        sampled_docs.select(
            F.explode_outer(map_texts(build_chains, "array<binary>")).alias("chain")
        )
        .dropna()
        .distinct()
    )
    train_rows = (
        distinct_chains.orderBy(F.xxhash64("chain", F.lit(seed)))
        .limit(max_train_chains)
        .collect()
    )
    if not train_rows:
        return PRIOR_MODEL
    chains = [
        np.frombuffer(row.chain).reshape(-1, len(_PRIOR_WEIGHTS) + 1)
        for row in train_rows
    ]
    padded = np.stack(
        [np.pad(chain, ((0, _CHAIN_LINES - len(chain)), (0, 0))) for chain in chains]
    )
    return PRIOR_MODEL.refit(
        padded[..., :-1],
        padded[..., -1],
        np.array([*map(len, chains)]),
        _PRIOR_PRECISION,
    )


def evaluate_quality(
    docs: DataFrame, model: LinearChainCRF, min_content_share: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and ``kept`` flag.

    ``base_failed`` flags texts with fewer than 10 words, including null and empty texts, or with over 20% of
    their words in repeated 5-grams. Other texts are kept if at least ``min_content_share`` of their words are
    in content lines. ``content_lines`` has one label per line that contains a word. Rows are processed
    independently, without a shuffle, and other columns are ignored. Task memory usage is about 30 times the
    size of the task's longest text.
    """
    return docs.select(
        "doc_id", _quality_result_column(model, min_content_share).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, model: LinearChainCRF, min_content_share: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, unchanged."""
    return docs.filter(_quality_result_column(model, min_content_share)["kept"])


def _quality_result_column(model: LinearChainCRF, min_content_share: float) -> Column:
    def evaluate_batch(texts: list[bytes]) -> list[tuple]:
        line_stats, text_indices = count_lines(texts)
        labels = [
            np.array(model.decode(features), bool)
            for features in _split_by_text(
                _extract_line_features(line_stats), text_indices, len(texts)
            )
        ]
        totals = sum_by_text(line_stats, text_indices, len(texts))
        content_share = np.bincount(
            text_indices, line_stats.words * np.concatenate(labels), len(texts)
        ) / np.maximum(totals.words, 1)
        repeated_words = np.array(
            [count_repeated_words(text.split()) for text in texts]
        )
        base_failed = (totals.words < MIN_WORDS) | (
            100 * repeated_words > MAX_REPEAT_PERCENT * totals.words
        )
        passed = ~base_failed & (content_share >= min_content_share)
        columns = (
            totals.words,
            totals.word_chars,
            totals.symbols,
            totals.repeated_lines,
            repeated_words,
            base_failed,
            passed,
            content_share,
        )
        return list(zip(*(column.tolist() for column in columns), labels))

    return map_texts(evaluate_batch, _QUALITY_RESULT_SCHEMA)


def _extract_line_features(line_stats: TextCounts) -> np.ndarray:
    """Return a feature vector per line, in ``_PRIOR_WEIGHTS`` order. Sentence-initial capitals are not counted."""
    extra_capitals = np.maximum(line_stats.capitals - line_stats.stops - 1, 0)
    return np.column_stack(
        [
            line_stats.lines,
            np.log(np.minimum(line_stats.words, 50)),
            line_stats.finished_lines,
            line_stats.repeated_lines,
            np.minimum(line_stats.symbols / line_stats.words * 2, 1),
            np.minimum(line_stats.exclamations / line_stats.words, 1),
            extra_capitals
            / np.maximum(line_stats.capitals + line_stats.other_letters, 1),
            line_stats.digits / line_stats.word_chars,
            line_stats.echoes / line_stats.words,
        ]
    )


def _assign_weak_labels(line_stats: TextCounts) -> np.ndarray:
    """Label each line as content (1), boilerplate (0) or ``UNKNOWN`` using heuristics.

    Clean, complete sentences are content. Duplicate lines, short fragments, and lines dominated by symbols,
    exclamation marks, capitals, digits or repeated words are boilerplate.
    """
    (
        *_,
        symbol_ratio,
        exclamation_ratio,
        capital_ratio,
        digit_ratio,
        repetition_ratio,
    ) = _extract_line_features(line_stats).T
    noise = np.maximum.reduce(
        [symbol_ratio, exclamation_ratio, capital_ratio, digit_ratio, repetition_ratio]
    )
    is_boilerplate = (
        line_stats.repeated_lines
        | (noise > 0.6)
        | (line_stats.words <= 3) & ~line_stats.finished_lines
    )
    is_content = (line_stats.words >= 8) & line_stats.finished_lines & (noise < 0.1)
    return np.select([is_boilerplate, is_content], [0, 1], UNKNOWN)


def _split_by_text(
    lines: np.ndarray, text_indices: np.ndarray, text_count: int
) -> list[np.ndarray]:
    return np.split(lines, np.searchsorted(text_indices, np.arange(1, text_count)))
