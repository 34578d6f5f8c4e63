"""Deduplicate exact substrings across documents using prefix doubling over the corpus's suffixes.

Each round sorts positions by (rank, next rank) and reranks them, doubling the prefix length that a rank
represents, until the prefix is unique to its document or reaches the length threshold. This builds a suffix
array only to the required depth, and equal ranks guarantee equal strings rather than just equal hashes.

One row per byte would take about 40 times the corpus size. The ``anchors`` module therefore first prunes
positions that cannot repeat. Of identical stretches (candidate byte ranges), only the first is sorted; its
duplicates are removed in full.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, identifier, aggregate_by
from quarterlens.llm.anchors import SegmentReducer, reduce_segments
from quarterlens.llm.formulas import utf8
from quarterlens.llm.tables import (
    num_partitions,
    checkpoint_and_free_shuffles,
    with_group_min_max,
)
from quarterlens.operators.skew import salted_left_join

# Number of leading bytes of each suffix used to compute the initial ranks.
_SEED_BYTES = 16

_CLEANED_SCHEMA = (
    "struct<kept: binary, removed: array<struct<start: bigint, end: bigint>>>"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    task_bytes: int = 4 << 20,
    task_stretches: int = 16_384,
    fan_out: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs in a document with a smaller id.

    Adds or replaces ``removed``, the merged spans as ``start`` and exclusive ``end`` UTF-8 byte offsets, and
    ``kept``, the remaining bytes, which may be split mid-character. Matches are computed on the original input
    and never cross document boundaries. Null text is treated as empty. Rows with the same id count as one
    document: they are not deduplicated against each other and have the same spans removed. Rows with a null id
    are left intact and cause no removals. Empty input produces empty output. ``task_bytes``, ``task_stretches``
    and ``fan_out`` control task size and do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    segments = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "0L AS start", f"{utf8('text')} AS data"
    )
    segments = segments.filter(f"doc_id IS NOT NULL AND length(data) >= {min_bytes}")
    coarse = reduce_segments(
        segments,
        SegmentReducer(
            min_bytes, task_bytes, fan_out, gram=max(min_bytes // 2 - 1, 1), stride=4
        ),
    )
    candidates = coarse.filter("data IS NOT NULL")
    fine = reduce_segments(
        candidates,
        SegmentReducer(
            min_bytes, task_bytes, fan_out, gram=max(min_bytes * 4 // 5, 1), stride=1
        ),
    )

    duplicates = (
        coarse.unionByName(fine)
        .filter("data IS NULL")
        .select("doc_id", "start", "length")
    )
    spans = duplicates.unionByName(
        _find_repeated_windows(
            fine.filter("data IS NOT NULL"), min_bytes, task_stretches
        )
    )
    spans = checkpoint_and_free_shuffles(
        aggregate_by(
            spans, ["doc_id"], spans="collect_list(shiftleft(start, 32) + length)"
        )
    )

    passthrough_columns = [
        f"document.{identifier(name)}" for name in docs.drop("kept", "removed").columns
    ]
    docs_with_spans = docs.selectExpr("doc_id", "struct(*) AS document").join(
        spans, "doc_id", "left"
    )
    cleaned = F.arrow_udf(_remove_spans, _CLEANED_SCHEMA)(
        F.expr(utf8("document.text")), F.expr("coalesce(spans, array())")
    )
    return docs_with_spans.withColumn("cleaned", cleaned).selectExpr(
        *passthrough_columns, "cleaned.kept", "cleaned.removed"
    )


def _find_repeated_windows(
    stretches: DataFrame, min_bytes: int, task_stretches: int
) -> DataFrame:
    """Return the ``min_bytes``-long windows in ``stretches`` that also occur in an earlier document.

    Only stretches with the same anchor can match, so they are partitioned by anchor once and all sorts run
    within partitions. Skewed anchors, with too many stretches for one task, are salted and shuffled instead.
    """
    # Periodic text can keep the same anchor over a long range, so split stretches into at most ``min_bytes`` windows each.
    chunks = with_sql_columns(
        stretches,
        skipped=f"explode(sequence(0, length(data) - {min_bytes}, {min_bytes}))",
    )
    chunks = with_sql_columns(
        chunks,
        start="start + skipped",
        data=f"substring(data, skipped + 1, {2 * min_bytes - 1})",
    )
    anchor_stats = aggregate_by(
        chunks,
        ["anchor"],
        crowded=f"count(*) > {task_stretches}",
        shared="min(doc_id) < max(doc_id)",
    )
    candidates = salted_left_join(
        chunks,
        checkpoint_and_free_shuffles(anchor_stats.filter("shared")),
        ["anchor"],
        "struct(doc_id, start)",
    ).filter("shared")
    candidates = checkpoint_and_free_shuffles(
        with_sql_columns(candidates, stretch="monotonically_increasing_id()").drop(
            "length", "shared", "skipped"
        )
    )

    matches = stretches.selectExpr("doc_id", "start").limit(0)
    for is_skewed, row_count in candidates.groupBy("crowded").count().collect():
        subset = candidates.filter(f"crowded = {is_skewed}")
        partitioned = subset.repartition(
            num_partitions(row_count, task_stretches),
            "stretch" if is_skewed else "anchor",
        )
        matches = matches.unionByName(
            double_prefixes(partitioned, min_bytes, "stretch" if is_skewed else None)
        )
    return with_sql_columns(matches, length=f"{min_bytes}L")


def double_prefixes(
    stretches: DataFrame, min_bytes: int, salt_by: str | None
) -> DataFrame:
    """Return ``doc_id`` and ``start`` of each ``min_bytes``-long substring also in an earlier document's stretches.

    ``place`` uniquely identifies a position. A rank is the smallest ``place`` among positions with the same prefix.
    """
    seed_length = min(_SEED_BYTES, min_bytes)
    steps = []
    while seed_length + sum(steps) < min_bytes:
        steps.append(
            min(seed_length + sum(steps), min_bytes - seed_length - sum(steps))
        )

    offsets = stretches.selectExpr(
        "*", f"explode({_needed_offsets(min_bytes, steps)}) AS offset"
    )
    half_length = seed_length // 2
    rank_pairs = offsets.selectExpr(
        "anchor",
        "stretch",
        "doc_id",
        "start + offset AS start",
        f"stretch * {2 * min_bytes} + offset AS place",
        f"substring(data, offset + 1, {half_length}) AS rank",
        f"substring(data, offset + {half_length + 1}, {seed_length - half_length}) AS next_rank",
    )
    # Putting the anchor first improves memory locality during sorts.
    group_keys = ["anchor", "rank", "next_rank"]
    for step in steps:
        aggregations = {
            "head": (F.min, "place"),
            "first_doc": (F.min, "doc_id"),
            "last_doc": (F.max, "doc_id"),
        }
        ranked = with_group_min_max(
            rank_pairs, group_keys, salt_by, **aggregations
        ).filter("first_doc < last_doc")
        ranked = ranked.selectExpr(
            "anchor", "stretch", "doc_id", "start", "place", "head AS rank"
        )
        lead_window = (
            f"OVER (PARTITION BY stretch, anchor ORDER BY start % {step}, start)"
        )
        paired = with_sql_columns(
            ranked,
            next_rank=f"lead(rank) {lead_window}",
            next_start=f"lead(start) {lead_window}",
        )
        rank_pairs = paired.filter(f"next_start = start + {step}").drop("next_start")
    ranked = with_group_min_max(
        rank_pairs, group_keys, salt_by, first_doc=(F.min, "doc_id")
    )
    return ranked.filter("first_doc < doc_id").select("doc_id", "start")


def _needed_offsets(min_bytes: int, steps: Sequence[int]) -> str:
    """Build SQL for the offsets in a stretch whose initial ranks contribute to some window's final rank."""
    shifts = {0}
    for step in steps:
        shifts |= {shift + step for shift in shifts}
    offset_ranges = ", ".join(
        f"sequence({shift}, length(data) - {min_bytes - shift})"
        for shift in sorted(shifts)
    )
    return f"array_distinct(concat({offset_ranges}))"


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them. Spans are encoded as ``(start << 32) + length``."""
    cleaned_texts, removed_spans = [], []
    for text, packed_spans in zip(texts, spans):
        text, packed_spans = text.as_py(), np.sort(packed_spans.values.to_numpy())
        packed_spans = packed_spans[packed_spans >> 32 < len(text)]
        starts = packed_spans >> 32
        running_max_end = np.minimum(
            np.maximum.accumulate(starts + (packed_spans & 0xFFFFFFFF)), len(text)
        )
        is_new_span = starts > np.concatenate([[-1], running_max_end])[:-1]
        starts, ends = (
            starts[is_new_span].tolist(),
            running_max_end[np.roll(is_new_span, -1)].tolist(),
        )
        cleaned_texts.append(
            b"".join(
                text[gap_start:gap_end]
                for gap_start, gap_end in zip([0, *ends], [*starts, len(text)])
            )
        )
        removed_spans.append(list(zip(starts, ends)))
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.binary()), pa.array(removed_spans, _SPANS_TYPE)],
        ["kept", "removed"],
    )
