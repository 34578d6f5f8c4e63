"""Reduce a corpus to the few segments that need suffix sorting, without missing any duplicate substring.

A window is a substring of the minimum match length. Its anchor (minimizer) is the smallest hash of its shorter
n-grams, so identical windows have identical anchors. This allows two lossless pruning rules. First, a window
whose anchor appears in no other document is unique and is dropped. Second, segments are split where the anchor
changes, so duplicate passages are split identically and each distinct segment is sorted only once, in its first
document. Hash collisions only increase the amount of data to sort.

A segment is a row with ``doc_id``, ``start``, ``length``, ``anchor`` and its bytes in ``data``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns
from quarterlens.llm.batches import splitmix64
from quarterlens.llm.parcels import MESSAGE_SCHEMA, TaskRouter, is_in
from quarterlens.llm.tables import num_partitions, checkpoint_and_free_shuffles

_SEGMENT_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, anchor BIGINT, data BINARY"
)

_WINDOW_BATCH_SIZE = 1 << 14
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SegmentReducer:
    """Parameters and per-task steps for segment reduction.

    Attributes:
        window: minimum length of a duplicate substring, in bytes.
        task_bytes: average bytes of text per task.
        fan_out: maximum number of other tasks that a task exchanges anchors with.
        gram: anchor n-gram length in bytes. Longer n-grams are more selective but produce more anchors to compare.
        stride: average number of anchors per segment. With 1, all windows in a segment share its ``anchor``.
    """

    window: int
    task_bytes: int
    fan_out: int
    gram: int
    stride: int

    def send(self, segments: pa.Table, router: TaskRouter) -> pa.Table:
        """Emit each of this task's anchors once, or twice if it appears in two of the task's documents."""
        _, row_indices, _, _, anchors = self._runs(segments)
        tags = router.tags(anchors)
        order = np.argsort(tags)
        tags = tags[order]
        doc_ids = segments["doc_id"].to_numpy()[row_indices[order]]
        is_new = np.append(
            True, (tags[1:] != tags[:-1]) | (doc_ids[1:] != doc_ids[:-1])
        )
        return router.send(segments["home"][0].as_py(), tags[is_new])

    def cut(
        self, segments: pa.Table, responses: pa.Table, router: TaskRouter
    ) -> pa.Table:
        """Return the segments covering this task's windows whose anchors appear in ``responses``."""
        segments = segments.sort_by("doc_id")
        text, row_indices, starts, stops, anchors = self._runs(segments)
        is_shared = is_in(router.tags(anchors), router.unpack(responses))
        row_indices = row_indices[is_shared]
        starts = starts[is_shared]
        stops = stops[is_shared]
        anchors = anchors[is_shared]
        is_boundary = (
            (row_indices != np.roll(row_indices, 1))
            | (starts != np.roll(stops, 1))
            | (anchors % self.stride == 0)
        )
        row_indices = row_indices[is_boundary]
        starts = starts[is_boundary]
        anchors = anchors[is_boundary]
        ends = stops[np.roll(is_boundary, -1)] + self.window - 1

        doc_ids = segments["doc_id"].to_numpy()[row_indices]
        first_doc_ids = {}
        candidates = zip(
            map(text.__getitem__, map(slice, starts.tolist(), ends.tolist())),
            doc_ids.tolist(),
        )
        data = pa.array(
            [
                content if first_doc_ids.setdefault(content, doc_id) == doc_id else None
                for content, doc_id in candidates
            ],
            "binary",
        )
        lengths = pc.binary_length(segments["data"]).to_numpy()
        doc_offsets = (
            starts
            + (segments["start"].to_numpy() + lengths - np.cumsum(lengths))[row_indices]
        )
        masked_anchors = pc.if_else(data.is_valid(), anchors.view(np.int64), None)
        return pa.table(
            {
                "doc_id": doc_ids,
                "start": doc_offsets,
                "length": ends - starts,
                "anchor": masked_anchors,
                "data": data,
            }
        )

    def _runs(
        self, segments: pa.Table
    ) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated bytes and the row index, start, stop and anchor of each run of same-anchor windows."""
        text = b"".join(segments["data"].to_pylist())
        row_ends = np.cumsum(
            pc.binary_length(segments["data"]).to_numpy(), dtype=np.int64
        )
        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[0] = is_boundary[row_ends] = True
        start_batches = []
        anchor_batches = []
        prev_hash = None
        for offset in range(0, len(text) - self.window + 1, _WINDOW_BATCH_SIZE):
            min_hashes = self._least_hashes(
                text[offset : offset + _WINDOW_BATCH_SIZE + self.window - 1]
            )
            is_run_start = is_boundary[offset : offset + len(min_hashes)]
            is_run_start[0] |= min_hashes[0] != prev_hash
            is_run_start[1:] |= min_hashes[1:] != min_hashes[:-1]
            start_batches.append(offset + np.flatnonzero(is_run_start))
            anchor_batches.append(min_hashes[start_batches[-1] - offset])
            prev_hash = min_hashes[-1]
        starts = np.concatenate(start_batches)
        row_indices = np.repeat(
            np.arange(len(row_ends)),
            np.diff(np.searchsorted(starts, row_ends), prepend=0),
        )
        stops = np.minimum(
            np.append(starts[1:], len(text)), row_ends[row_indices] - self.window + 1
        )
        in_bounds = starts < stops
        return (
            text,
            row_indices[in_bounds],
            starts[in_bounds],
            stops[in_bounds],
            splitmix64(np.concatenate(anchor_batches)[in_bounds]),
        )

    def _least_hashes(self, text: bytes) -> np.ndarray:
        """Return the minimum n-gram hash of each window. N-grams are read eight bytes at a time."""
        num_grams = len(text) - self.gram + 1
        width = min(self.gram, 8)
        blocks = np.ndarray(len(text), "<u8", text + bytes(7), strides=1) << 8 * (
            8 - width
        )
        hashes = np.zeros(num_grams, np.uint64)
        for offset in (*range(0, self.gram - width, 8), self.gram - width):
            hashes ^= blocks[offset : offset + num_grams]
            hashes *= _ODD_MULTIPLIER
            hashes ^= hashes >> 32
        covered = 1
        grams_per_window = self.window - self.gram + 1
        while covered < grams_per_window:
            step = min(covered, grams_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes


def reduce_segments(segments: DataFrame, reducer: SegmentReducer) -> DataFrame:
    """Return segments that may also occur in another document. ``data`` is null if an earlier document has the same segment."""
    num_tasks = num_partitions(
        segments.selectExpr("sum(length(data))").first()[0], reducer.task_bytes
    )
    router = TaskRouter.between(num_tasks, reducer.fan_out)
    task_id_expr = f"pmod(xxhash64(doc_id), {router.tasks})"
    segments_by_task = segments.selectExpr(
        "doc_id", "start", "data", f"{task_id_expr} AS home"
    ).groupBy("home")
    shared_anchors = router.answers(
        segments_by_task.applyInArrow(
            lambda table: reducer.send(table, router), MESSAGE_SCHEMA
        )
    ).groupBy("sender")
    candidates = segments_by_task.cogroup(shared_anchors).applyInArrow(
        lambda table, responses: reducer.cut(table, responses, router), _SEGMENT_SCHEMA
    )

    # Segments are already deduplicated within each task. Deduplicate across progressively larger groups of tasks
    # to limit skew: a window partition never holds a frequent segment from more than ``fan_out`` documents.
    for hop in range(1, router.hops + 1):
        first_doc_expr = f"min(doc_id) OVER (PARTITION BY data, IF(data IS NULL, doc_id, {task_id_expr} DIV {router.fan_out**hop}))"
        candidates = with_sql_columns(
            candidates, data=f"IF(doc_id = {first_doc_expr}, data, NULL)"
        )
    return checkpoint_and_free_shuffles(candidates)
