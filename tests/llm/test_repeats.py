"""Test substring deduplication against a reference dictionary of all sliding byte windows."""

import random
import re
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterlens.llm import jobs, jobs_sql, repeats
from quarterlens.llm.parcels import TaskRouter
from quarterlens.llm.repeats import remove_repeats
from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows, random_text
from tests.support import assert_rows, collect_column


def reference_substring_dedup(rows, window_size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - window_size + 1):
            first_doc_by_window.setdefault(text[offset : offset + window_size], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[offset : offset + window_size]] < doc_id
            ):
                duplicate_mask[offset : offset + window_size] = b"\1" * window_size
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        ), spans


def make_overlapping_texts(count, size):
    """Generate overlapping texts from random and periodic seeds by joining substrings of lengths around ``size``."""
    rng = random.Random(size)
    texts = [
        random_text(rng, 80),
        "a" * 400,
        "ab" * 150,
        "".join(rng.choices("01", k=300)),
    ]
    while len(texts) < count:
        parts = []
        for source in rng.choices(texts, k=rng.randint(1, 5)):
            start = rng.randrange(len(source))
            parts += [
                source[
                    start : start
                    + rng.choice([size - 1, size, size + 1, 3 * size, 400])
                ],
                rng.choice("xyé"),
            ]
        texts.append("".join(parts))
    return [
        (doc_id, text, None)
        for doc_id, text in zip(rng.sample(range(-count, count), count), texts)
    ]


@pytest.mark.parametrize(
    ("size", "task_stretches"), [(50, 1000), (50, 8), (7, 1000), (100, 1000)]
)
def test_removes_exactly_the_duplicate_bytes_from_overlapping_texts(
    frame, size, task_stretches
):
    rows = make_overlapping_texts(100, size)
    deduplicated = remove_repeats(
        frame(DOCUMENTS_SCHEMA, rows),
        size,
        task_bytes=4000,
        task_stretches=task_stretches,
    )
    assert_rows(
        deduplicated.select("doc_id", "kept", "removed"),
        reference_substring_dedup(rows, size),
    )


def test_multi_hop_anchor_routing_matches_reference(frame):
    rows = make_overlapping_texts(100, 50)
    assert (
        TaskRouter.between(sum(len(text) for _, text, _ in rows) // 1500, 3).hops == 3
    )
    deduplicated = remove_repeats(
        frame(DOCUMENTS_SCHEMA, rows), task_bytes=1500, fan_out=3
    )
    assert_rows(
        deduplicated.select("doc_id", "kept", "removed"),
        reference_substring_dedup(rows, 50),
    )


@pytest.mark.parametrize("tasks", [1, 60, 4000, 25_000_000])
def test_fan_out_is_bounded_as_task_count_grows(tasks):
    router = TaskRouter.between(tasks, 64)
    sender = tasks // 3
    tags = np.sort(
        router.tags(np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64))
    )
    for hop in range(router.hops):
        messages = router.send(sender, tags, hop)
        assert len(messages) <= 64 and list(router.unpack(messages, hop)) == list(tags)
        sender = messages["receiver"][-1].as_py()
        tags = router.unpack(messages[-1:], hop)
    assert tasks <= router.tasks < 1.2 * tasks + 1 and set(tags >> 32) == {sender}


def test_long_periodic_texts_do_not_cause_partition_skew(frame, monkeypatch):
    rows = [(doc_id, "ab" * (15_000 + doc_id), None) for doc_id in range(3)]
    partition_sizes = []

    def record_partition_sizes(segments_df, *args, original=repeats.double_prefixes):
        partition_sizes.extend(
            collect_column(segments_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return original(segments_df, *args)

    monkeypatch.setattr(repeats, "double_prefixes", record_partition_sizes)
    deduplicated = remove_repeats(frame(DOCUMENTS_SCHEMA, rows), task_stretches=200)
    assert_rows(
        deduplicated.select("doc_id", "kept", "removed"),
        reference_substring_dedup(rows, 50),
    )
    assert sum(partition_sizes) >= 1800 and max(partition_sizes) < 300


def test_repeated_passages_job_matches_reference_sql(spark, small_sample):
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(small_sample, "documents.parquet"))).create_view(
            "documents"
        )
        expected = conn.sql(jobs_sql.REMOVE_REPEATED_PASSAGES_SQL).fetchall()
    assert_rows(jobs.remove_repeated_passages(spark, small_sample), expected)


def test_handles_edge_case_rows_and_preserves_input_columns(odd_docs):
    deduplicated = remove_repeats(odd_docs)
    assert set(deduplicated.columns) == {*odd_docs.columns, "removed"}
    assert_rows(
        deduplicated.select("doc_id", "kept", "removed"),
        reference_substring_dedup(edge_case_rows(), 50),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeats(no_docs).collect() == []
