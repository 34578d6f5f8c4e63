"""Test winnowing against a sequential rolling-hash reference and verify its match detection guarantee."""

import random
import re

import pytest
import xxhash

from quarterlens.functions import with_sql_columns
from quarterlens.llm import jobs
from quarterlens.llm.neighbours import compare_neighbours, build_ring, next_doc_value
from quarterlens.llm.winnowing import (
    format_fingerprint,
    fingerprint,
    jaccard_similarity,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_rows,
    random_text,
    uses_python_udf,
)
from tests.support import assert_rows, collect_column, collect_records


def reference_winnow(words, ngram_size, window_size):
    if not words:
        return []
    word_hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words] + [
        0
    ] * (ngram_size - len(words))
    rolling_hash, ngram_hashes = 0, []
    for position, incoming in enumerate(word_hashes):
        outgoing = word_hashes[position - ngram_size] if position >= ngram_size else 0
        rolling_hash = (
            (rolling_hash ^ outgoing << ngram_size - 1) << 1 ^ incoming
        ) % 2**64
        if position >= ngram_size - 1:
            ngram_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    windows = [
        range(i, min(i + window_size, len(ngram_hashes)))
        for i in range(max(len(ngram_hashes) - window_size + 1, 1))
    ]
    selected = sorted(
        {
            min(window, key=lambda position: (ngram_hashes[position], -position))
            for window in windows
        }
    )
    return [
        {"hash": ngram_hashes[position], "position": position} for position in selected
    ]


def reference_fingerprint(text):
    return reference_winnow(
        re.findall(r"[\u3040-\u9fff]|[\w\u0307]+", text.lower()), 5, 8
    )


def reference_comparison(text, other_text):
    """Return the formatted fingerprint of ``text`` and its Jaccard similarity to the fingerprint of ``other_text``."""
    hashes, other_hashes = (
        {entry["hash"] for entry in reference_fingerprint(doc)}
        for doc in (text, other_text)
    )
    formatted = ",".join(
        f"{entry['hash'] % 2**64:X}:{entry['position']}"
        for entry in reference_fingerprint(text)
    )
    return formatted, (
        len(hashes & other_hashes) / len(hashes | other_hashes)
        if hashes | other_hashes
        else 1.0
    )


def pair_with_next_text(rows):
    def sort_key(row):
        return (
            row[0] is None,
            row[0],
            xxhash.xxh64_intdigest(row[1].encode(), 42) ^ 2**63,
        )

    rows = sorted(((doc_id, text or "") for doc_id, text, *_ in rows), key=sort_key)
    return [
        (doc_id, text, next_text)
        for (doc_id, text), (_, next_text) in zip(rows, rows[1:] + rows[:1])
    ]


def compute_fingerprints(frame, texts, *sizes):
    docs = frame("doc_id INT, text STRING", enumerate(texts))
    return collect_column(
        docs.selectExpr("doc_id", f"{fingerprint('text', *sizes)} AS marks"),
        "marks",
        "doc_id",
    )


@pytest.mark.parametrize(("gram", "window"), [(5, 8), (1, 1), (2, 5), (3, 6)])
def test_matches_sequential_winnowing_with_many_ties(frame, gram, window):
    rng = random.Random(6)
    texts = [
        rng.choices("abc"[: rng.randint(1, 3)], k=length)
        for length in [*range(20), *range(20, 200, 9)]
    ]
    assert compute_fingerprints(frame, map(" ".join, texts), gram, window) == [
        reference_winnow(t, gram, window) for t in texts
    ]


def test_shared_twelve_word_passage_is_always_detected_at_correct_offset(frame):
    texts = []
    for trial in range(100):
        passage = [f"shared{trial}x{i}" for i in range(12)]
        for side, offset in (("a", trial), ("b", 7)):
            unique_words = [f"{side}{trial}x{i}" for i in range(offset + 20)]
            texts.append(
                " ".join(unique_words[:offset] + passage + unique_words[offset:])
            )
    fingerprints = compute_fingerprints(frame, texts)
    for trial, (first, second) in enumerate(zip(fingerprints[::2], fingerprints[1::2])):
        assert {(fp["hash"], fp["position"] - trial) for fp in first} & {
            (fp["hash"], fp["position"] - 7) for fp in second
        }


def test_tokenization_ignores_case_and_punctuation_and_splits_cjk_characters(frame):
    first, second, cjk = compute_fingerprints(
        frame,
        ["One, two!\nTHREE été five six", "one two three Été five-six.", "漢字か"],
    )
    assert first == second and cjk == reference_winnow(["漢", "字", "か"], 5, 8)


def test_jaccard_similarity_is_fraction_of_shared_hashes(frame):
    pairs = frame(
        "n INT, a STRING, b STRING",
        [(1, "a b c a", "b c d"), (2, None, "?"), (3, "", "a"), (4, "a", "a")],
    )
    similarities = pairs.selectExpr(
        "n",
        f"{jaccard_similarity(fingerprint('a', 1, 1), fingerprint('b', 1, 1))} AS near",
    )
    assert collect_column(similarities, "near", "n") == [0.5, 1.0, 0.0, 1.0]


def test_edge_case_fingerprints_depend_only_on_text(odd_docs, no_docs):
    fingerprints_df = odd_docs.selectExpr(
        "text", f"{format_fingerprint(fingerprint('text'))} AS marks"
    )
    pairs = {(row["text"], row["marks"]) for row in collect_records(fingerprints_df)}
    assert len(pairs) == len({row[1] for row in edge_case_rows()})
    assert all(
        bool(formatted) == bool((text or "").strip()) for text, formatted in pairs
    )
    assert not uses_python_udf(fingerprints_df)
    assert no_docs.selectExpr(fingerprint("text")).count() == 0


def test_compares_each_document_with_successor_across_full_id_range(frame):
    rng = random.Random(8)
    passages = [random_text(rng, 30) for _ in range(12)]
    rows = [
        (rng.randrange(-(2**63), 2**63), " ".join(rng.sample(passages, n % 3)), None)
        for n in range(3000)
    ]
    ring = with_sql_columns(
        build_ring(frame(DOCUMENTS_SCHEMA, rows).repartition(5)),
        joined=f"concat(text, ' ', {next_doc_value('text')})",
    )
    expected = [
        (
            doc_id,
            len(text),
            *reference_comparison(text, next_text),
            *reference_comparison(f"{text} {next_text}", text),
        )
        for doc_id, text, next_text in pair_with_next_text(rows)
    ]
    columns = (
        "doc_id",
        "n_chars",
        "fingerprint",
        "near_next",
        "joined_fingerprint",
        "near_joined",
    )
    assert_rows(compare_neighbours(ring, ["joined"]).select(*columns), expected)


@pytest.mark.parametrize("block_rows", [1, 2, 256])
def test_ring_includes_null_and_duplicate_ids(odd_docs, block_rows):
    expected = [
        (n, len(text), *reference_comparison(text, next_text))
        for n, text, next_text in pair_with_next_text(edge_case_rows())
    ]
    assert_rows(compare_neighbours(build_ring(odd_docs, block_rows)), expected)


def test_fingerprint_job_avoids_python_udfs_and_empty_input_returns_no_rows(
    spark, small_sample, small_texts, no_docs
):
    result = jobs.fingerprint_documents(spark, small_sample)
    assert sorted(collect_column(result, "doc_id")) == sorted(
        small_texts
    ) and not uses_python_udf(result)
    assert compare_neighbours(build_ring(no_docs)).collect() == []
