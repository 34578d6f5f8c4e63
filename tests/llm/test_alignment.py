"""Test windowed token alignment against a reference that compares byte ranges over whole documents."""

import hashlib
import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterlens.llm import jobs
from quarterlens.llm.alignment import align_tokens, count_links, with_link_support
from quarterlens.llm.token_windows import Aligner
from quarterlens.llm.vocabularies import Vocabulary
from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows, write_corpus
from tests.support import assert_rows

A, B = map(Vocabulary.load, jobs.ALIGNED_VOCABULARIES)
A.model.encode_special_tokens = True
ALIGNER = Aligner(A, B)
TEXT_FRAGMENTS = [
    *"ab  \n\t.1'é漢😀\x00\xa0▁",
    "the ",
    "ing",
    "    ",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
]


def reference_alignment(
    text: str | None,
) -> tuple[list[int], list[int], list[str], list[tuple[int, int]]]:
    """Return both tokenizers' token ids, the alignment groups and the links for one document."""
    token_ids = A.model.encode(
        f" {text}", add_special_tokens=False
    ).ids, B.model.encode(text or "")
    token_bytes = [
        vocabulary.spellings.take(pa.array(ids, "int32")).to_pylist()
        for vocabulary, ids in zip((A, B), token_ids)
    ]
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
    ):
        return [], [], [], []
    end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
    boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))

    def format_span_ids(side: int, start: int, stop: int) -> str:
        return ",".join(
            map(
                str,
                token_ids[side][
                    bisect_right(end_offsets[side], start) : bisect_right(
                        end_offsets[side], stop
                    )
                ],
            )
        )

    links = [
        (a_id, b_id)
        for a_id, start, stop in zip(token_ids[0], [0, *end_offsets[0]], end_offsets[0])
        for b_id in token_ids[1][
            bisect_right(end_offsets[1], start) : bisect_left(end_offsets[1], stop) + 1
        ]
    ]
    return (
        *token_ids,
        [
            f"{format_span_ids(0, *span)}|{format_span_ids(1, *span)}"
            for span in zip([0, *boundaries], boundaries)
        ],
        links,
    )


def with_corpus_counts(rows):
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text, *_ in rows]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, *alignment in aligned:
        groups, links = alignment[2:]
        support = sum(counts[pair] == max_counts[pair[0]] for pair in links), sum(
            counts[pair] for pair in links
        )
        yield doc_id, *map(len, alignment), *support, ";".join(groups)


def test_token_bytes_reconstruct_input_text():
    text = "".join(map(chr, range(1, 0x250))) + " 漢字 😀"
    for vocabulary in (A, B):
        assert (
            b"".join(vocabulary.spellings.take(vocabulary.encode(text)).to_pylist())
            == f" {text}".encode()
        )
    assert [
        B.spellings[B.model.piece_to_id(piece)].as_py() for piece in ("▁the", "<0x0A>")
    ] == [b" the", b"\n"]
    assert A.model.token_to_id("<|endoftext|>") not in A.encode("<|endoftext|>")


def test_rank_based_encoding_matches_merge_list_encoding(small_texts):
    tokens = [
        token_bytes.decode(errors="ignore") for token_bytes in A.spellings.to_pylist()
    ]
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0x1F300, 0x1F700))
    ]
    texts = ["".join(tokens[offset::5000]) for offset in range(5000)] + [
        f"a{c}s {c}'s 1{c}0  {c}" for c in characters
    ]
    texts += [*small_texts.values(), " " * 200_000, "ab" * 20_000, " " * 1_100_000]
    expected = A.model.encode_batch(
        [f" {text}" for text in texts], add_special_tokens=False
    )
    assert A.ranked and all(
        A.encode(text).tolist() == encoding.ids
        for text, encoding in zip(texts, expected)
    )


@pytest.mark.parametrize("change", ["normalizer", "order"])
def test_unsupported_tokenizers_disable_rank_based_encoding(tmp_path, change):
    config = json.loads(A.model.to_str())
    if change == "order":
        config["model"]["merges"].reverse()
    else:
        config["normalizer"] = {"type": "Lowercase"}
    (tmp_path / "changed.json").write_text(json.dumps(config))
    assert Vocabulary.load("changed.json", str(tmp_path)).ranked is None


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_windowed_alignment_matches_reference(texts):
    for text, actual in zip(
        texts, ALIGNER.align([text.encode() for text in texts]).to_pylist()
    ):
        alignment = reference_alignment(text)
        expected = [
            *map(len, alignment),
            ";".join(alignment[2]),
            np.array(alignment[3], "<u2").tobytes(),
        ]
        assert list(actual.values()) == expected


def test_cache_reuses_recurring_windows_and_evicts_unused_ones():
    aligner, cache_stats = Aligner(A, B), []
    for text in (b"cat dog cat dog cat", b"dog cow dog", b"dog cat"):
        aligner.align([text])
        cache_stats.append((aligner.aligned_windows, len(aligner.memo)))
    assert cache_stats == [(2, 2), (3, 1), (4, 1)]


def test_invalid_utf8_produces_no_tokens():
    # The first synthetic input is truncated in the middle of a multi-byte character.
    assert [row["n_a"] for row in ALIGNER.align([b"caf\xc3", b"cat"]).to_pylist()] == [
        0,
        1,
    ]


def test_job_counts_links_across_corpus(spark, tmp_path, small_texts):
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate(
            [*small_texts.values(), None, "", "a ▁ b", " <s>"]
        )
    ]
    aligned = with_corpus_counts(rows)
    expected = [
        (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *fields, groups in aligned
    ]
    assert_rows(jobs.align_tokenizers(spark, write_corpus(tmp_path, rows)), expected)


@pytest.mark.parametrize(("unused_ids", "broadcast_pairs"), [(0, 10**6), (70_000, 400)])
def test_aligns_edge_cases_with_large_vocabulary_and_chunked_broadcast(
    odd_docs, unused_ids, broadcast_pairs
):
    padded_vocabulary = replace(
        A,
        spellings=pa.concat_arrays(
            [A.spellings, pa.array([b"?"] * unused_ids, pa.binary())]
        ),
    )
    actual_df = with_link_support(
        align_tokens(odd_docs, padded_vocabulary, B), broadcast_pairs
    )
    assert_rows(
        actual_df.selectExpr("* EXCEPT (groups, links)", "groups"),
        with_corpus_counts(edge_case_rows()),
    )


def test_counts_links_once_per_document_and_marks_all_ties_as_best(frame):
    texts = ["12 12", "12", "cat"]
    counts_df = count_links(
        align_tokens(frame(DOCUMENTS_SCHEMA, [(1, text, None) for text in texts]), A, B)
    )
    expected = [
        (*pair, count, True)
        for text, count in (("12", 2), ("cat", 1))
        for pair in reference_alignment(text)[3]
    ]
    assert len(expected) == 4
    assert_rows(counts_df, expected)


def test_empty_input_produces_no_rows(no_docs):
    assert with_link_support(align_tokens(no_docs, A, B)).collect() == []
