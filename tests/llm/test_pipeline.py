"""Test the corpus pipeline from raw documents to packed sequences. Addresses, numbers and credentials are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_packing import expected_pieces, validate_and_count_sequences
from tests.support import assert_rows, read_rows, collect_records

PII_TEXT = 'Pay BE68 5390 0754 7034 EUR 100 or by card 4111 1111 1111 1111 12/27 with token = "0123456789abcdef".'
REDACTED_TEXT = (
    'Pay [IBAN] EUR 100 or by card [CARD_NUMBER] 12/27 with token = "[SECRET]".'
)


def test_each_stage_handles_injected_and_edge_case_rows(spark, tmp_path):
    rng = random.Random(15)
    clean_rows = [(100 + n, random_text(rng, 400), "abc"[n % 3]) for n in range(90)]
    long_text = random_text(rng, 3000)
    message_body = random_text(rng, 50)
    injected_rows = [
        (200, long_text, "a"),
        (201, f"{long_text} Again.", "b"),
        (202, " | ".join(random_text(rng, 100).split()), "c"),
        (
            203,
            f"{message_body} Write to jo@mail.example from 10.1.2.3. {PII_TEXT}",
            "a",
        ),
    ]
    raw_df = spark.read.parquet(
        write_corpus(tmp_path, [*clean_rows, *injected_rows, *edge_case_rows()])
        + "/documents.parquet"
    )
    docs = with_conflicting_columns(raw_df)
    docs.write.parquet(str(tmp_path / "data" / "documents.parquet"))

    packed = corpus_pipeline.run(spark, str(tmp_path / "data"), str(tmp_path / "out"))
    filtered, deduplicated, redacted, mixed = (
        read_rows(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        list(rows[0]) == docs.columns
        for rows in (filtered, deduplicated, redacted, mixed)
    )

    def count_ids(rows):
        return Counter(row["doc_id"] for row in rows)

    assert count_ids(collect_records(raw_df)) - count_ids(filtered) == Counter(
        [3, 4, 5, 7, 8, 202]
    )
    assert count_ids(filtered) - count_ids(deduplicated) == Counter([2, 2, 201])
    assert count_ids(redacted) == count_ids(deduplicated)
    (changed_row,) = [row for row in redacted if row not in deduplicated]
    assert (
        changed_row["text"]
        == f"{message_body} Write to [EMAIL] from [IP]. {REDACTED_TEXT}"
    )
    assert changed_row["n_chars"] == len(changed_row["text"])

    assert (
        all(row in redacted for row in mixed)
        and max(Counter(row["text"] for row in mixed).values()) == 2
    )
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows) for rows in (redacted, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= max(
        len(row["text"].split()) for row in redacted
    )

    pieces = packed.select("doc_id", "piece", "start", "length", "ids")
    assert_rows(
        pieces, expected_pieces([(row["doc_id"], row["text"]) for row in mixed], 4096)
    )
    assert validate_and_count_sequences(collect_records(packed), 4096) > 0


def test_rerun_skips_completed_stages_unless_input_changes(
    spark, tmp_path, monkeypatch
):
    names = [name for name, _ in corpus_pipeline.STAGES]
    calls = []

    def make_stub_stage(name: str):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            return (
                docs.filter("raise_error('stop') IS NULL") if calls == names else docs
            )

        return stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, make_stub_stage(name)) for name in names]
    )
    data_dir = write_corpus(tmp_path, [(1, "one", None)])
    output_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match="stop"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == 1 and calls == [
        *names,
        names[-1],
    ]
    write_corpus(tmp_path, [(1, "one", None), (2, "two", None)])
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == 2 and calls == [
        *names,
        names[-1],
        *names,
    ]


def test_downstream_stages_handle_null_and_empty_text(spark, odd_docs):
    _, *intermediate_stages, final_stage = (
        stage for _, stage in corpus_pipeline.STAGES
    )
    for stage in intermediate_stages:
        result = stage(spark, odd_docs, "")
        rows = set(map(tuple, result.select("doc_id", "text", "source").collect()))
        assert (
            result.columns == odd_docs.columns
            and rows
            and rows <= set(edge_case_rows())
        )
    assert final_stage(spark, odd_docs, "").filter("piece = 0").count() == len(
        edge_case_rows()
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
