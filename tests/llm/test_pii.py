"""Test PII detection against a pure-Python reference. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

from quarterlens.llm import jobs, pii
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_rows,
    get_physical_plan,
    uses_python_udf,
    write_corpus,
)
from tests.support import assert_rows, collect_column


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(digits(text)))
    )
    return 12 <= len(digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_pii_scan(doc_id, text):
    spans = sorted(
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    counts = [
        sum(span[1] == priority for span in spans)
        for priority in range(len(REFERENCE_DETECTORS))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def collect_pii_spans(frame, *texts):
    results = collect_column(
        pii.with_pii_spans(frame("doc_id INT, text STRING", enumerate(texts))),
        "spans",
        "doc_id",
    )
    return [
        [(s["kind"], text[s["start"] : s["end"]], s["score"]) for s in spans]
        for text, spans in zip(texts, results)
    ]


def test_find_pii_job_matches_reference(spark, tmp_path, small_texts):
    rng = random.Random(4)
    fragments = [
        *"a@.-_+ ()0😀é\n",
        "b.c",
        "@x.y",
        "256",
        "007",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
    ]
    texts = [
        *small_texts.values(),
        None,
        "",
        *("".join(rng.choices(fragments, k=25)) for _ in range(1500)),
    ]
    result = jobs.find_pii(
        spark, write_corpus(tmp_path, [(n, text, None) for n, text in enumerate(texts)])
    )
    assert_rows(
        result.drop("spans"), [reference_pii_scan(*row) for row in enumerate(texts)]
    )
    assert not uses_python_udf(result) and "Exchange" not in get_physical_plan(result)


def test_candidates_are_validated_by_checksum(frame):
    iban = "GB82 WEST 1234 5698 7654 32"
    texts = (
        iban,
        iban.replace("82", "83"),
        "4111111111111112",
        "routing 011000015, routing 011000016",
    )
    assert collect_pii_spans(frame, *texts) == [
        [("iban", iban, 0.8)],
        [],
        [],
        [("routing", "011000015", 0.6)],
    ]


def test_redacts_ibans_and_cards_despite_adjacent_tokens(frame):
    cases = {
        "IBAN BE68 5390 0754 7034 EUR 100": "IBAN [IBAN] EUR 100",
        "BE68539007547034 BIC GEBABEBB": "[IBAN] BIC GEBABEBB",
        "NO93 8601 1117 947 NOK, DE89370400440532013000 DE89370400440532013000": "[IBAN] NOK, [IBAN] [IBAN]",
        "card 4111 1111 1111 1111 12/27": "card [CARD_NUMBER] 12/27",
        "12/27 3782-822463-10005.": "12/27 [CARD_NUMBER].",
        "card 4111 1111 1111 1112 12/27": "card 4111 1111 1111 1112 12/27",
    }
    redacted = pii.redact(frame("doc_id INT, text STRING", enumerate(cases)))
    assert collect_column(redacted, "text", "doc_id") == list(cases.values())


def test_detects_secrets_by_key_name_or_format(frame):
    # None of these values is or ever was a credential.
    value = "0123456789abcdef" * 2
    secrets = {
        f'token = "{value}"': 'token = "[SECRET]"',
        f"DB_PASSWORD={value} for this build": "DB_PASSWORD=[SECRET] for this build",
        f"{{'apiKey': '{value}'}}": "{'apiKey': '[SECRET]'}",
        f"Authorization: Bearer {value}": "Authorization: Bearer [SECRET]",
        f"use ghp_{value} or AKIA{value[:16].upper()}.": "use [ACCESS_KEY] or [ACCESS_KEY].",
        f"-----BEGIN PRIVATE KEY-----\n{value}\n-----END PRIVATE KEY-----": "[ACCESS_KEY]",
    }
    non_secrets = [
        f"commit: {value}",
        "password: forgotten",
        "token = xxxxxxxx1",
        "key: https://a1.example/b",
    ]
    redacted = pii.redact(
        frame("doc_id INT, text STRING", enumerate([*secrets, *non_secrets]))
    )
    assert collect_column(redacted, "text", "doc_id") == [
        *secrets.values(),
        *non_secrets,
    ]


def test_context_adjusts_score_without_dropping_high_confidence_types(frame):
    texts = (
        f"{prefix}555-010-9999"
        for prefix in ("", "Call ", f"Call {'x' * 40} ", "recall ")
    )
    assert collect_pii_spans(frame, *texts) == [
        [],
        [("local_phone", "555-010-9999", 0.65)],
        [],
        [],
    ]
    assert collect_pii_spans(
        frame,
        "123-45-6789 is my SSN",
        "order 123-45-6789",
        "666-45-6789",
        "version 1.2.3.4",
    ) == [
        [("ssn", "123-45-6789", 0.9)],
        [],
        [],
        [("ip", "1.2.3.4", 0.55)],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(frame):
    cases = {
        "﻿😀 a@b.example,﻿ 10.0.0.1 é": "﻿😀 [EMAIL],﻿ [IP] é",
        "root@10.0.0.1.example then": "[EMAIL] then",
        "+1 555 010 9999.x@y.example": "[PHONE]",
    }
    redacted = pii.redact(frame("doc_id INT, text STRING", enumerate(cases)))
    assert collect_column(redacted, "text", "doc_id") == list(cases.values())


def test_long_runs_and_many_spans_do_not_overflow_stack_or_hang(frame):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "x@" + "y." * 100_000,
        "é 1.2.3.4," * 30_000,
    ]
    redacted = pii.redact(
        frame(
            DOCUMENTS_SCHEMA, [(n, text, None) for n, text in enumerate(texts)]
        ).repartition(4)
    )
    assert collect_column(redacted, "text", "doc_id") == [
        *texts[:3],
        "[EMAIL].",
        "é [IP]," * 30_000,
    ]


def test_edge_case_rows_and_empty_input_are_unchanged(odd_docs, no_docs):
    assert_rows(
        pii.redact(odd_docs).select("doc_id", "text", "source", "spans"),
        [(*r, "extra") for r in edge_case_rows()],
    )
    assert collect_column(pii.with_pii_spans(odd_docs), "spans") == [[]] * len(
        edge_case_rows()
    )
    assert pii.redact(no_docs).count() == 0
