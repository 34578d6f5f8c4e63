"""Corpus fixtures shared by the operator tests."""

from pathlib import Path

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows, with_conflicting_columns
from tests.support import read_rows


@pytest.fixture
def odd_docs(frame):
    return with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, edge_case_rows()).repartition(3)
    )


@pytest.fixture
def no_docs(frame):
    return frame(DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def small_sample(sample) -> str:
    return str(Path(sample).with_name("sf0.001"))


@pytest.fixture(scope="session")
def small_texts(small_sample) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_rows(Path(small_sample, "documents.parquet"))
    }
