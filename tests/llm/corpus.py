"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

# Names that the operators use for internal columns and lambda variables.
CONFLICTING_COLUMNS = (
    "_salt anchor block bucket candidates data doc_key document ends fingerprint gaps grams hashes k kept label"
    " length n piece position record root s score shard size slot spans start statistics step verdict"
).split()

_SYLLABLES = "ba be do fi gu ka lo mé ni pu ra se ti vo zu ßa".split()


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    sentences = [
        " ".join(random_word(rng) for _ in range(min(10, num_words - i))).capitalize()
        for i in range(0, num_words, 10)
    ]
    return "\n".join(
        ". ".join(sentences[i : i + 3]) + "." for i in range(0, len(sentences), 3)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column; empty, blank and very long texts; and duplicate texts, rows and ids."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 60)
    other_text = random_text(rng, 45)
    return [
        (1, duplicate_text, "a"),
        (2, duplicate_text, "b"),
        (2, duplicate_text, "b"),
        (3, None, "a"),
        (4, "", None),
        (5, " \t\n\x0b\x0c\r", ""),
        (6, random_text(rng, 30_000), "b"),
        (7, "x" * 20_000, None),
        (8, "😀 漢字かな İ \x00 é", "a"),
        (9, other_text, "é"),
        (9, random_text(rng, 12), "a"),
        (-(2**63), random_text(rng, 25), "a"),
        (2**63 - 1, f"{other_text}\n{duplicate_text}", None),
        (None, random_text(rng, 40), "b"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "odd.name `here`")}
    )


def write_corpus(
    data_dir: Path, documents: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    """Write (doc_id, text, source) documents and (doc_id, quality, toxic) labels as Parquet and return the directory."""
    doc_rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": source,
            "n_chars": text and len(text) or None,
        }
        for doc_id, text, source in documents
    ]
    doc_fields = {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
    pq.write_table(
        pa.Table.from_pylist(doc_rows, pa.schema(doc_fields)),
        data_dir / "documents.parquet",
    )
    label_schema = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
    label_rows = [dict(zip(label_schema.names, row)) for row in labels]
    pq.write_table(
        pa.Table.from_pylist(label_rows, label_schema), data_dir / "labels.parquet"
    )
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(name in get_physical_plan(df) for name in ("Python", "Pandas", "Arrow"))
