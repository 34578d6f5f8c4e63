"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Rerun the same command to resume after an interruption.

Every stage processes full texts of any length and handles null or empty texts, duplicate rows and empty input.
All stages except the last pass extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quarterlens.functions import with_sql_columns
from quarterlens.llm import mixing, packing, pii, quality_rules, simhash, tokens
from quarterlens.llm.jobs import SEQUENCE_TOKENS, SOURCE_WEIGHTS, read_documents
from quarterlens.plans.inputs import digest
from quarterlens.session import build_session
from quarterlens.sources.stages import is_stage_complete, write_stage
from quarterlens.sources.storage import Location, job_folder
from quarterlens.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or mostly boilerplate."""
    return quality_rules.filter_by_quality(docs, quality_rules.fit_line_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Exact duplicate rows are also removed."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type. Keeps every row and recomputes ``n_chars`` if present."""
    redacted = pii.redact(docs)
    return (
        with_sql_columns(redacted, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its full text and id, so that sources approach their target sizes.

    A null source is treated as a separate source. Documents without words are excluded.
    """
    return mixing.build_mixed_documents(
        docs,
        mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each input row, with its token ``ids`` and its position in a packed sequence.

    A document upsampled by the mixing stage is packed twice. A null text becomes a single end token.
    """
    return with_sql_columns(
        packing.pack_pieces(
            tokens.tokenize_into_pieces(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS
        ),
        ids_crc32="crc32(ids)",
    )


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet to ``NAME/VERSION`` in ``output_dir`` (by default a new directory under
    ``spark.checkpoint.dir``) and read back by the next stage. The version is a hash of the input fingerprint and the
    stage names so far, so a rerun skips completed stages unless the input has changed. Empty input gives empty output.
    """
    output_root = (
        Location(spark, output_dir) if output_dir else job_folder(spark, "corpus")
    )
    docs = read_documents(spark, sf_dir)
    version = Location(spark, table_path(sf_dir, "documents")).fingerprint()
    for name, stage in STAGES:
        version = digest(version, name)
        stage_dir = output_root / name / version
        if not is_stage_complete(stage_dir):
            write_stage(stage(spark, docs, sf_dir), stage_dir)
        docs = spark.read.parquet(stage_dir.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder for the stages' tables")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
