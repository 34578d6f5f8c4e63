"""Corpus jobs. Each applies one operator to ``documents`` or another table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterlens.functions import with_sql_columns, double, string
from quarterlens.llm import (
    alignment,
    discriminant,
    mixing,
    neighbours,
    packing,
    pii,
    prefix_trie,
    quality_rules,
    repeats,
    search,
    sharding,
    simhash,
    tokens,
    toxicity,
)
from quarterlens.llm.formulas import utf8
from quarterlens.llm.vocabularies import Vocabulary
from quarterlens.sources.storage import job_folder
from quarterlens.sources.tables import table_path

SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 24
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
EMBEDDING_SCALE = 1024
QUERY_STRIDE = 100
NEIGHBOURS = 10
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Deterministic 25% holdout set, whose labels are never used for training.
_HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 4 = 2"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``source`` and any other columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversation turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into training sequences of at most 4,096 tokens."""
    pieces = tokens.tokenize_into_pieces(
        read_documents(spark, data_dir), SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        with_sql_columns(pieces, ids_crc32="crc32(ids)").drop("ids"), SEQUENCE_TOKENS
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix 1.5 times the size of the corpus."""
    docs = read_documents(spark, data_dir)
    return mixing.count_sampled_words(
        mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def shuffle_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in random order to 24 shards of equal row counts, and return a manifest of their rows."""
    written = sharding.write_shards(
        read_documents(spark, data_dir), job_folder(spark, "shards").path, SHARDS
    )
    summary_exprs = (
        f"{sharding.RECORD_SIZE} AS size",
        f"crc32({utf8('text')}) AS text_crc32",
    )
    return written.selectExpr(
        "doc_id",
        *summary_exprs,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def find_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the four core PII kinds."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]
    core_spans = f"filter(spans, s -> s.kind IN ({', '.join(map(string, kinds))}))"
    return pii.with_pii_spans(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = {string(kind)}))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(core_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a discriminant model fitted on ``labels.quality``."""
    scores = discriminant.score_quality(
        read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "quality"),
    )
    return _with_predictions(scores, QUALITY_THRESHOLD)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a sparse logistic regression fitted on ``labels.toxic``."""
    docs = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _with_predictions(toxicity.score_toxicity(docs, model), TOXICITY_THRESHOLD)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's winnowing fingerprint and its similarity to the next document."""
    return neighbours.compare_neighbours(
        neighbours.build_ring(read_documents(spark, data_dir))
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return with_sql_columns(
        groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages that occur in an earlier document, and summarize the result per document."""
    return repeats.remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        f"bigint(length({utf8('text')})) AS n_bytes",
        "aggregate(removed, 0L, (so_far, run) -> so_far + run.end - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each document, based on its word, symbol and repetition counts and its content lines."""
    docs = read_documents(spark, data_dir)
    return quality_rules.evaluate_quality(
        docs, quality_rules.fit_line_model(docs)
    ).drop("content_lines")


def find_shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct prefix in ``conversations``, with the conversations that share it and the tokens saved."""
    return prefix_trie.with_end_digests(
        prefix_trie.build_prefix_trie(read_conversations(spark, data_dir))
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth id in ``embeddings``, find the ten other vectors with the highest inner product."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.selectExpr(
        "vec_id", f"{search.quantize('embedding', EMBEDDING_SCALE)} AS vector"
    )
    return search.top_k(
        vectors.filter(f"vec_id % {QUERY_STRIDE} = 0"),
        vectors,
        NEIGHBOURS,
        skip_own=True,
    )


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers, and report the corpus-wide support for its links."""
    aligned = alignment.align_tokens(
        read_documents(spark, data_dir), *map(Vocabulary.load, ALIGNED_VOCABULARIES)
    )
    hashed = with_sql_columns(
        aligned, groups_sha256="IF(n_groups = 0, '', sha2(groups, 256))"
    ).drop("groups")
    count_columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return alignment.with_link_support(hashed).select(
        "doc_id", *count_columns, "groups_sha256"
    )


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.filter(f"NOT ({_HOLDOUT_CONDITION})").selectExpr(
        "doc_id", f"{column} AS label"
    )


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = f"int(score >= {double(threshold)}) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{_HOLDOUT_CONDITION} AS held_out", "score", predicted
    )
