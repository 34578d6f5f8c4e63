"""Align the tokens of two tokenizers over a corpus, for cross-tokenizer model distillation.

Tokenization and alignment run map-side. Only the counts per token id pair are shuffled, and the number of
distinct pairs is bounded by the two vocabularies, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, identifier, aggregate_by
from quarterlens.llm.batches import map_texts
from quarterlens.llm.tables import (
    sort_merge_join,
    num_partitions,
    checkpoint_and_free_shuffles,
    materialize_columnar,
)
from quarterlens.llm.token_windows import ALIGNMENT_SCHEMA, Aligner
from quarterlens.llm.vocabularies import Vocabulary

_CHUNK_BYTES = 1 << 20
_PAIR_BATCH_SIZE = 1 << 22

# Packs both token ids into a single 64-bit key.
_PAIR_KEY = "shiftleft(bigint(b_id), 32) + a_id"


def align_tokens(
    docs: DataFrame, vocab_a: Vocabulary, vocab_b: Vocabulary
) -> DataFrame:
    """Tokenize each full text, prefixed with a space, with vocabularies A and B and align the tokens by byte offset.

    Returns ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, and two lists in text order.
    ``groups`` contains the ids between token boundaries common to both sides, as in ``a1,a2|b1;a3|b2,b3``. ``links``
    contains the A id and B id of each pair of overlapping tokens, as little-endian unsigned 16-bit integers, or
    32-bit if either vocabulary requires it.

    A text that is null, empty or not encoded losslessly by both sides yields no tokens. Task memory is about 200 times
    the size of the longest text. Every input row produces a result regardless of its id. Other columns are ignored.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"vocabularies": (vars(vocab_a), vars(vocab_b))}
    )

    def align_batch(texts: list[bytes]) -> pa.StructArray:
        # Store the aligner on the broadcast value so that its window cache is reused across tasks in this process.
        if "aligner" not in broadcast_state.value:
            broadcast_state.value["aligner"] = Aligner(
                *(
                    Vocabulary(**fields)
                    for fields in broadcast_state.value["vocabularies"]
                )
            )
        return broadcast_state.value["aligner"].align(texts)

    aligned = docs.select(
        "doc_id",
        map_texts(align_batch, ALIGNMENT_SCHEMA, _CHUNK_BYTES).alias("aligned"),
    )
    return aligned.select("doc_id", "aligned.*")


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the ``documents`` linking each ``a_id`` and ``b_id``, and flag each A id's top pairs as ``is_best``.

    Every row counts as a document, including duplicates. Counts are pre-aggregated map-side before the shuffle.
    """
    partial_counts = aligned.select("links", "n_links").mapInArrow(
        _count_documents_per_pair, "pair BIGINT, documents BIGINT"
    )
    totals = aggregate_by(partial_counts, ["pair"], documents="sum(documents)")
    pairs = totals.selectExpr(
        "int(pair & 4294967295) AS a_id",
        "int(shiftright(pair, 32)) AS b_id",
        "documents",
    )
    return with_sql_columns(
        pairs, is_best="documents = max(documents) OVER (PARTITION BY a_id)"
    )


def with_link_support(
    aligned: DataFrame, pairs_per_broadcast: int = 2_000_000
) -> DataFrame:
    """Add or replace ``n_best`` (a row's ``is_best`` link count) and ``count_sum`` (its links' total ``documents``).

    The input is materialized first to avoid tokenizing twice. To avoid shuffling the links, the counts are
    broadcast in buckets of about ``pairs_per_broadcast`` pairs, with one pass over the materialized links
    per bucket. Empty input gives empty output.
    """
    base_df = aligned.drop("n_best", "count_sum")
    materialized = materialize_columnar(
        base_df.selectExpr(
            "monotonically_increasing_id() AS row_id", "struct(*) AS row"
        )
    )
    counts = checkpoint_and_free_shuffles(
        with_sql_columns(
            count_links(materialized.select("row.*")), pair=_PAIR_KEY
        ).drop("a_id", "b_id")
    )
    num_buckets = num_partitions(counts.count(), pairs_per_broadcast)
    passthrough_cols = [f"row.{identifier(name)}" for name in base_df.columns]

    def broadcast_bucket(bucket: int) -> Broadcast:
        table = (
            counts.filter(f"pmod(hash(pair), {num_buckets}) = {bucket}")
            .toArrow()
            .sort_by("pair")
        )
        return aligned.sparkSession.sparkContext.broadcast(
            {name: table[name].to_numpy() for name in counts.columns}
        )

    if num_buckets == 1:
        return materialized.withColumn(
            "support", _link_support_column(broadcast_bucket(0))
        ).selectExpr(*passthrough_cols, "support.*")
    partial_sums = []
    for broadcast_counts in map(broadcast_bucket, range(num_buckets)):
        partial_sums.append(
            checkpoint_and_free_shuffles(
                materialized.withColumn(
                    "support", _link_support_column(broadcast_counts)
                ).select("row_id", "support.*")
            )
        )
        broadcast_counts.destroy()
    totals = aggregate_by(
        reduce(DataFrame.union, partial_sums),
        ["row_id"],
        n_best="sum(n_best)",
        count_sum="sum(count_sum)",
    )
    return sort_merge_join(materialized, totals, ["row_id"]).selectExpr(
        *passthrough_cols, "n_best", "count_sum"
    )


def _sorted_pairs(links: pa.Array, counts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each document's links as a sorted array of ``_PAIR_KEY`` values."""
    for packed, count in zip(links, counts.to_pylist()):
        packed = packed.as_buffer()
        id_bytes = len(packed) // (2 * count) if count else 4
        yield np.sort(np.frombuffer(packed, f"<u{2 * id_bytes}")).view(
            f"<u{id_bytes}"
        ).astype("<u4").view("<i8")


def _count_documents_per_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_buffered_pairs() -> pa.RecordBatch:
        return pa.record_batch(
            pa.chunked_array(buffer, pa.int64()).value_counts().flatten(),
            ["pair", "documents"],
        )

    buffer, buffer_size = [], 0
    for pairs in (
        pairs
        for batch in batches
        for pairs in _sorted_pairs(*batch.columns)
        if len(pairs)
    ):
        buffer.append(pairs[np.append(True, pairs[1:] != pairs[:-1])])
        buffer_size += len(buffer[-1])
        if buffer_size >= _PAIR_BATCH_SIZE:
            yield count_buffered_pairs()
            buffer, buffer_size = [], 0
    yield count_buffered_pairs()


def _link_support_column(broadcast_counts: Broadcast) -> Column:
    """Compute ``n_best`` and ``count_sum`` for each materialized row, over its links found in ``broadcast_counts``."""

    def compute_support(links: pa.Array, n_links: pa.Array) -> pa.Array:
        lookup = broadcast_counts.value
        sums = np.zeros((2, len(links)), np.int64)
        for row, pairs in enumerate(
            _sorted_pairs(links, n_links) if len(lookup["pair"]) else ()
        ):
            indices = lookup["pair"].searchsorted(pairs)
            indices = indices[lookup["pair"].take(indices, mode="clip") == pairs]
            sums[:, row] = (
                np.count_nonzero(lookup["is_best"][indices]),
                lookup["documents"][indices].sum(),
            )
        return pa.StructArray.from_arrays(list(sums), ["n_best", "count_sum"])

    return F.arrow_udf(compute_support, "struct<n_best: bigint, count_sum: bigint>")(
        "row.links", "row.n_links"
    )
