"""Find and drop near-duplicate documents by their SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.llm.batches import map_texts
from quarterlens.llm.components import connected_components
from quarterlens.llm.gray_index import find_near_duplicate_edges
from quarterlens.llm.tables import (
    DOC_KEY,
    fetch_documents,
    checkpoint_and_free_shuffles,
    with_group_min_max,
)
from quarterlens.operators.skew import salted_left_join

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Null texts and texts without words have fingerprint 0, which is matched
    like any other. Duplicate rows each get a result, null ids are ignored when choosing ``component_id``, and other
    columns are ignored. Empty input produces an empty result.
    """
    grouped = with_sql_columns(
        _assign_groups(docs, shingle_words, max_distance), doc_id="doc_key.doc_id"
    )
    labeled = with_group_min_max(
        grouped, ["root"], "doc_id", component_id=(F.min, "doc_id")
    )
    return labeled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns."""
    canonical_keys = aggregate_by(
        _assign_groups(docs, shingle_words, max_distance),
        ["root"],
        doc_key="min(doc_key)",
    )
    return fetch_documents(docs, checkpoint_and_free_shuffles(canonical_keys))


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits set in over half of the shingles' XXH64 hashes, as a signed integer. Only A-Z are lowercased."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key, fingerprint and ``root`` (its group's smallest fingerprint). Duplicates are searched once."""
    fingerprint = map_texts(
        lambda texts: [simhash(text, shingle_words) for text in texts], "bigint"
    )
    fingerprinted = checkpoint_and_free_shuffles(
        docs.select(F.expr(DOC_KEY).alias("doc_key"), fingerprint.alias("fingerprint"))
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprinted, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return with_sql_columns(
        salted_left_join(fingerprinted, roots, ["fingerprint"], "doc_key"),
        root="coalesce(root, fingerprint)",
    )
