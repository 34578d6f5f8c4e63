"""Compare the fingerprints of consecutive documents, such as successive versions of a page, in pure SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns
from quarterlens.llm.tables import DOC_KEY, sort_merge_join
from quarterlens.llm.winnowing import (
    format_fingerprint,
    fingerprint,
    jaccard_similarity,
)
from quarterlens.operators.ordering import assign_row_index


def build_ring(docs: DataFrame, block_rows: int = 256) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``n_chars`` in blocks where :func:`next_doc_value` can read each row's successor.

    Documents are ordered by id, wrapping around from last to first. Null ids sort last, and ties are broken by a
    hash of the text. Only these keys are given an exact row index, and each block of ``block_rows`` rows gets a
    ``borrowed`` copy of the next block's first row. Null text becomes empty, and other columns are dropped.
    """
    keyed = with_sql_columns(
        docs.selectExpr("doc_id", "coalesce(text, '') AS text"), doc_key=DOC_KEY
    )
    keys, num_keys = assign_row_index(keyed.select("doc_key").distinct(), ["doc_key"])
    overlap_expr = (
        f"explode(IF(row_index % {block_rows} = 0, array(false, true), array(false)))"
    )
    rows = with_sql_columns(
        sort_merge_join(keyed, keys, ["doc_key"]), borrowed=overlap_expr
    )
    block_expr = f"pmod(row_index - int(borrowed), {max(num_keys, 1)}) DIV {block_rows}"
    return with_sql_columns(
        rows, block=block_expr, n_chars="bigint(length(text))"
    ).drop("doc_key")


def next_doc_value(column: str) -> str:
    """Return a SQL window expression that reads ``column`` from the next document in the ring."""
    return f"lead({column}) OVER (PARTITION BY block ORDER BY borrowed, row_index)"


def compare_neighbours(
    ring: DataFrame, version_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each :func:`build_ring` row once, with a ``fingerprint`` string and ``near_next``.

    ``near_next`` is the Jaccard similarity to the next document. ``version_columns`` lists additional text columns,
    each replaced by ``NAME_fingerprint`` and ``near_NAME``. Each text is fingerprinted once, in full, and two texts
    without words count as identical. Empty input produces empty output.
    """
    fingerprinted = with_sql_columns(
        ring,
        marks=fingerprint("text"),
        **{name: fingerprint(name) for name in version_columns},
    ).drop("text")
    paired = with_sql_columns(fingerprinted, next=next_doc_value("marks")).filter(
        "NOT borrowed"
    )
    fingerprint_exprs = {
        f"{name}_fingerprint": format_fingerprint(name) for name in version_columns
    }
    similarity_exprs = {
        f"near_{name}": jaccard_similarity("marks", name)
        for name in (*version_columns, "next")
    }
    compared = with_sql_columns(
        paired,
        fingerprint=format_fingerprint("marks"),
        **fingerprint_exprs,
        **similarity_exprs,
    )
    return compared.drop(
        "marks", "next", "block", "borrowed", "row_index", *version_columns
    )
