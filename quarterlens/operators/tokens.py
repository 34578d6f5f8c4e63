"""Operators for cell text from scraped tables, with the schema ``doc_id, position, token``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterlens.functions import with_sql_columns, aggregate_by
from quarterlens.functions.text import (
    is_numeric_cell,
    is_missing_value,
    parse_scaled_number,
)
from quarterlens.operators.ordering import forward_fill_by_block

# Positions are 32-bit, so there are at most 65,536 rows per block and 65,536 blocks per document.
BLOCK_POSITIONS = 2**16


def group_figures_by_header(
    tokens: DataFrame, block_size: int = BLOCK_POSITIONS
) -> DataFrame:
    """Group each document's numeric cells by the nearest preceding header, in position order.

    Cells under a repeated header are merged into one list, and cells before any header get a null header.
    Long documents are distributed across multiple tasks while headers are forward-filled.
    """
    cells = tokens.filter("token IS NOT NULL").distinct()
    cells = with_sql_columns(cells, is_figure=is_numeric_cell("token"))
    cells = with_sql_columns(cells, header="IF(is_figure, NULL, token)")
    cells_with_headers = forward_fill_by_block(
        cells, ["doc_id"], "position", f"position div {block_size}", "header"
    )
    return aggregate_by(
        cells_with_headers.filter("is_figure"),
        ["doc_id", "header"],
        first_position="min(position)",
        figures="sort_array(collect_list(struct(position, token))).token",
    ).select("doc_id", "first_position", "header", "figures")


def parse_figures(tokens: DataFrame) -> DataFrame:
    """Add each token's parsed ``value`` and a ``status``: ``number``, ``missing`` or ``invalid``."""
    status_expr = f"""CASE WHEN {is_missing_value("token")} THEN 'missing'
                      WHEN value IS NULL THEN 'invalid'
                      ELSE 'number' END"""
    return with_sql_columns(
        with_sql_columns(tokens, value=parse_scaled_number("token")), status=status_expr
    )
