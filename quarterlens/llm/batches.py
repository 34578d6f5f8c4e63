"""Apply Python functions to a text column in chunks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quarterlens.llm.formulas import utf8


def map_texts(
    func: Callable[[list[bytes]], Sequence],
    result_type: str,
    chunk_bytes: int = 1 << 17,
) -> Column:
    """Return a column that applies ``func`` to chunks of full ``text`` values as UTF-8. Null is treated as empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in _iter_chunks(texts, chunk_bytes):
                yield pa.array(func(chunk), arrow_type)

    return F.arrow_udf(apply_in_chunks, spark_type)(F.expr(utf8("text")))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[list[bytes]]:
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield texts[start:stop].to_pylist()
