"""Versioned Parquet tables with one atomic commit per batch."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quarterlens.functions import with_sql_columns
from quarterlens.operators.dedupe import (
    deduplicate,
    deduplicate_small_groups,
    deduplicate_sorted,
)
from quarterlens.sources.storage import Location, unique_name

_log = logging.getLogger(__name__)

PARTITION_COLUMN = "table_part"

# Larger upserts are deduplicated and written in range partitions of about this many rows.
_RANGE_ROWS = 500_000


def hash_partition_expr(column: str, num_buckets: int) -> str:
    """Return a SQL hash partitioning expression that colocates rows with the same ``column`` value."""
    return f"pmod(xxhash64({column}), {num_buckets})"


class VersionedTable:
    """A partitioned Parquet table with one small commit file per batch listing the active data directories.

    Each batch writes to a new directory and becomes visible once its commit file exists. A failure at
    any point therefore leaves the previous version readable. Writes are idempotent: a batch whose name
    is already committed is skipped. A batch may add columns, which read as null from older files.
    Files are never deleted, and concurrent writers are not supported.

    Args:
        table_dir: the table's root directory.
        schema: the initial schema, used until the first commit.
        partition: a low-cardinality SQL expression that yields the same non-null integer for all
            versions of a row. An existing table keeps the expression it was created with.
    """

    def __init__(self, table_dir: Location, schema: StructType | str, partition: str):
        self._folder = table_dir
        commit_files = (table_dir / "commits").names()
        self._commits = {
            name.removesuffix(".json").partition("-")[2]: name for name in commit_files
        }
        if commit_files:
            self._state = self._load(commit_files[-1])
        else:
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._state = {
                "schema": struct_type.jsonValue(),
                "partition": partition,
                "folders": {},
            }

    def has(self, batch: str) -> bool:
        """Return whether the batch is committed."""
        return batch in self._commits

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._rows(self._state, self._state["folders"])

    def read_after(self, batch: str) -> DataFrame:
        """Read the snapshot as of the given batch's commit."""
        state = self._load(self._commits[batch])
        return self._rows(state, state["folders"])

    def read_written(self, batch: str) -> DataFrame:
        """Read the rows written by a committed batch, including existing rows in the partitions it rewrote."""
        commit_files = sorted(self._commits.values())
        index = commit_files.index(self._commits[batch])
        state = self._load(commit_files[index])
        previous = self._load(commit_files[index - 1])["folders"] if index else {}
        added = {
            part: sorted(set(paths) - set(previous.get(part, ())))
            for part, paths in state["folders"].items()
        }
        return self._files({**state, "folders": added}, added)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the current rows that match ``keys``, scanning only the relevant partitions."""
        return self._rows(self._state, self._partitions_of(keys)).join(
            keys, keys.columns, "left_semi"
        )

    def append(self, batch: str, df: DataFrame) -> None:
        """Append rows without reading or rewriting existing data."""
        if batch not in self._commits:
            self._commit(
                batch, self._joined_to(self._files(self._state, ()), df), rewritten=()
            )

    def replace(self, batch: str, df: DataFrame, keys: DataFrame) -> None:
        """Delete the rows that match ``keys`` and insert ``df``, rewriting only the affected partitions."""
        if batch not in self._commits:
            affected_partitions = self._partitions_of(keys)
            retained_df = self._rows(self._state, affected_partitions)
            retained_df = (
                retained_df.join(keys, keys.columns, "left_anti")
                if affected_partitions
                else retained_df
            )
            self._commit(
                batch, self._joined_to(retained_df, df), rewritten=affected_partitions
            )

    def _commit(self, batch: str, df: DataFrame, rewritten: Collection[str]) -> None:
        # Rebalancing splits large partitions across tasks and coalesces small ones.
        self._commit_as_laid_out(
            batch, self._partitioned(df).hint("rebalance", PARTITION_COLUMN), rewritten
        )

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return with_sql_columns(df, **{PARTITION_COLUMN: self._state["partition"]})

    def _commit_as_laid_out(
        self, batch: str, partitioned_df: DataFrame, rewritten: Collection[str]
    ) -> None:
        batch_dir = f"data/{unique_name()}"
        partitioned_df.write.partitionBy(PARTITION_COLUMN).parquet(
            (self._folder / batch_dir).path
        )

        dirs = {
            part: paths
            for part, paths in self._state["folders"].items()
            if part not in rewritten
        }
        for name in (self._folder / batch_dir).names():
            part = name.removeprefix(f"{PARTITION_COLUMN}=")
            dirs[part] = [*dirs.get(part, []), f"{batch_dir}/{name}"]
        state = {
            **self._state,
            "schema": partitioned_df.drop(PARTITION_COLUMN).schema.jsonValue(),
            "folders": dirs,
        }
        commit_file = f"{len(self._commits):010d}-{batch}.json"
        (self._folder / "commits" / commit_file).write_text(json.dumps(state))
        self._commits[batch], self._state = commit_file, state
        _log.info(
            "committed %s to %s, rewriting %d partitions",
            batch,
            self._folder.path,
            len(rewritten),
        )

    def _partitions_of(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that the rows of ``df`` map to."""
        existing = set(self._state["folders"])
        if not existing:
            return existing
        return existing & {
            str(part)
            for (part,) in df.selectExpr(self._state["partition"]).distinct().collect()
        }

    def _rows(self, state: dict, partitions: Collection[str]) -> DataFrame:
        return self._files(state, partitions)

    def _files(self, state: dict, partitions: Collection[str]) -> DataFrame:
        paths = [
            (self._folder / path).path
            for part in sorted(partitions)
            for path in state["folders"][part]
        ]
        return self._folder.spark.read.schema(
            StructType.fromJson(state["schema"])
        ).parquet(*paths)

    def _load(self, commit_file: str) -> dict:
        return json.loads((self._folder / "commits" / commit_file).read_text())

    @staticmethod
    def _joined_to(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return existing_df.unionByName(new_df, allowMissingColumns=True)


class KeyedTable(VersionedTable):
    """A merge-on-read versioned table that keeps the latest row by ``order`` for each value of ``keys``.

    To avoid the cost of rewriting a large table for every small batch, each batch is written as a
    new layer and reads deduplicate by key. A partition that has accumulated ``max_layers`` layers
    is compacted by the next upsert that touches it.
    """

    def __init__(
        self,
        table_dir: Location,
        schema: StructType | str,
        partition: str,
        keys: Sequence[str],
        order: Sequence[str],
        max_layers: int = 8,
    ):
        super().__init__(table_dir, schema, partition)
        self._keys = keys
        self._order = order
        self._max_layers = max_layers

    def upsert(self, batch: str, df: DataFrame) -> None:
        """Upsert rows by key. A new row replaces the entire existing row, and only if it sorts later by ``order``."""
        if batch not in self._commits:
            to_compact = {
                part
                for part, layers in self._state["folders"].items()
                if len(layers) >= self._max_layers
            }
            to_compact = to_compact and to_compact & self._partitions_of(df)
            combined_df = self._joined_to(self._files(self._state, to_compact), df)
            if (num_ranges := math.ceil(combined_df.count() / _RANGE_ROWS)) > 1:
                keys = [PARTITION_COLUMN, *self._keys]
                latest_df = deduplicate_sorted(
                    self._partitioned(combined_df), keys, self._order, num_ranges
                )
                self._commit_as_laid_out(batch, latest_df, rewritten=to_compact)
            else:
                self._commit(
                    batch,
                    deduplicate(combined_df, self._keys, self._order),
                    rewritten=to_compact,
                )

    def append(self, batch: str, df: DataFrame) -> None:
        """Delegate to :meth:`upsert`, since keys must stay unique."""
        self.upsert(batch, df)

    def _rows(self, state: dict, partitions: Collection[str]) -> DataFrame:
        to_merge = {part for part in partitions if len(state["folders"][part]) > 1}
        compacted_df = self._files(state, set(partitions) - to_merge)
        if not to_merge:
            return compacted_df
        return compacted_df.unionByName(
            deduplicate_small_groups(
                self._files(state, to_merge), self._keys, self._order
            )
        )
