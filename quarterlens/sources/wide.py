"""A wide table of current reports whose schema evolves to add a column for each newly loaded metric."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlens.columns import METRICS
from quarterlens.operators import figures
from quarterlens.operators.reports import REPORT_KEY
from quarterlens.sources.storage import Location
from quarterlens.sources.tables import create_local_dataframe
from quarterlens.sources.versioned import VersionedTable, hash_partition_expr

_METRICS_SCHEMA = "position INT, metric STRING, column_name STRING, added_by STRING"


class WideReports:
    """A ``reports`` table with one row per company and date, and a ``metrics`` registry of its metric columns.

    Columns are append-only. Files written before a column was added are not rewritten and read it
    as null. Reads need no scan to infer the schema and load only the selected columns.
    """

    def __init__(self, base_dir: Location, buckets: int):
        partition_expr = hash_partition_expr("source_name", buckets)
        self._reports = VersionedTable(
            base_dir / "reports", "source_name STRING, date DATE", partition_expr
        )
        self._metrics = VersionedTable(
            base_dir / "metrics", _METRICS_SCHEMA, partition="0"
        )

    def has(self, batch: str) -> bool:
        """Return whether the batch has been merged."""
        return self._reports.has(batch)

    def read(self) -> DataFrame:
        """Read the reports, with one column per metric."""
        return self._reports.read()

    def metrics(self) -> DataFrame:
        """Return each ``metric`` with its zero-based ``position``, ``column_name`` and first load (``added_by``)."""
        return self._metrics.read().filter(
            F.col("position") < len(self.read().columns) - len(REPORT_KEY)
        )

    def merge(self, batch: str, load_name: str, reports: DataFrame) -> None:
        """Upsert reports that have a ``figures`` map column, replacing matching rows entirely.

        Executors compare the batch's metrics with the registry, so only new names are collected. ``METRICS`` come
        first, then the rest by name. They are registered before the rows are written, so a failure in between is safe.
        """
        spark = reports.sparkSession
        known_metrics = self._metrics.read()
        if not self._metrics.has(batch):
            new_metrics = (
                figures.build_metric_column_mapping(reports)
                .join(known_metrics, "metric", "left_anti")
                .collect()
            )
            new_metrics.sort(
                key=lambda row: ((*METRICS, row.metric).index(row.metric), row.metric)
            )
            entries = [
                (position, *row, load_name)
                for position, row in enumerate(new_metrics, known_metrics.count())
            ]
            self._metrics.append(
                batch, create_local_dataframe(spark, entries, _METRICS_SCHEMA)
            )
        existing_columns = self.read().columns[len(REPORT_KEY) :]
        pending_metrics = (
            self._metrics.read()
            .filter(F.col("position") >= len(existing_columns))
            .collect()
        )
        columns = [
            *existing_columns,
            *(entry.column_name for entry in sorted(pending_metrics)),
        ]
        self._reports.replace(
            batch,
            figures.to_metric_columns(reports, columns),
            reports.select(*REPORT_KEY),
        )
