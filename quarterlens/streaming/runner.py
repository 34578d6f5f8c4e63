"""Helpers for reading input tables as streams and running streaming queries over all available data."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quarterlens.plans.inputs import digest
from quarterlens.sources.schemas import INPUT_TABLES
from quarterlens.sources.stages import is_stage_complete, read_stage, replacing
from quarterlens.sources.storage import Location
from quarterlens.sources.tables import table_path

# Target number of micro-batches for a backlog. More are used if a batch would exceed the file limit.
BACKLOG_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000

# State grows with the data, so it is kept on disk rather than on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, job_dir: Location
) -> DataFrame:
    """Stream an input table with its declared schema, limiting the number of files per micro-batch.

    A directory is streamed in place. Spark cannot stream a single file, so one is split into
    several files under ``arrivals`` in the job directory, and later runs append any new rows.
    A stream cannot retract rows, so deleting rows from that source file raises an error.
    """
    source = Location(spark, table_path(data_dir, name))
    if not source.is_folder():
        source = _copy_to_landing_dir(source, INPUT_TABLES[name], job_dir)
    num_files = len(read_stage(source, INPUT_TABLES[name]).inputFiles())
    files_per_batch = min(
        max(math.ceil(num_files / BACKLOG_BATCHES), 1), _MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(INPUT_TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source.path)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, no matter how far apart the duplicates arrive.

    Streaming deduplication does no partial aggregation before its shuffle, so every copy of a row would
    reach the same task. To limit skew, duplicates within each Arrow batch are dropped first.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates()


@contextmanager
def cached(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Eagerly cache a DataFrame for the block so the optimizer knows its size, and yield it with its row count."""
    rows = rows.persist()
    try:
        yield rows, rows.count()
    finally:
        rows.unpersist()


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[str, DataFrame], object],
    reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataStreamWriter:
    """Build a writer that calls ``batch_handler`` with each batch's name and new or updated rows, after ``reduce``.

    On restart, the last batch may be replayed under the same name, which lets the target table skip it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Caching computes every partition, which a stateful stream needs even if the batch is skipped.
        with cached(reduce(batch_df)) as (reduced_df, row_count):
            if row_count:
                batch_handler(f"batch-{batch_id}", reduced_df)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def for_each_file_batch(
    stream: DataFrame, batch_handler: Callable[[str, DataFrame], object]
) -> DataStreamWriter:
    """Like :func:`for_each_batch`, but for stateless file streams, where rereading is cheaper than caching."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            batch_handler(f"batch-{batch_id}", batch_df)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def build_append_writer(stream: DataFrame, table_dir: Location) -> DataStreamWriter:
    """Build a writer that appends each row to a Parquet table exactly once."""
    return stream.writeStream.format("parquet").option("path", table_dir.path)


def run_available_now(job_dir: Location, /, **writers: DataStreamWriter) -> None:
    """Run the writers concurrently over all available data, checkpointing each under ``progress/NAME``."""
    with ExitStack() as stack:
        queries = []
        for name, writer in writers.items():
            with _session_defaults(job_dir.spark, _ROCKSDB_STATE_CONFIG):
                query = writer.trigger(availableNow=True).start(
                    checkpointLocation=(job_dir / "progress" / name).path
                )
            stack.callback(query.stop)
            queries.append(query)
        for query in queries:
            query.awaitTermination()


def _copy_to_landing_dir(
    source_file: Location, schema: str, job_dir: Location
) -> Location:
    def append_files(rows: DataFrame, target: Location) -> None:
        rows.write.option(
            "maxRecordsPerFile", math.ceil(rows.count() / BACKLOG_BATCHES)
        ).parquet(target.path, "append")

    landing_dir = job_dir / "arrivals"
    marker_file = job_dir / "delivered" / digest(source_file.fingerprint())
    if marker_file.exists():
        return landing_dir
    source_df = read_stage(source_file, schema)
    if is_stage_complete(landing_dir):
        existing_df = read_stage(landing_dir, schema)
        if not existing_df.exceptAll(source_df).isEmpty():
            raise ValueError(
                f"{source_file.path} has lost rows that were already streamed; use a new output_dir"
            )
        append_files(source_df.exceptAll(existing_df), landing_dir)
    else:
        with replacing(landing_dir) as temp_dir:
            append_files(source_df, temp_dir)
    marker_file.write_text(source_file.path)
    return landing_dir


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
