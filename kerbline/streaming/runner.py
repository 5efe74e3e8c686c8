"""Start the queries of a streaming job and await their termination."""

from collections.abc import Callable
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.scratch import scratch_scope, stage
from kerbline.session import SHUFFLE_PARTITIONS, is_local
from kerbline.sinks.keyed_table import KeyedTable
from kerbline.sinks.outputs import resolve_output_dir
from kerbline.sources.tables import stream_table

FILES_PER_BATCH = "spark.kerbline.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000

# Use RocksDB because state outgrows the JVM heap at scale. Session settings take precedence.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row that arrives for each key.

    Streaming deduplication has no map-side combine, so each task first drops duplicates within each
    Arrow batch. This needs no state and reduces the shuffle when there are many duplicates.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [range(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)


class StreamRun:
    """Context manager that starts a job's streaming queries and awaits their termination on exit."""

    def __init__(
        self, spark: SparkSession, out_dir: str | None, job: str, every: str | None
    ):
        self.spark = spark
        self.folder = resolve_output_dir(spark, out_dir, job)
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            active_queries = [] if exc_value else self._queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in self._queries:
                query.stop()

    def read(self, data_dir: str, name: str) -> DataFrame:
        """Read a registry table as a stream, limiting the number of files per micro-batch."""
        files_per_batch = int(
            self.spark.conf.get(FILES_PER_BATCH, str(DEFAULT_FILES_PER_BATCH))
        )
        return stream_table(self.spark, data_dir, name, files_per_batch)

    def table(
        self,
        name: str,
        template_df: DataFrame,
        keys: list[str],
        split_by: list[str] | None = None,
    ) -> KeyedTable:
        """Return a keyed table in the job's output folder, with the schema of `template_df`."""
        return KeyedTable(f"{self.folder}/{name}", template_df, keys, split_by)

    def append(self, name: str, df: DataFrame) -> str:
        """Append the stream to a Parquet table, exactly once, and return its path."""
        path = f"{self.folder}/{name}"
        self._start(name, df.writeStream.format("parquet").option("path", path))
        return path

    def for_each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `handler` with each micro-batch and its ID. A batch may be replayed after a restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        self._start(
            name, df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def upsert(
        self,
        name: str,
        aggregate_df: DataFrame,
        keys: list[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> KeyedTable:
        """Upsert a streaming aggregate into a keyed table, applying `transform` to changed groups."""
        table = self.table(name, transform(aggregate_df), keys)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Staging evaluates the whole batch, so its state is saved even if it was already committed.
            table.commit(batch_id, transform(stage(batch_df).rows), action="'updated'")

        self.for_each_batch(name, aggregate_df, commit_batch)
        return table

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        conf = self.spark.conf
        defaults = dict(_ROCKSDB_STATE_CONFIG)
        if is_local(self.spark):
            # Each shuffle partition has its own state store, and small ones are not coalesced.
            defaults[SHUFFLE_PARTITIONS] = self.spark.sparkContext.defaultParallelism
        unset_keys = [key for key in defaults if conf.get(key, None) is None]
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        try:
            for key in unset_keys:
                conf.set(key, defaults[key])
            self._queries.append(writer.trigger(**self._trigger).start())
        finally:
            for key in unset_keys:
                conf.unset(key)
