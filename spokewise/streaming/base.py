"""Base class for streaming jobs: a Parquet file source, checkpointing and historical backfill."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokewise.runtime import SHUFFLE_PARTITIONS_KEY
from spokewise.sources.deliveries import (
    MIN_DELIVERIES,
    delivery_count,
    read_with_delivery_number,
)
from spokewise.sources.files import FileSystemClient
from spokewise.sources.schemas import SCHEMAS
from spokewise.sources.tables import enforce_schema, table_path
from spokewise.sources.workspace import TableVersion, Workspace

BYTES_PER_PARTITION = 32 << 20

_query_start_lock = threading.Lock()


class HistoryChangedError(RuntimeError):
    """Raised when resuming a backfill whose raw table has changed since the backfill started."""


class StreamJob(ABC):
    """Incrementally update a persisted result as files of one raw table land in a directory.

    Spark's checkpoint tracks the files in each micro-batch, and :meth:`absorb` is idempotent when a batch
    is replayed, so a stream can stop at any point and resume with exactly-once semantics.
    A workspace has one checkpoint per job, so always start a job on the same source directory.

    ``partitions`` is the number of shuffle and state partitions and defaults to the session's setting. Every
    state partition is written on each batch, even when empty, and the count is fixed on the first run.
    """

    name: str
    table: str
    columns: Sequence[str]
    needs_arrival_order = False
    output_mode = "append"
    partitions: int | None = None

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.inbox = workspace.path(f"streams/{self.name}/inbox")

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of transformed rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the persisted result as of the last completed batch."""

    def start(
        self, source_dir: str, batch_bytes: int | None = None, **trigger_options: object
    ) -> StreamingQuery:
        """Start a streaming query on a directory, with a trigger such as ``processingTime="1 minute"``."""
        reader = self.workspace.spark.readStream.schema(SCHEMAS[self.table])
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        writer = (
            self.transform(reader.parquet(str(source_dir)).select(*self.columns))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.absorb)
            .option(
                "checkpointLocation",
                self.workspace.path(f"streams/{self.name}/checkpoint"),
            )
            .trigger(**trigger_options)
        )
        return _start_with_partitions(self.workspace.spark, writer, self.partitions)

    def drain(self, source_dir: str, batch_bytes: int | None = None) -> None:
        """Process all new files in the directory, then stop."""
        self.start(source_dir, batch_bytes, availableNow=True).awaitTermination()

    def backfill(self, data_dir: str) -> DataFrame:
        """Replay the raw table through the stream in several micro-batches and return the result.

        A table with enough files is read in place, unless the job requires rows in arrival order.
        Otherwise it is split into deliveries, which are moved into :attr:`inbox` one at a time.
        """
        spark = self.workspace.spark
        path = table_path(data_dir, self.table)
        source_fs = FileSystemClient(spark, path)
        enforce_schema(spark.read.parquet(path), self.table)

        total_bytes = source_fs.size(path)
        batch_bytes = total_bytes // delivery_count(total_bytes) + 1
        if self.partitions is None:
            self.partitions = max(
                spark.sparkContext.defaultParallelism,
                batch_bytes // BYTES_PER_PARTITION,
            )

        inbox_exists = self.workspace.files.exists(self.inbox)
        if (
            self.needs_arrival_order
            or inbox_exists
            or source_fs.count(path) < MIN_DELIVERIES
        ):
            self._land_deliveries(self._stage(data_dir, source_fs.fingerprint(path)))
        else:
            self.drain(path, batch_bytes)
        return self.result()

    def _stage(self, data_dir: str, fingerprint: str) -> TableVersion:
        """Stage the required columns of the raw table, partitioned by delivery, once per workspace."""
        staging_table = f"streams/{self.name}/backfill"
        if self.workspace.current(staging_table) is None:
            history = read_with_delivery_number(
                self.workspace.spark, data_dir, self.table
            ).select(*self.columns, "delivery")
            self.workspace.write(
                history,
                staging_table,
                partition_by=["delivery"],
                notes={"source": fingerprint},
            )
        staged = self.workspace.require(staging_table)
        if staged.notes["source"] != fingerprint:
            raise HistoryChangedError(
                f"{self.table} has changed since its backfill began; use a new output folder"
            )
        return staged

    def _land_deliveries(self, staged: TableVersion) -> None:
        """Drain the inbox, then move each pending delivery into it and process it as a separate batch."""
        fs = self.workspace.files
        inbox_glob = f"{self.inbox}/*"
        pending = [
            int(name.partition("=")[2])
            for name in fs.names(staged.path)
            if name.startswith("delivery=")
        ]
        fs.make_folder(self.inbox)
        if not pending and not fs.names(self.inbox):
            # Run one batch even for an empty source so that the output tables are created.
            self.workspace.scan(staged).drop("delivery").write.parquet(
                f"{self.inbox}/backfill-0"
            )
        if fs.names(self.inbox):
            self.drain(inbox_glob)
        for delivery in sorted(pending):
            fs.move(
                f"{staged.path}/delivery={delivery}",
                f"{self.inbox}/backfill-{delivery}",
            )
            self.drain(inbox_glob)


def _start_with_partitions(
    spark: SparkSession, writer: DataStreamWriter, num_partitions: int | None
) -> StreamingQuery:
    """Start a query with a temporary override of the shuffle partition count.

    A query copies the session config on start, so the original value can be restored immediately.
    """
    with _query_start_lock:
        original_value = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, num_partitions or original_value)
        try:
            return writer.start()
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_value)
