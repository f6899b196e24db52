"""Incrementally updated tables with idempotent merges and appends."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, lit, pmod

from spokewise.functions.idsets import (
    bitmap_word_agg,
    bitmap_word_contains,
    bitmap_word_index,
)
from spokewise.functions.values import ColumnOrName, integer_divide
from spokewise.operators.joins import lookup
from spokewise.runtime import run_in_parallel, materialize
from spokewise.sources.workspace import TableVersion, Workspace

BUCKET_COLUMN = "bucket"
N_ID_BUCKETS = 1024

# Up to this many ingested rows, rewriting a table is cheaper than maintaining many small partitions.
SMALL_TABLE_ROWS = 1_000_000
SINGLE_BUCKET = "all"

# Each task writes one file per bucket it holds. Above this many buckets, it is worth rebalancing by bucket first.
FEW_BUCKETS = 32

# A bucket's latest run is compacted only together with at least 1 / RUN_GROWTH_FACTOR times as many newer rows.
RUN_GROWTH_FACTOR = 2

# Maps each bucket to its runs, oldest first. A run is [number of the version that stores it, input row count].
Runs = dict[str, list[list[int]]]

Transform = Callable[[DataFrame], DataFrame]


def id_bucket(id_column: ColumnOrName, ids_per_range: int = 1 << 20) -> Column:
    """Assign id ranges round-robin to a fixed number of buckets, so that recent ids fall into only a few."""
    return pmod(integer_divide(id_column, ids_per_range), lit(N_ID_BUCKETS))


def sum_by_key(key: Sequence[str]) -> Transform:
    """Return a ``combine`` function for count tables that groups by ``key`` and sums all other columns."""
    return lambda rows: rows.groupBy(*key).agg(
        *(F.sum(c).alias(c) for c in rows.columns if c not in key)
    )


class PendingMerge(NamedTuple):
    """A prepared merge. ``stored`` holds the existing rows of the affected buckets; ``commit`` applies the changes."""

    stored: DataFrame
    commit: Callable[[], None]


class MergedTable:
    """A merge-on-read table in which each merge writes about as many rows as it changes.

    ``bucket`` is a non-null integer expression of the key with a bounded range, such as the month.
    ``combine`` reduces rows to one per key, and must be associative and commutative.

    As in an LSM tree, each bucket is stored as a few runs that are combined on read. A merge adds a run to each
    affected bucket and compacts only those earlier runs that are not much larger. Each row is therefore rewritten
    a logarithmic number of times, even if every delivery affects every bucket.

    Merges are idempotent: changes are numbered, and each is applied to the last version before that number.
    Retrying an interrupted merge produces the same table, whether or not the first attempt committed.
    """

    def __init__(
        self, workspace: Workspace, name: str, bucket: Column, combine: Transform
    ):
        self.workspace = workspace
        self.name = name
        self._bucket = bucket.cast("string")
        self._combine = combine

    def next_change_no(self) -> int:
        """Return the next change number, or 0 for a new table."""
        version = self.workspace.current(self.name)
        return version.notes["change_no"] + 1 if version else 0

    def has_label(self, label: str) -> bool:
        """Return whether a change with this label has been merged."""
        return any(
            version.notes["label"] == label
            for version in self.workspace.versions(self.name)
        )

    def read(self) -> DataFrame:
        """Read the whole table."""
        version = self.workspace.require(self.name)
        return self._combined(version, version.notes["runs"])

    def merge(
        self, changes: DataFrame, change_no: int, label: str | None = None
    ) -> None:
        """Merge ``changes`` into the table. They are evaluated twice, so pass a scan or a materialized DataFrame."""
        self.prepare(changes, change_no, label).commit()

    def prepare(
        self, changes: DataFrame, change_no: int, label: str | None = None
    ) -> PendingMerge:
        """Prepare a :meth:`merge` without committing it, so the caller can inspect the rows it will replace."""
        change_counts = dict(changes.groupBy(self._bucket).count().collect())
        base_version = self._before(change_no)
        runs: Runs = dict(base_version.notes["runs"]) if base_version else {}
        affected_runs = {
            bucket: runs[bucket]
            for bucket in (SINGLE_BUCKET, *change_counts)
            if bucket in runs
        }
        existing_df = (
            self._combined(base_version, affected_runs)
            if base_version
            else changes.limit(0)
        )
        n_ingested = sum(change_counts.values()) + (
            base_version.notes["rows_taken"] if base_version else 0
        )

        def commit() -> None:
            is_small = n_ingested <= SMALL_TABLE_ROWS and runs.keys() <= {SINGLE_BUCKET}
            retained, to_compact, sizes = _plan_compaction(runs, change_counts)
            rows = self._combine(
                self._scan(base_version, to_compact).unionByName(changes)
                if base_version
                else changes
            )
            rows = rows.withColumn(
                BUCKET_COLUMN, lit(SINGLE_BUCKET) if is_small else self._bucket
            )
            if not is_small and len(change_counts) > FEW_BUCKETS:
                rows = rows.hint("rebalance", BUCKET_COLUMN)
            version_no = self.workspace.next_number(self.name)

            def save(path: str) -> dict:
                rows.write.save(path, "parquet", partitionBy=BUCKET_COLUMN)
                partition_specs = [
                    name.partition("=") for name in self.workspace.files.names(path)
                ]
                written_buckets = [
                    bucket
                    for column, _, bucket in partition_specs
                    if column == BUCKET_COLUMN
                ]
                updated = {
                    b: [*retained.get(b, []), [version_no, sizes.get(b, 0)]]
                    for b in written_buckets
                }
                return {
                    "change_no": change_no,
                    "label": label,
                    "rows_taken": n_ingested,
                    "runs": retained | updated,
                }

            self.workspace.publish(self.name, save, "parquet", rows.schema)

        return PendingMerge(existing_df, commit)

    def obsolete_folders(self) -> list[str]:
        """Return version directories safe to delete, as neither the table nor a retry of its last merge needs them."""
        latest = self.workspace.require(self.name)
        snapshots = [
            snapshot
            for snapshot in (latest, self._before(latest.notes["change_no"]))
            if snapshot
        ]
        in_use = {
            number
            for snapshot in snapshots
            for runs in snapshot.notes["runs"].values()
            for number, _ in runs
        }
        in_use |= {snapshot.number for snapshot in snapshots}
        return [
            version.path
            for version in self.workspace.versions(self.name)
            if version.number not in in_use
        ]

    def _before(self, change_no: int) -> TableVersion | None:
        versions = self.workspace.versions(self.name)
        return next(
            (version for version in versions if version.notes["change_no"] < change_no),
            None,
        )

    def _combined(self, version: TableVersion, runs: Runs) -> DataFrame:
        """Return one row per key for the given buckets. Buckets with a single run skip the combine step."""
        multi_run = {
            bucket: run_list for bucket, run_list in runs.items() if len(run_list) > 1
        }
        single_run_df = self._scan(
            version, {b: run_list for b, run_list in runs.items() if b not in multi_run}
        )
        return (
            single_run_df.unionByName(self._combine(self._scan(version, multi_run)))
            if multi_run
            else single_run_df
        )

    def _scan(self, version: TableVersion, runs: Runs) -> DataFrame:
        locations = [
            (bucket, number)
            for bucket, run_list in runs.items()
            for number, _ in run_list
        ]
        paths = [
            f"{self.workspace.path(self.name, number)}/{BUCKET_COLUMN}={bucket}"
            for bucket, number in locations
        ]
        return (
            self.workspace.spark.read.schema(version.schema)
            .parquet(*paths)
            .drop(BUCKET_COLUMN)
        )


class IdDeduplicator:
    """Deduplicates rows by id across all deliveries before merging them into a table.

    Rows that share the integer ``id_column`` must be exact duplicates. ``to_changes`` converts new rows into
    table changes. Previously seen ids are persisted as bitmaps in a state table, not held in executor memory.
    """

    def __init__(self, table: MergedTable, id_column: str, to_changes: Transform):
        self._table = table
        self._id = id_column
        self._to_changes = to_changes
        self._seen = MergedTable(
            table.workspace,
            f"state/{table.name}",
            id_bucket("_word", 1 << 16),
            _merge_bitmap_words,
        )

    def deliver(self, rows: DataFrame, name: str) -> None:
        """Merge a named delivery. If the name was already merged, skip the delivery without reading it."""
        if not self._table.has_label(name):
            self.merge(rows, self._table.next_change_no(), name)

    def merge(self, rows: DataFrame, change_no: int, label: str | None = None) -> None:
        """Merge the rows whose ids did not appear in any earlier change."""
        keyed = rows.withColumn("_word", bitmap_word_index(self._id))
        bitmap = materialize(
            keyed.groupBy("_word").agg(
                bitmap_word_agg(self._id).alias("_bits"), count("*").alias("n")
            )
        )
        state_merge = self._seen.prepare(bitmap.drop("n"), change_no)

        def prepare_table_merge() -> PendingMerge:
            new_rows = rows
            if change_no > 0:
                joined = lookup(keyed, state_merge.stored, ["_word"])
                new_rows = joined.filter(
                    ~bitmap_word_contains("_bits", self._id)
                ).select(*rows.columns)
            if not bitmap.filter(col("n") > bit_count("_bits")).isEmpty():
                new_rows = new_rows.distinct()
            return self._table.prepare(self._to_changes(new_rows), change_no, label)

        table_merge, _ = run_in_parallel(
            rows.sparkSession, prepare_table_merge, state_merge.commit
        )
        # Commit the table last. If the job fails before this point, the retry reuses the change number,
        # which rolls back the seen-id state.
        table_merge.commit()


class BatchLog:
    """An append-only table with one entry per streaming micro-batch. Replayed batches are ignored."""

    def __init__(self, workspace: Workspace, name: str):
        self._workspace = workspace
        self._name = name

    def append(self, rows: DataFrame, batch_no: int) -> None:
        """Append a batch unless it is already in the log."""
        latest = self._workspace.current(self._name)
        if latest is None or latest.notes["batch_no"] < batch_no:
            self._workspace.write(rows, self._name, notes={"batch_no": batch_no})

    def read(self) -> DataFrame:
        """Read all committed batches."""
        paths = [version.path for version in self._workspace.versions(self._name)]
        return self._workspace.spark.read.schema(
            self._workspace.require(self._name).schema
        ).parquet(*paths)


def _plan_compaction(
    runs: Runs, change_counts: Mapping[str, int]
) -> tuple[Runs, Runs, dict[str, int]]:
    """Return the runs to retain, the runs to compact and the new run sizes, given incoming row counts per bucket."""
    retained = {}
    to_compact = {}
    sizes = dict(change_counts)
    for bucket, run_list in runs.items():
        n_retained = 0 if bucket == SINGLE_BUCKET else len(run_list)
        while (
            bucket in sizes
            and n_retained
            and run_list[n_retained - 1][1] <= RUN_GROWTH_FACTOR * sizes[bucket]
        ):
            n_retained -= 1
            sizes[bucket] += run_list[n_retained][1]
        to_compact[bucket] = run_list[n_retained:]
        if n_retained:
            retained[bucket] = run_list[:n_retained]
    return retained, to_compact, sizes


def _merge_bitmap_words(words: DataFrame) -> DataFrame:
    return words.groupBy("_word").agg(bit_or("_bits").alias("_bits"))
