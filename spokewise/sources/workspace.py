"""Versioned storage for a study's ``interim``, ``processed`` and ``models`` output tables."""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokewise.runtime import run_in_parallel, get_shared_dir
from spokewise.sources.files import FileSystemClient

logger = logging.getLogger(__name__)

COMMIT_MARKER = "_FINISHED.json"
OUTPUT_DIR_KEY = "spark.spokewise.output.dir"

# A CSV dialect that round-trips any string. Null is written as an empty field and the empty string as "".
# The reader can distinguish them only if its nullValue option is set to a different sentinel.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
CSV_READ_OPTIONS = {
    "multiLine": "true",
    "nullValue": "\0null",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
WRITE_OPTIONS = {"csv": CSV_DIALECT}
READ_OPTIONS = {"csv": CSV_DIALECT | CSV_READ_OPTIONS}


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one committed version of a table."""

    number: int
    path: str
    file_format: str
    schema: StructType
    notes: dict


class Workspace:
    """Named, versioned tables under one root directory, each replaced atomically.

    A write saves data to a new directory such as ``processed/flows/v000002`` and then adds a commit marker.
    Readers use the latest committed version, so a rerun replaces a table without duplicating rows and a failed
    write leaves the previous version readable. Nothing is ever deleted. Each table supports one writer at a time.

    If ``root`` is omitted, it defaults to ``spark.spokewise.output.dir`` or, if that is unset, to a
    new subdirectory of the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        root = root or spark.conf.get(OUTPUT_DIR_KEY, None)
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
        )
        self.files = FileSystemClient(spark, self.root)
        self._finished: dict[str, TableVersion] = {}
        self._next_numbers: dict[str, int] = {}

    def path(self, name: str, version: int | None = None) -> str:
        """Return the directory of a table, or of one of its versions."""
        return (
            f"{self.root}/{name}"
            if version is None
            else f"{self.root}/{name}/v{version:06d}"
        )

    def next_number(self, name: str) -> int:
        """Return the version number for the next write. Numbers of uncommitted versions are never reused."""
        if name not in self._next_numbers:
            version_dirs = [
                entry
                for entry in self.files.names(self.path(name))
                if re.fullmatch(r"v\d+", entry)
            ]
            self._next_numbers[name] = (
                max((int(version_dir[1:]) for version_dir in version_dirs), default=0)
                + 1
            )
        # A stream adds a version per batch, so list the directory only once and continue from the cached number.
        version_no = self._next_numbers[name]
        while self.files.exists(self.path(name, version_no)):
            version_no += 1
        self._next_numbers[name] = version_no
        return version_no

    def write(
        self,
        df: DataFrame,
        name: str,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new version of a table and return a DataFrame that reads it back."""
        writer = df.write.format(file_format).options(
            **WRITE_OPTIONS.get(file_format, {})
        )

        def save(path: str) -> Mapping | None:
            writer.save(path, partitionBy=list(partition_by) or None)
            return notes

        return self.scan(self.publish(name, save, file_format, df.schema))

    def publish(
        self,
        name: str,
        save: Callable[[str], Mapping | None],
        file_format: str,
        schema: StructType,
    ) -> TableVersion:
        """Call ``save`` to write a new version directory, then commit it with any notes that ``save`` returns."""
        version_no = self.next_number(name)
        path = self.path(name, version_no)
        version = TableVersion(
            version_no, path, file_format, schema, dict(save(path) or {})
        )
        marker = {
            "format": file_format,
            "schema": schema.jsonValue(),
            "notes": version.notes,
        }
        self.files.write_text(f"{version.path}/{COMMIT_MARKER}", json.dumps(marker))
        logger.info("stored %s", version.path)
        return version

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write several Parquet tables concurrently and return DataFrames that read them back, in input order."""
        return run_in_parallel(
            self.spark, *(partial(self.write, df, name) for name, df in tables.items())
        )

    def write_blocks(self, blocks: Iterable[DataFrame], name: str) -> None:
        """Write a table's column blocks as ``name``, ``name_2`` and so on.

        The first block is written last, and its notes list the other blocks under ``further_blocks``.
        """
        blocks = iter(blocks)
        first_block, other_block_names = next(blocks), []
        for block_no, block in enumerate(blocks, start=2):
            other_block_names.append(f"{name}_{block_no}")
            self.write(block, other_block_names[-1])
        self.write(first_block, name, notes={"further_blocks": other_block_names})

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.scan(self.require(name))

    def scan(self, version: TableVersion) -> DataFrame:
        """Read a specific version using the schema it was written with."""
        options = READ_OPTIONS.get(version.file_format, {})
        df = self.spark.read.load(
            version.path, version.file_format, version.schema, **options
        )
        in_schema_order = df.columns == version.schema.names
        return df if in_schema_order else df.select(*version.schema.names)

    def current(self, name: str) -> TableVersion | None:
        """Return the latest committed version of a table, or ``None`` if there is none."""
        return next(self.versions(name), None)

    def require(self, name: str) -> TableVersion:
        """Return the latest committed version of a table, or raise ``FileNotFoundError`` if there is none."""
        version = self.current(name)
        if version is None:
            raise FileNotFoundError(f"{self.path(name)} has no finished version")
        return version

    def versions(self, name: str) -> Iterator[TableVersion]:
        """Yield the committed versions of a table, newest first."""
        for version_no in range(self.next_number(name) - 1, 0, -1):
            path = self.path(name, version_no)
            if path not in self._finished and self.files.exists(
                f"{path}/{COMMIT_MARKER}"
            ):
                marker = json.loads(self.files.read_text(f"{path}/{COMMIT_MARKER}"))
                schema = StructType.fromJson(marker["schema"])
                self._finished[path] = TableVersion(
                    version_no, path, marker["format"], schema, marker["notes"]
                )
            if path in self._finished:
                yield self._finished[path]
