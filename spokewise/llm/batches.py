"""Helpers for running Python functions on size-bounded Arrow batches within a partition."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spokewise.functions.values import as_column
from spokewise.runtime import materialize, repartition_for_compute

SLICE_BYTES = 4 << 20

# By default Spark sends Arrow batches of up to 64 MB, and both the JVM and Python hold several copies. A batch ends
# with the first row that exceeds the limit, so a limit just below SLICE_BYTES makes most batches fit in one slice.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = SLICE_BYTES * 15 // 16


def sanitized_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(as_column(name).cast("string"), lit("")))


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to the ``inputs`` as Arrow arrays.

    ``func`` must return the columns in schema order. Each call receives rows whose first input totals at most
    ``slice_size`` bytes or list elements, or a single oversized row. Only the inputs are serialized to Python.
    Sets ``BATCH_BYTES_CONFIG_KEY`` to ``BATCH_BYTES`` on the session unless it is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first_col = batch.field(0)
            sizes = (
                pc.list_value_length(first_col)
                if pa.types.is_list(first_col.type)
                else pc.binary_length(first_col)
            )
            for row_slice in slice_by_size(sizes.fill_null(0).to_numpy(), slice_size):
                columns = func(*batch[row_slice].flatten())
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Python workers are reused, so release Arrow's unused memory to make it available to later tasks.
        pa.default_memory_pool().release_unused()

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    passthrough_cols = map(as_column, df.drop(*output_schema.names).columns)
    # With a plain projection, predicate pushdown would evaluate the UDF a second time.
    return df.select(*passthrough_cols, inline(array(compute_slices(input_struct))))


def vectorize_text_function(
    func: Callable[[str], Sequence],
) -> Callable[[pa.Array], Sequence]:
    """Wrap a function that maps one text to its output values as a batch function for ``with_arrow_columns``."""
    return lambda texts: list(zip(*map(func, texts.to_pylist())))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Return the element-wise sum of the fixed-``shape`` arrays that ``func`` computes for each batch.

    Each task computes a partial sum over its partition, and Spark aggregates the partial sums by cell.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(func, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result


def build_tile_edges(
    df: DataFrame, find_edges: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
) -> DataFrame:
    """Apply ``find_edges`` to batches of complete tiles, sorted by tile, and materialize the ``(a, b)`` edges."""

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield from find_edges(batch)

    sorted_df = repartition_for_compute(df, "tile").sortWithinPartitions("tile")
    return materialize(sorted_df.mapInArrow(find_partition_edges, "a long, b long"))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align sorted batches to tile boundaries by buffering each batch's last tile until it is complete."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = pc.index(combined["tile"], combined["tile"][-1]).as_py()
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending
