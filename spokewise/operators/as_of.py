"""As-of (point-in-time) join of events to versioned records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from spokewise.operators.ordering import with_running_max


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key_col: str,
    time_col: str,
    n_events: int | None = None,
) -> DataFrame:
    """Add ``version``, the latest row of ``versions`` with the same ``key_col`` at or before the event's ``time_col``.

    Ties go to the greatest version by its remaining columns, in column order. ``version`` is null if there is no
    match or the event's key or time is null. Events must be distinct. Both tables are sorted into one timeline and
    split into even ranges, so the cost does not depend on the number of versions or events per key.
    Passing an estimate of ``n_events`` avoids repartitioning a large timeline a second time.
    """
    value_cols = [name for name in versions.columns if name not in (key_col, time_col)]
    valid_versions = versions.dropna(subset=[key_col, time_col]).select(
        key_col, time_col, struct(time_col, *value_cols).alias("version")
    )
    timeline = valid_versions.unionByName(events, allowMissingColumns=True).withColumn(
        "_is_event", isnull("version")
    )
    order_by = [
        time_col,
        "_is_event",
        *(name for name in events.columns if name not in (key_col, time_col)),
    ]
    n_rows = None if n_events is None else n_events + valid_versions.count()
    forward_filled = with_running_max(
        timeline, "version", order_by, by=[key_col], n_rows=n_rows
    )
    return forward_filled.filter("_is_event").select(
        *events.columns, col("version_before").alias("version")
    )
