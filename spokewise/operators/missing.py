"""Missing-value profiling for any DataFrame. A value is missing if it is null or NaN.

Every function takes the DataFrame as its first argument, so it can be chained with ``DataFrame.transform``.
"""

from collections.abc import Sequence
from numbers import Real

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    sort_array,
    stack,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from spokewise.functions.values import (
    sum_columns,
    as_column,
    finite_or_null,
    is_missing,
    percent,
    integer_divide,
    deterministic_uniform,
)
from spokewise.operators.ordering import running_sums_by_id, with_rank, with_running_max
from spokewise.runtime import select_constants, materialize

SHADOW_SUFFIX = "_NA"
SPANS_PER_CHUNK = 100_000


def variable_summary(df: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Return ``variable``, ``n_missing``, ``n_cases``, ``pct_missing`` and ``rank_no`` for each column.

    Columns are ranked by descending missing count, then schema order. ``by`` produces one summary per
    group. Runs in a single pass and supports streaming DataFrames.
    """
    # Rank by sorting each group's counts as an array, because streaming does not support window functions.
    count_structs = [
        struct(
            (-count_if(is_missing(field))).alias("negated"),
            lit(i).alias("place"),
            lit(field.name).alias("variable"),
        )
        for i, field in enumerate(df.schema)
    ]
    counts = df.groupBy(*by).agg(
        count("*").alias("n_cases"), sort_array(array(*count_structs)).alias("_all")
    )
    n_missing = -col("_tally.negated")
    return counts.select("*", posexplode("_all").alias("_place", "_tally")).select(
        *counts.columns[: len(by)],
        "_tally.variable",
        n_missing.alias("n_missing"),
        "n_cases",
        percent(n_missing, "n_cases").alias("pct_missing"),
        (col("_place") + 1).alias("rank_no"),
    )


def totals(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, ``n_columns`` and the cell counts ``n_missing`` and ``n_complete``."""
    n_rows = count("*")
    n_missing = coalesce(F.sum(_count_missing_per_row(df)), lit(0))
    return df.agg(
        n_rows.alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        n_missing.alias("n_missing"),
        (n_rows * len(df.columns) - n_missing).alias("n_complete"),
    )


def case_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each row's ``keys``, with ``n_missing`` and ``pct_missing`` computed over the input columns."""
    counts = df.select(*keys, _count_missing_per_row(df).alias("n_missing"))
    return counts.withColumn("pct_missing", percent("n_missing", lit(len(df.columns))))


def variable_table(df: DataFrame) -> DataFrame:
    """Return a frequency table of per-column missing counts, most frequent first."""
    table = _tabulate_missing_counts(variable_summary(df).select("n_missing"))
    return table.withColumnsRenamed(
        {
            "n_missing": "n_missing_in_variable",
            "n": "n_variables",
            "pct": "pct_variables",
        }
    )


def case_table(df: DataFrame) -> DataFrame:
    """Return a frequency table of per-row missing counts, most frequent first."""
    table = _tabulate_missing_counts(
        df.select(_count_missing_per_row(df).alias("n_missing"))
    )
    return table.withColumnsRenamed(
        {"n_missing": "n_missing_in_case", "n": "n_cases", "pct": "pct_case"}
    )


def count_missing_patterns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count rows per missingness ``pattern``: the comma-separated names of the columns missing in a row."""
    selected = df if columns is None else df.select(*map(as_column, columns))
    pattern = concat_ws(
        ",", *(when(is_missing(field), field.name) for field in selected.schema)
    )
    grouped = selected.groupBy(
        pattern.alias("pattern"), _count_missing_per_row(selected).alias("n_variables")
    )
    return grouped.agg(count("*").alias("n_cases"))


def count_sentinel_values(df: DataFrame, sentinels: Sequence[str | Real]) -> DataFrame:
    """Return the sentinel count ``n`` per column. Strings match only string columns, and numbers only numeric ones."""

    def is_sentinel(field: StructField) -> Column:
        value_type = Real if isinstance(field.dataType, NumericType) else str
        candidates = [value for value in sentinels if isinstance(value, value_type)]
        is_comparable = candidates and isinstance(
            field.dataType, (NumericType, StringType)
        )
        return as_column(field.name).isin(candidates) if is_comparable else lit(False)

    count_structs = [
        struct(
            lit(field.name).alias("variable"),
            count_if(is_sentinel(field)).alias("n"),
            lit(field.dataType.simpleString()).alias("original_type"),
        )
        for field in df.schema
    ]
    return df.agg(array(*count_structs).alias("columns")).select(inline("columns"))


def sort_columns_by_missingness(
    df: DataFrame, most_missing_first: bool = True
) -> DataFrame:
    """Reorder columns by their number of missing values."""
    ranked = sorted(
        variable_summary(df).select("rank_no", "variable").collect(),
        reverse=not most_missing_first,
    )
    return df.select(*(as_column(row.variable) for row in ranked))


def shadow_matrix(
    df: DataFrame,
    keep: Sequence[str] = (),
    missing: object = "Missing",
    present: object = "Not Missing",
    only_missing: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and a ``<name>_NA`` missing-value indicator for each input column.

    With ``only_missing``, columns with no missing values get no indicator.
    """
    fields = df.schema.fields
    if only_missing:
        incomplete_cols = {
            row.variable for row in variable_summary(df).collect() if row.n_missing
        }
        fields = [field for field in fields if field.name in incomplete_cols]
    indicators = [
        when(is_missing(f), missing).otherwise(present).alias(f.name + SHADOW_SUFFIX)
        for f in fields
    ]
    return df.select(*map(as_column, keep), *indicators)


def bind_shadow(
    df: DataFrame,
    missing: object = "Missing",
    present: object = "Not Missing",
    only_missing: bool = False,
) -> DataFrame:
    """Append the :func:`shadow_matrix` indicator columns to the DataFrame."""
    return shadow_matrix(df, df.columns, missing, present, only_missing)


def spans(df: DataFrame, variable: str, order_by: str, span_rows: int) -> DataFrame:
    """Count a column's missing and complete values in consecutive spans of ``span_rows`` rows.

    ``order_by`` must be an integer column. For any other ordering, number the rows with ``with_rank`` first.
    """
    segments = _missingness_runs(df, variable, order_by)
    start = col("_rows_before")
    end = col("_rows_before") + col("_rows")
    first = integer_divide(start, span_rows)
    last = integer_divide(end - 1, span_rows)

    # A heavily duplicated ID can cover many full spans with identical counts. Represent each chunk of them
    # as one row until after the shuffle, so a single task does not have to generate them all.
    chunks = when(
        last - first > 1, sequence(first + 1, last - 1, lit(SPANS_PER_CHUNK))
    ).otherwise(array())
    span_ids = when(first == last, array(first)).otherwise(
        concat(array(first, last), chunks)
    )
    span = col("_span")
    chunk_end = when(span.isin(first, last), span).otherwise(
        least(span + SPANS_PER_CHUNK, last) - 1
    )
    overlap = least(end, (span + 1) * span_rows) - greatest(start, span * span_rows)
    counts = (
        segments.withColumn("_span", explode(span_ids))
        .groupBy("_span")
        .agg(
            F.max(chunk_end).alias("_until"),
            F.sum(when(col("_missing"), overlap).otherwise(0)).alias("n_missing"),
            F.sum(when(col("_missing"), 0).otherwise(overlap)).alias("n_complete"),
        )
        .select(
            explode(sequence("_span", "_until")).alias("span_counter"),
            "n_missing",
            "n_complete",
        )
    )
    pct_missing = percent("n_missing", col("n_missing") + col("n_complete"))
    return counts.withColumns(
        {"pct_missing": pct_missing, "pct_complete": 100 - pct_missing}
    )


def runs(df: DataFrame, variable: str, order_by: str) -> DataFrame:
    """Run-length encode a column's ``missing`` and ``complete`` values, sorted by ``order_by``.

    Returns a one-based ``run_no``, the state ``is_na``, ``run_length`` and ``first_<order_by>``.
    ``order_by`` must be an integer column, as in :func:`spans`.
    """
    segments = _missingness_runs(df, variable, order_by)
    # Gaps and islands: the count of preceding rows in the opposite state is constant within a run and identifies it.
    complete_before = when(col("_missing"), col("_rows_before") - col("_gaps_before"))
    run_stats = segments.groupBy(
        "_missing", complete_before.otherwise(col("_gaps_before")).alias("_run")
    ).agg(
        F.sum("_rows").alias("run_length"),
        F.min(order_by).alias("_first"),
        F.min("_rows_before").alias("_at"),
    )
    return with_rank(run_stats, ["_at"], name="run_no").select(
        "run_no",
        when(col("_missing"), "missing").otherwise("complete").alias("is_na"),
        "run_length",
        col("_first").alias(f"first_{order_by}"),
    )


def gap_report(
    df: DataFrame, order_by: str, span_rows: int, columns: Sequence[str] | None = None
) -> DataFrame:
    """Summarize gaps (runs of consecutive missing values) along ``order_by`` for ``columns``, or all columns.

    Returns ``variable``, ``n_missing``, ``n_gaps``, the ``longest_gap`` with its one-based start row, and the
    zero-based ``worst_span`` of ``span_rows`` rows with its missing count. Ties resolve to the earliest gap or span.
    ``order_by`` must be an integer column, as in :func:`spans`. All columns share the same row numbering.
    """
    columns = list(columns or df.columns)
    gaps = materialize(_gaps(df, order_by, columns))
    start = col("start")
    end = col("end")
    span = col("span")
    first = integer_divide(start, span_rows)
    last = integer_divide(end - 1, span_rows)
    overlap = least(end, (span + 1) * span_rows) - greatest(start, span * span_rows)
    # Spans fully covered by a gap all tie, so only the first of them can be the worst span.
    worst_spans = (
        gaps.withColumn(
            "span", explode(array_distinct(array(first, least(first + 1, last), last)))
        )
        .groupBy("place", "span")
        .agg(F.sum(overlap).alias("n"))
        .groupBy("place")
        .agg(
            max_by(span, struct("n", -span)).alias("worst_span"),
            F.max("n").alias("worst_span_missing"),
        )
    )
    gap_stats = gaps.groupBy("place").agg(
        F.sum(end - start).alias("n_missing"),
        count("*").alias("n_gaps"),
        F.max(end - start).alias("longest_gap"),
        max_by(start + 1, struct(end - start, -start)).alias("longest_gap_start"),
    )
    variables = select_constants(
        df.sparkSession, posexplode(lit(columns)).alias("place", "variable")
    )
    report = variables.join(gap_stats.join(worst_spans, "place"), "place", "left").drop(
        "place"
    )
    return report.fillna(
        0, ["n_missing", "n_gaps", "longest_gap", "worst_span_missing"]
    )


def fill_with_dummies(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    below: float = 0.1,
    jitter: float = 0.75,
    seed: int = 42,
) -> DataFrame:
    """Impute missing numbers with jittered values below the observed range so they can be plotted.

    Each imputed value is between one and two times ``jitter * range`` below ``(1 - below) * minimum``.
    The jitter is derived from the row's ``keys``, so it is stable across reruns and repartitioning.
    """
    bounds = df.agg(
        *(
            array(F.min(finite_or_null(c)), F.max(finite_or_null(c))).cast(
                "array<double>"
            )
            for c in columns
        )
    ).first()
    imputed = {}
    for name, (low, high) in zip(columns, bounds):
        noise = deterministic_uniform(seed, lit(name), *keys)
        dummy = (
            None
            if low is None
            else low - below * low + (noise - 2) * jitter * (high - low)
        )
        imputed[name] = when(is_missing(df.schema[name]), dummy).otherwise(
            as_column(name).cast("double")
        )
    return df.withColumns(imputed)


def build_scatter_data(
    df: DataFrame, x: str, y: str, keys: Sequence[str], **dummy_options: float
) -> DataFrame:
    """Return ``x`` and ``y`` with dummies for missing values, plus ``x_na``, ``y_na`` and ``nullity`` flags."""
    x_na = is_missing(df.schema[x])
    y_na = is_missing(df.schema[y])
    flagged = df.select(
        *keys,
        as_column(x).alias("x"),
        as_column(y).alias("y"),
        x_na.alias("x_na"),
        y_na.alias("y_na"),
        (x_na | y_na).alias("nullity"),
    )
    return fill_with_dummies(flagged, ["x", "y"], keys, **dummy_options)


def _count_missing_per_row(df: DataFrame) -> Column:
    return sum_columns(is_missing(field).cast("int") for field in df.schema)


def _missingness_runs(df: DataFrame, variable: str, order_by: str) -> DataFrame:
    """Return segments of ``_rows`` rows with the same missingness, with counts of preceding rows and missing values."""
    _require_integer(df, order_by)
    is_na = is_missing(df.schema[variable])
    rows = df.select(
        order_by,
        is_na.alias("_missing"),
        lit(1).alias("_rows"),
        is_na.cast("int").alias("_gaps"),
    )
    return running_sums_by_id(rows, ["_rows", "_gaps"], [order_by, "_missing"])


def _gaps(df: DataFrame, order_by: str, columns: Sequence[str]) -> DataFrame:
    """Return each gap's column index (``place``) and zero-based row offsets ``start`` and ``end`` (exclusive)."""
    _require_integer(df, order_by)
    na_cols = array(
        *(when(is_missing(df.schema[name]), i) for i, name in enumerate(columns))
    )
    rows = df.select(
        as_column(order_by).alias("id"),
        array_compact(na_cols).alias("lacking"),
        lit(1).alias("rows"),
    )
    numbered = running_sums_by_id(rows, ["rows"], ["id", "lacking"]).withColumn(
        "place", explode("lacking")
    )
    # Emit +1 where each missing segment starts and -1 where it ends. Adjacent deltas cancel, leaving gap boundaries.
    offset = col("rows_before")
    deltas = stack(lit(2), offset, lit(1), offset + col("rows"), lit(-1)).alias(
        "end", "step"
    )
    net_deltas = (
        numbered.select("place", deltas)
        .groupBy("place", "end")
        .agg(F.sum("step").alias("step"))
    )
    gap_ends = with_running_max(
        net_deltas.filter("step != 0"), "end", ["end"], by=["place"]
    ).filter("step < 0")
    return gap_ends.select("place", col("end_before").alias("start"), "end")


def _require_integer(df: DataFrame, name: str) -> None:
    if not isinstance(df.schema[name].dataType, IntegralType):
        raise TypeError(f"{name} must be an integer column")


def _tabulate_missing_counts(counts: DataFrame) -> DataFrame:
    """Return the frequency, percentage and rank of each ``n_missing``. Cardinality is bounded by the table's width."""
    frequencies = counts.groupBy("n_missing").agg(count("*").alias("n"))
    aggregated = frequencies.agg(
        sort_array(collect_list(struct(-col("n"), "n_missing", "n"))).alias("ranked"),
        F.sum("n").alias("total"),
    )
    return aggregated.select(
        "total", posexplode("ranked").alias("place", "entry")
    ).select(
        "entry.n_missing",
        "entry.n",
        percent(col("entry.n"), "total").alias("pct"),
        (col("place") + 1).alias("rank_no"),
    )
