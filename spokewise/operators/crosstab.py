"""Dense cross-tabulations in long and wide format."""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    when,
)

from spokewise.functions.values import as_column, null_to_zero, integer_divide
from spokewise.operators.ordering import with_rank
from spokewise.runtime import collect_at_most, materialize, repartition_for_compute

# Maximum number of categories to inline as literals in the query plan. Above this, a sharded join is used.
MAX_LISTED_CATEGORIES = 10_000
CATEGORIES_PER_SHARD = 1_000

# Spark and most readers perform poorly on very wide tables, so wide output is split into blocks of this size.
CATEGORIES_PER_TABLE = 1_000


class CrossTabs:
    """Compute multiple cross-tabs of a DataFrame in a single scan.

    ``tabs`` maps each cross-tab's name to its string columns ``(row, category)``. Records with a null in
    either column are excluded from that cross-tab. Cells hold record counts, or the sum of ``value`` if given.
    """

    def __init__(
        self,
        df: DataFrame,
        tabs: Mapping[str, tuple[str, str]],
        value: Column | None = None,
    ):
        cell_keys = [
            struct(
                lit(tab).alias("tab"),
                as_column(row).alias("row"),
                as_column(category).alias("category"),
            )
            for tab, (row, category) in tabs.items()
        ]
        records = df.select(
            inline(array(*cell_keys)),
            (lit(1) if value is None else value).alias("value"),
        )
        records = records.dropna(subset=["row", "category"])
        self._cells = materialize(
            records.groupBy("tab", "row", "category").agg(F.sum("value").alias("value"))
        )
        self._rows = self._cells.groupBy("tab", "row").agg(
            null_to_zero(F.sum("value")).alias("row_total")
        )
        self._categories = self._cells.select("tab", "category").distinct()

        self._listed = None
        if (
            collected := collect_at_most(self._categories, MAX_LISTED_CATEGORIES)
        ) is not None:
            self._listed = {
                tab: sorted(pair.category for pair in collected if pair.tab == tab)
                for tab in tabs
            }

    def long(self, **aliases: str) -> DataFrame:
        """Return ``tab``, ``row``, ``category`` and ``value`` for every cell, filling empty cells with 0.

        ``aliases`` renames any of these columns.
        """
        return self._fill(self._rows).withColumnsRenamed(aliases)

    def ranked(self, row: str = "row", **aliases: str) -> DataFrame:
        """Return :meth:`long` output with ``<row>_total`` and ``<row>_rank`` (by descending total, then name)."""
        rows = with_rank(
            self._rows, [desc("row_total"), "row"], by=["tab"], name="row_rank"
        )
        row_aliases = {
            "row": row,
            "row_total": f"{row}_total",
            "row_rank": f"{row}_rank",
        }
        return self._fill(rows, "row_total", "row_rank").withColumnsRenamed(
            row_aliases | aliases
        )

    def wide(self, tab: str, row_name: str) -> Iterator[DataFrame]:
        """Pivot a cross-tab to a ``total`` and one column per category. Duplicate names get an underscore suffix.

        Yields one DataFrame per block of ``CATEGORIES_PER_TABLE`` sorted categories, each containing all rows.
        """
        for categories in self._category_blocks(tab):
            position = array_position(
                lit(categories).cast("array<string>"), col("category")
            )
            cell = when(position > 0, struct(position, "value"))
            rows = self._cells.filter(col("tab") == tab).groupBy("row")
            aggregated = rows.agg(
                null_to_zero(F.sum("value")).alias("total"),
                collect_list(cell).alias("cells"),
            )
            columns = (
                f"coalesce(cells[{i}L], 0)" for i in range(1, len(categories) + 1)
            )
            table = aggregated.withColumn(
                "cells", map_from_entries("cells")
            ).selectExpr("row", "total", *columns)
            yield table.toDF(*_deduplicate_names([row_name, "total", *categories]))

    def _category_blocks(self, tab: str) -> Iterator[list[str]]:
        """Yield a cross-tab's sorted categories, collecting at most ``CATEGORIES_PER_TABLE`` at a time."""
        if self._listed is not None and len(self._listed[tab]) <= CATEGORIES_PER_TABLE:
            yield self._listed[tab]
            return
        ranked = materialize(
            with_rank(self._categories.filter(col("tab") == tab), ["category"])
        )
        block_index = integer_divide(col("rank_no") - 1, CATEGORIES_PER_TABLE)
        for i in range(max(1, math.ceil(ranked.count() / CATEGORIES_PER_TABLE))):
            yield sorted(
                row.category for row in ranked.filter(block_index == i).collect()
            )

    def _fill(self, rows: DataFrame, *keep: str) -> DataFrame:
        cells = self._with_categories(rows).join(
            self._cells, ["tab", "row", "category"], "left"
        )
        return cells.select(
            "tab", "row", "category", null_to_zero("value").alias("value"), *keep
        )

    def _with_categories(self, rows: DataFrame) -> DataFrame:
        """Pair each row with every category of its cross-tab, using inlined literals or a sharded join."""
        if self._listed is not None:
            by_tab = (
                when(col("tab") == tab, lit(categories))
                for tab, categories in self._listed.items()
            )
            return rows.withColumn(
                "category", explode(coalesce(*by_tab).cast("array<string>"))
            )
        n_shards = 1 + self._categories.count() // CATEGORIES_PER_SHARD
        sharded = self._categories.withColumn(
            "_shard", pmod(F.hash("category"), lit(n_shards))
        )
        replicated = rows.withColumn(
            "_shard", explode(sequence(lit(0), lit(n_shards - 1)))
        )
        return repartition_for_compute(replicated, "tab", "_shard").join(
            sharded.hint("merge"), ["tab", "_shard"]
        )


def _deduplicate_names(names: Sequence[str]) -> list[str]:
    """Make column names unique ignoring case, as Spark and most readers require."""
    seen: dict[str, str] = {}
    for name in names:
        while not name or name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())
