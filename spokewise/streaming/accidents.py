"""Streaming jobs for accident reports. Reports may arrive arbitrarily late, so state is persisted in tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    lit,
    max_by,
    stack,
    struct,
    weekday,
    year,
)

from spokewise.functions.calendar import month_start
from spokewise.functions.geo import grid_cell
from spokewise.operators.codebook import CodeBook, label
from spokewise.operators.grid import HEAT_CELLS_PER_DEGREE
from spokewise.plans.accidents.corrections import CASE_KEY, case_bucket, case_key
from spokewise.plans.inputs import filter_geolocated_accidents
from spokewise.runtime import run_in_parallel, materialize
from spokewise.sources.incremental import MergedTable, sum_by_key
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace
from spokewise.streaming.base import StreamJob


class BoroughCountStream(StreamJob):
    """Count cases per borough, month and priority. A correction retracts the report it supersedes."""

    name = "accident_borough_counts"
    table = "cyclist_accidents"
    columns = ("id", "no_folio", "alcaldia", "fecha_even", "prioridad")
    GROUP = ("borough", "month_start", "priority")

    def __init__(self, workspace: Workspace, code_labels: DataFrame):
        super().__init__(workspace)
        self._boroughs = CodeBook(code_labels, ["alcaldia"])
        self._cases = MergedTable(
            workspace, f"streams/{self.name}/cases", case_bucket(), self._current
        )
        self._counts = MergedTable(
            workspace,
            "processed/live_accident_counts",
            year("month_start"),
            sum_by_key(self.GROUP),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "month_start", month_start("fecha_even")
        ).withColumnRenamed("prioridad", "priority")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        reports = self._boroughs.with_labels(batch_df).withColumn(
            "borough", label("alcaldia")
        )
        latest_reports = materialize(
            self._current(reports.select("id", "no_folio", *self.GROUP))
        )
        pending_merge = self._cases.prepare(latest_reports, batch_id)
        deltas = self._count_changes(latest_reports, pending_merge.stored)
        run_in_parallel(
            batch_df.sparkSession,
            pending_merge.commit,
            lambda: self._counts.merge(materialize(deltas), batch_id),
        )

    def result(self) -> DataFrame:
        return self._counts.read().filter(col("cases") > 0)

    def _count_changes(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Compute count deltas per group: +1 for each new or superseding report, -1 for each superseded one."""
        report = struct("id", *self.GROUP)
        upserts = (
            incoming.select(*case_key(), report.alias("new"))
            .join(existing.select(*case_key(), report.alias("old")), CASE_KEY, "left")
            .filter(col("old").isNull() | (col("old.id") < col("new.id")))
        )
        deltas = upserts.select(
            stack(lit(2), "new", lit(1), "old", lit(-1)).alias("filing", "cases")
        )
        return sum_by_key(self.GROUP)(
            deltas.select("filing.*", "cases").drop("id").dropna()
        )

    @staticmethod
    def _current(reports: DataFrame) -> DataFrame:
        latest = max_by(struct(*reports.columns), "id").alias("latest")
        return reports.groupBy(*case_key()).agg(latest).select("latest.*")


class HotspotStream(StreamJob):
    """Count accidents per grid cell over four-week sliding windows that start every Monday."""

    name = "accident_hot_cells"
    table = "cyclist_accidents"
    columns = ("fecha_even", "coordenada", "coordena_1")
    KEY = ("window_start", "cell_x", "cell_y")
    WINDOW_WEEKS = 4

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        quarter = year("window_start") * 10 + F.quarter("window_start")
        self._counts = MergedTable(
            workspace, "processed/live_accident_cells", quarter, sum_by_key(self.KEY)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        week_start = date_sub("fecha_even", weekday("fecha_even")).alias("monday")
        return (
            filter_geolocated_accidents(df)
            .dropna()
            .select(week_start, *grid_cell(HEAT_CELLS_PER_DEGREE))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by week so that the counts, rather than every report, are exploded into four windows.
        weekly_counts = materialize(
            batch_df.groupBy("monday", "cell_x", "cell_y").agg(
                count("*").alias("accidents")
            )
        )
        window_starts = array(
            *(date_sub("monday", 7 * offset) for offset in range(self.WINDOW_WEEKS))
        )
        self._counts.merge(
            weekly_counts.withColumn("window_start", explode(window_starts)).drop(
                "monday"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._counts.read()


def stream_accident_borough_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream accident reports into monthly case counts per borough and priority, applying corrections.

    Writes to ``processed/live_accident_counts``.
    """
    code_labels = read_table(spark, data_dir, "code_labels")
    return BoroughCountStream(Workspace(spark, out_dir), code_labels).backfill(data_dir)


def stream_accident_hot_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream accident reports into a heat map with a four-week window and a one-week slide.

    Writes to ``processed/live_accident_cells``.
    """
    return HotspotStream(Workspace(spark, out_dir)).backfill(data_dir)
