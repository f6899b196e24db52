"""Accident case upserts. Reports that share a folio are versions of one case, and the latest is current."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from spokewise.sources.deliveries import split_into_deliveries
from spokewise.sources.incremental import MergedTable, IdDeduplicator, id_bucket
from spokewise.sources.tables import enforce_schema
from spokewise.sources.workspace import Workspace

CASE_KEY = ["unfiled", "case_no"]


def case_key() -> list[Column]:
    """Return the key columns that identify a case. A report without a folio is treated as a separate case."""
    return [
        col("no_folio").isNull().alias("unfiled"),
        coalesce("no_folio", "id").alias("case_no"),
    ]


def case_bucket() -> Column:
    """Return the storage bucket for a report's case."""
    return id_bucket(coalesce("no_folio", "id"))


class AccidentCases:
    """Persistent table of the latest full report for each case, plus ``first_id`` and ``versions``."""

    def __init__(self, workspace: Workspace):
        self._table = MergedTable(
            workspace, "interim/accident_cases", case_bucket(), self._combine
        )
        self._reports = IdDeduplicator(self._table, "id", self._as_cases)

    def merge(self, reports: DataFrame, delivery_name: str) -> None:
        """Upsert a delivery of reports. Deliveries may arrive out of order, overlap or be replayed."""
        self._reports.deliver(
            enforce_schema(reports, "cyclist_accidents"), delivery_name
        )

    def read(self) -> DataFrame:
        """Read the cases as of the last completed merge."""
        return self._table.read()

    @staticmethod
    def _as_cases(reports: DataFrame) -> DataFrame:
        return reports.withColumns({"first_id": col("id"), "versions": lit(1)})

    @staticmethod
    def _combine(cases: DataFrame) -> DataFrame:
        # Find the latest ids from the key columns only, then join the wide rows on id to avoid skew from hot folios.
        latest_ids = cases.groupBy(*case_key()).agg(
            F.max("id").alias("id"),
            F.min("first_id").alias("first_id"),
            F.sum("versions").alias("versions"),
        )
        return cases.drop("first_id", "versions").join(latest_ids.drop(*CASE_KEY), "id")


def accidents_corrections_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the accident file, one delivery at a time, into a table with the latest report for each case.

    Maintains ``interim/accident_cases``. Use :meth:`AccidentCases.merge` for later deliveries.
    """
    cases = AccidentCases(Workspace(spark, out_dir))
    for delivery_name, reports in split_into_deliveries(
        spark, data_dir, "cyclist_accidents"
    ).items():
        cases.merge(reports, delivery_name)
    return cases.read().select(
        "id",
        "no_folio",
        "first_id",
        "versions",
        "fecha_even",
        "alcaldia",
        "prioridad",
        "lesiones",
    )
