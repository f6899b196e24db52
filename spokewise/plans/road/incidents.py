"""Decoding of the road accident census."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_make_timestamp_ntz, when

from spokewise.functions.text import parse_digits
from spokewise.plans.inputs import load_code_book
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace

LABEL_COLUMN_NAMES = {
    "id_entidad": "state_label",
    "mes": "month_label",
    "id_dia": "day_label",
    "id_hora": "hour_label",
    "id_minuto": "minute_label",
    "id_edad": "age_label",
}


def road_incidents_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map the six coded census columns to labels and build each accident's timestamp, null if incomplete.

    Writes ``interim/road_incidents``, and the unmapped codes to ``reports/road_unlisted_codes``.
    """
    incidents = read_table(spark, data_dir, "road_incidents")
    code_book = load_code_book(spark, data_dir, *LABEL_COLUMN_NAMES)
    year, month, hour, minute = map(col, ("anio", "mes", "id_hora", "id_minuto"))
    day = parse_digits("id_dia", max_digits=2).cast("int")
    in_range = (
        year.between(1900, 2100)
        & day.between(1, 31)
        & hour.between(0, 23)
        & minute.between(0, 59)
    )
    occurred_at = when(
        in_range, try_make_timestamp_ntz(year, month, day, hour, minute, lit(0))
    )
    decoded = code_book.decode(
        incidents.withColumn("occurred_at", occurred_at)
    ).withColumnsRenamed(LABEL_COLUMN_NAMES)
    stored, _ = Workspace(spark, out_dir).write_all(
        {
            "interim/road_incidents": decoded.select(
                "incident_id", *LABEL_COLUMN_NAMES.values(), "occurred_at"
            ),
            "reports/road_unlisted_codes": code_book.unlisted(incidents),
        }
    )
    return stored
