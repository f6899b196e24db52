"""Ingestion and cleaning of the raw accident file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from spokewise.functions.calendar import combine_date_time, parse_hour
from spokewise.functions.recode import require_label
from spokewise.functions.text import strip_accents
from spokewise.operators.codebook import CodeBook, label
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace


def clean_accidents(
    accidents: DataFrame, code_labels: DataFrame, strict: bool = False
) -> DataFrame:
    """Add the event time and canonical borough name, and normalise garbled weekday and hospital values.

    ``borough`` is null if the reported value is missing or not in the code book; with ``strict``, the job fails.
    """
    fields = ["alcaldia", "dia", "hospital"]
    borough = (
        require_label(label("alcaldia"), "alcaldia", "borough")
        if strict
        else label("alcaldia")
    )
    cleaned_cols = {
        "occurred_at": combine_date_time("fecha_even", "hora"),
        "event_hour": parse_hour("hora"),
        "borough": borough,
        "weekday": coalesce(label("dia"), strip_accents("dia")),
        "hospital": coalesce(label("hospital"), strip_accents("hospital")),
    }
    return (
        CodeBook(code_labels, fields)
        .with_labels(accidents)
        .withColumns(cleaned_cols)
        .drop(*map(label, fields))
    )


def accidents_clean_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the accident file into a clean table, and quarantine reports without a known borough.

    Writes ``interim/accidents`` and ``quarantine/accidents``. With ``strict``, such a report fails the
    job instead and both tables are left unchanged.
    """
    accidents = read_table(spark, data_dir, "cyclist_accidents")
    cleaned = clean_accidents(
        accidents, read_table(spark, data_dir, "code_labels"), strict
    )
    missing_borough = col("borough").isNull()
    reason = when(col("alcaldia").isNull(), "no borough").otherwise("unlisted borough")
    valid, quarantined = Workspace(spark, out_dir).write_all(
        {
            "interim/accidents": cleaned.filter(~missing_borough),
            "quarantine/accidents": cleaned.filter(missing_borough).withColumn(
                "reason", reason
            ),
        }
    )
    status = when(missing_borough, "quarantined").otherwise("clean")
    return valid.unionByName(quarantined.drop("reason")).select(
        "id",
        status.alias("status"),
        "occurred_at",
        "event_hour",
        "borough",
        "weekday",
        "hospital",
    )
