"""Importance ratings of four motives for cycling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from spokewise.functions.recode import choice_at_index
from spokewise.functions.values import round_half_even, rounded_percent
from spokewise.operators.frequency import rating_counts
from spokewise.runtime import materialize
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace

MOTIVE_COLUMNS = ["p14_1", "p14_2", "p14_3", "p14_4"]

# Rating codes and labels, in scale order.
RATING_LABELS = {
    1: "Mucho",
    2: "Algo",
    3: "Poco",
    4: "Nada",
    8: "No sabe",
    9: "No contesto",
}


def survey_motives_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot counts and percentages into a row per rating and a column per motive.

    Writes ``processed/survey_motives``, and the number of missing ratings per motive to
    ``reports/survey_motive_shortfall``.
    """
    counts = materialize(_load_rating_counts(spark, data_dir))
    missing_counts = counts.drop("counts").withColumn(
        "shortfall", col("respondents") - col("base")
    )
    exploded = counts.select(
        "question", "base", posexplode("counts").alias("place", "n")
    )
    by_rating = (
        exploded.withColumn("pct", rounded_percent("n", "base"))
        .groupBy("place")
        .pivot("question", MOTIVE_COLUMNS)
    )
    matrix = by_rating.agg(F.max("n").alias("n"), F.max("pct").alias("pct")).select(
        (col("place") + 1).alias("level_no"),
        choice_at_index(list(RATING_LABELS.values()), "place").alias("level_name"),
        *(col(f"{motive}_n").alias(motive) for motive in MOTIVE_COLUMNS),
        *(col(f"{motive}_pct").alias(f"pct_{motive}") for motive in MOTIVE_COLUMNS),
    )
    written, _ = Workspace(spark, out_dir).write_all(
        {
            "processed/survey_motives": matrix,
            "reports/survey_motive_shortfall": missing_counts,
        }
    )
    return written


def survey_motives_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each motive's rating percentages, with the two non-response categories merged into ``otro``."""
    pct_by_label = {
        label: rounded_percent(col("counts")[i], "base")
        for i, label in enumerate(RATING_LABELS.values())
    }
    non_response_pct = round_half_even(
        pct_by_label.pop("No sabe") + pct_by_label.pop("No contesto"), 2
    )
    rating_columns = [pct.alias(label.lower()) for label, pct in pct_by_label.items()]
    return _load_rating_counts(spark, data_dir).select(
        "question", *rating_columns, non_response_pct.alias("otro")
    )


def _load_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_counts(
        read_table(spark, data_dir, "cyclist_survey"),
        MOTIVE_COLUMNS,
        list(RATING_LABELS),
    )
