"""Accident statistics by time, victim and outcome. Reports are not deduplicated by case."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, hour, lit, sequence, weekday, when

from spokewise.functions.calendar import (
    MONTH_NAMES,
    WEEKDAY_NAMES,
    parse_hour,
    name_ordinal,
)
from spokewise.functions.recode import recode
from spokewise.functions.text import classify_by_substring, contains_any, parse_rounded
from spokewise.functions.values import integer_divide, rate, rounded_percent
from spokewise.operators.frequency import (
    count_by,
    count_distinct_ids,
    fill_counts,
    rank_counts,
    regroup_counts,
    stack,
    value_counts,
)
from spokewise.plans.inputs import load_code_book
from spokewise.runtime import select_constants
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace

# Maps injury descriptions (exact match) to their canonical form.
INJURY_REPLACEMENTS = {
    "POLICONTUDIDO": "POLICONTUNDIDO",
    "POLICONTUNDIDO POLICONTUNDIDO": "POLICONTUNDIDO",
    "POLICONTUNDIDO POLICONTUNDIDO POLICONTUNDIDO": "POLICONTUNDIDO",
    "SIN SIGNOS VITALES": "DECESO",
    "SIN DIAGNOSTICO": "SD",
    "SIN DIAGNOSTICO SIN DIAGNOSTICO": "SD",
    "LUXACIÓN": "LX",
}

# Maps injury classes to the paramedic abbreviations that identify them. The first match wins.
INJURY_CLASSES = {
    "CX - Cirugía": ["CX"],
    "FX - Fractura": ["FX"],
    "DECESO": ["DECESO", "MUERTE"],
    "POLICONTUNDIDO": ["POLICONTUNDIDO"],
    "EC": ["EC"],
    "TCE": ["TCE"],
    "HX - Anamnesis": ["HX"],
    "LX - Luxacción": ["LX"],
}
RARE_CLASS_THRESHOLD = 5

# Inclusive ordinal range of each calendar dimension.
CALENDAR_RANGES = {"month": (1, 12), "weekday": (1, 7), "hour": (0, 23)}

# Keywords that indicate a fatality in an injury description.
FATALITY_KEYWORDS = ["muerte", "deceso"]


def accidents_calendar_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count accidents by reported month, weekday (Monday is 1) and hour, including zero counts.

    Writes ``processed/accidents_calendar``.
    """
    accidents = load_code_book(spark, data_dir, "dia").decode(
        read_table(spark, data_dir, "cyclist_accidents")
    )
    raw_counts = value_counts(
        accidents, {"month": col("mes"), "weekday": col("dia"), "hour": col("hora")}
    )
    dimension = col("variable")
    ordinal = (
        when(dimension == "month", name_ordinal("value", MONTH_NAMES))
        .when(dimension == "weekday", name_ordinal("value", WEEKDAY_NAMES))
        .otherwise(parse_hour("value"))
    )
    ranges = {
        name: sequence(lit(first), lit(last))
        for name, (first, last) in CALENDAR_RANGES.items()
    }
    levels = select_constants(spark, stack(ranges)).withColumn(
        "value", explode("value")
    )
    counts = fill_counts(
        regroup_counts(raw_counts, ordinal), levels
    ).sortWithinPartitions("variable", "value")
    report = counts.withColumnsRenamed(
        {"variable": "dimension", "value": "ordinal", "n": "accidents"}
    )
    return Workspace(spark, out_dir).write(report, "processed/accidents_calendar")


def accidents_category_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute accident counts, percentages and ranks by victim condition, event type and priority.

    Writes ``processed/accidents_categories``.
    """
    accidents = read_table(spark, data_dir, "cyclist_accidents")
    report = rank_counts(
        value_counts(accidents, ["condicion", "tipo_de_ev", "prioridad"])
    ).select(
        "variable",
        col("value").alias("category"),
        col("n").alias("accidents"),
        rounded_percent("n", "n_total").alias("pct"),
        "rank_no",
    )
    return Workspace(spark, out_dir).write(report, "processed/accidents_categories")


def accidents_injury_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify free-text injury descriptions and return counts for classes with more than five reports."""
    injury_class = classify_by_substring(
        recode("lesiones", INJURY_REPLACEMENTS), INJURY_CLASSES
    ).alias("injury_class")
    raw_counts = count_by(
        read_table(spark, data_dir, "cyclist_accidents"), ["lesiones"]
    )
    class_counts = raw_counts.groupBy(injury_class).agg(F.sum("n").alias("accidents"))
    return class_counts.filter(col("accidents") > RARE_CLASS_THRESHOLD)


def accidents_injury_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the normalised injury phrases, and flag those that match no classification rule."""
    reports = read_table(spark, data_dir, "cyclist_accidents")
    phrases = rank_counts(
        value_counts(reports, {"lesiones": recode("lesiones", INJURY_REPLACEMENTS)})
    )
    is_unclassified = ~contains_any(
        "value",
        [keyword for keywords in INJURY_CLASSES.values() for keyword in keywords],
    )
    flagged = phrases.select(
        "value", "n", is_unclassified.alias("falls_through"), "rank_no"
    )
    return flagged.withColumnsRenamed({"value": "phrase", "n": "accidents"})


def accidents_age_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count injured cyclists by age in whole years, and flag the ten most frequent ages."""
    raw_counts = value_counts(
        read_table(spark, data_dir, "cyclist_accidents"), ["edad_lesio"]
    )
    return rank_counts(regroup_counts(raw_counts, parse_rounded("value"))).select(
        col("value").alias("age"),
        col("n").alias("accidents"),
        "rank_no",
        (col("rank_no") <= 10).alias("in_top_ten"),
    )


def accidents_fatal_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with a fatality count of exactly one (``by_count``) or a fatality keyword (``by_text``)."""
    flagged = read_table(spark, data_dir, "cyclist_accidents").select(
        "id",
        "no_folio",
        "fecha_even",
        "total_occi",
        "lesiones",
        col("total_occi").eqNullSafe(1).alias("by_count"),
        contains_any("lesiones", FATALITY_KEYWORDS, ignore_case=True).alias("by_text"),
    )
    return flagged.filter(col("by_count") | col("by_text"))


def accidents_per_trip_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accidents per 1,000 bike-share trips for each of the 168 hours of the week (Monday is 0)."""
    accidents = read_table(spark, data_dir, "cyclist_accidents").select(
        (weekday("fecha_even") * 24 + parse_hour("hora")).alias("slot")
    )
    trips = read_table(spark, data_dir, "bike_trips").select(
        "trip_id", (weekday("started_at") * 24 + hour("started_at")).alias("slot")
    )
    hourly_counts = (
        spark.range(7 * 24, numPartitions=1)
        .toDF("slot")
        .join(count_by(accidents, ["slot"], "accidents"), "slot", "left")
        .join(count_distinct_ids(trips, "trip_id", ["slot"], "trips"), "slot", "left")
        .fillna(0)
    )
    return hourly_counts.select(
        integer_divide("slot", 24).cast("int").alias("dayofweek"),
        (col("slot") % 24).cast("int").alias("hour"),
        "accidents",
        "trips",
        rate("accidents", "trips", per=1000).alias("accidents_per_1000_trips"),
    )
