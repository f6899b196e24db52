"""Survey respondent demographics and self-reported crashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokewise.functions.recode import merge_categories
from spokewise.functions.values import percent
from spokewise.operators.crosstab import CrossTabs
from spokewise.operators.frequency import (
    count_by,
    merge_category_counts,
    rank_counts,
    value_counts,
)
from spokewise.plans.inputs import load_code_book
from spokewise.plans.survey.load import load_answers
from spokewise.runtime import materialize
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace

INCOME = "p23_1"
EDUCATION_LEVEL = "p21_nivel"
BIKE_OWNER = "p24"
HAD_CRASH = "p17"
CRASH_TYPE = "p17_1"
OTHER_PARTY = "p17_2"
AT_FAULT_PARTY = "p17_3"

# The codes and labels of "does not know" and "did not answer".
NON_RESPONSE_LABELS = {8: "No sabe", 9: "No contesto"}


def survey_profile_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile respondents by income band, education level and bike ownership.

    Writes ``processed/survey_profile``.
    """
    responses = load_answers(spark, data_dir, INCOME, EDUCATION_LEVEL, BIKE_OWNER)
    report = rank_counts(value_counts(responses, responses.columns)).select(
        col("variable").alias("question"),
        col("value").alias("answer"),
        col("n").alias("respondents"),
        percent("n", "n_total").alias("pct"),
        "rank_no",
    )
    return Workspace(spark, out_dir).write(report, "processed/survey_profile")


def survey_crash_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of respondents who have had a crash, with non-responses merged into ``Otro``."""
    counts = count_by(load_answers(spark, data_dir, HAD_CRASH), [HAD_CRASH])
    merged = materialize(
        merge_category_counts(
            counts, HAD_CRASH, list(NON_RESPONSE_LABELS.values()), into="Otro"
        )
    )
    counts_with_total = merged.withColumn("total", merged.agg(F.sum("n")).scalar())
    return counts_with_total.select(
        col(HAD_CRASH).alias("answer"),
        col("n").alias("respondents"),
        percent("n", "total").alias("pct"),
    )


def survey_crash_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate crash type and at-fault party against the other party, and rank the rows by total."""
    responses = read_table(spark, data_dir, "cyclist_survey").select(
        merge_categories(CRASH_TYPE, list(NON_RESPONSE_LABELS), into=None).alias(
            CRASH_TYPE
        ),
        OTHER_PARTY,
        AT_FAULT_PARTY,
    )
    crashes = load_code_book(spark, data_dir, *responses.columns).decode(responses)
    crosstabs = CrossTabs(
        crashes,
        {"kind": (CRASH_TYPE, OTHER_PARTY), "blame": (AT_FAULT_PARTY, OTHER_PARTY)},
    )
    return crosstabs.ranked(
        tab="crosstab", row="bar", category="other_side", value="respondents"
    )
