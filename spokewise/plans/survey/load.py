"""Load and decode cyclist survey responses."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions.recode import merge_categories
from spokewise.functions.text import join_words
from spokewise.operators.codebook import CodeBook
from spokewise.plans.inputs import load_code_book
from spokewise.sources.schemas import column_types
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace

ORIGIN_ADDRESS_COLUMNS = ["p2_col", "p2_ref1", "p2_ref2"]
INTERVIEW_SITE_COLUMNS = ["calle_lev", "calle_1", "calle_2"]
RIDE_TIME_COLUMNS = ["p7_hr", "p7_min"]
NUMERIC_COLUMNS = ["f1", "p22", "p23"]
UNKNOWN_TIME_CODE = 99

ANALYSED_COLUMNS = [
    name
    for name in column_types("cyclist_survey")
    if name not in ORIGIN_ADDRESS_COLUMNS + INTERVIEW_SITE_COLUMNS
]
CODED_COLUMNS = [
    name for name in ANALYSED_COLUMNS if name not in RIDE_TIME_COLUMNS + NUMERIC_COLUMNS
]


def load_answers(spark: SparkSession, data_dir: str, *questions: str) -> DataFrame:
    """Load the responses to the given questions, with codes replaced by labels."""
    responses = read_table(spark, data_dir, "cyclist_survey").select(*questions)
    return load_code_book(spark, data_dir, *questions).decode(responses)


def label_questionnaires(responses: DataFrame, code_book: CodeBook) -> DataFrame:
    """Select the analysed columns, replacing codes with labels and unknown ride times with 0."""
    ride_times = {
        name: merge_categories(name, [UNKNOWN_TIME_CODE], into=0)
        for name in RIDE_TIME_COLUMNS
    }
    return code_book.decode(responses.select(*ANALYSED_COLUMNS)).withColumns(ride_times)


def survey_clean_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the survey responses into a labelled table. Unmapped codes are preserved as strings.

    Writes ``interim/survey``, and the unmapped codes to ``reports/survey_unlisted_codes``.
    """
    responses = read_table(spark, data_dir, "cyclist_survey")
    code_book = load_code_book(spark, data_dir, *CODED_COLUMNS)
    written, _ = Workspace(spark, out_dir).write_all(
        {
            "interim/survey": label_questionnaires(responses, code_book),
            "reports/survey_unlisted_codes": code_book.unlisted(responses),
        }
    )
    return written


def survey_address_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the street fields into an origin address and an interview site, dropping ``nan`` placeholders."""
    return read_table(spark, data_dir, "cyclist_survey").select(
        "f1",
        join_words(ORIGIN_ADDRESS_COLUMNS, drop="nan").alias("origin_address"),
        join_words(INTERVIEW_SITE_COLUMNS, drop="nan").alias("interview_site"),
    )
