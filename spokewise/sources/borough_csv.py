"""Parse CSV reports of accident totals per borough, line by line on the executors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_csv, posexplode_outer, split, when

from spokewise.functions.text import parse_count

LINE_SCHEMA = "borough string, accidents string, malformed string"
LINE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "columnNameOfCorruptRecord": "malformed",
}
TOTAL_LABEL = "TOTAL"


def parse_report_lines(reports: DataFrame, total_label: str = TOTAL_LABEL) -> DataFrame:
    """Parse each report's ``body`` into one row per line. A null body yields one row with a null line.

    ``kind`` is ``borough``, ``total``, ``rejected`` (not exactly two fields) or ``skipped`` (the
    header, an empty line or a null body). ``accidents`` is null if the count cannot be parsed.
    """
    lines = reports.select(
        "report_id",
        "report_year",
        posexplode_outer(split("body", r"\r?\n")).alias("place", "line"),
    )
    has_data = (col("place") > 0) & (col("line") != "")
    parsed = lines.withColumn(
        "fields", from_csv(when(has_data, col("line")), LINE_SCHEMA, LINE_OPTIONS)
    )
    line_kind = (
        when(col("fields").isNull(), "skipped")
        .when(col("fields.malformed").isNotNull(), "rejected")
        .when(col("fields.borough") == total_label, "total")
        .otherwise("borough")
    )
    return parsed.select(
        "report_id",
        (col("place") + 1).alias("line_no"),
        "report_year",
        "fields.borough",
        parse_count(col("fields.accidents")).alias("accidents"),
        line_kind.alias("kind"),
        "line",
    )
