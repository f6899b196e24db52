"""Import pre-aggregated hourly counts so that feature and forecast jobs can run without raw trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count_distinct,
    get,
    lit,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from spokewise.functions.calendar import to_epoch_hour
from spokewise.functions.text import full_match_or_null, parse_digits
from spokewise.operators.series import fill_missing_hours
from spokewise.runtime import materialize
from spokewise.sources.workspace import Workspace

IMPORTED_SERIES = "interim/hourly_demand"

# Expected header and timestamp format of the source files.
HEADER = ["Fecha_Hora", "Events"]
FULL_HOUR_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:00(:00)?"


def import_series(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Load a CSV file of ``Fecha_Hora,Events``, or a folder of them, as a gapless hourly series.

    Counts of one hour add up, and ``n_files`` says how many files list it. Times are wall-clock values. Replaces
    ``interim/hourly_demand``, and ``quarantine/hourly_count_lines`` with the lines whose time or count is unreadable.
    """
    workspace = Workspace(spark, out_dir)
    lines = spark.read.text(str(source), recursiveFileLookup=True)
    lines = lines.select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )
    fields = transform(split("line", ","), lambda field: btrim(field, lit('\ufeff" ')))
    data_lines = lines.withColumn("cells", fields).filter(
        ~col("cells").isin(lit(HEADER), lit([""]))
    )

    time = full_match_or_null(get("cells", 0), FULL_HOUR_PATTERN).try_cast(
        "timestamp_ntz"
    )
    count = when(
        size("cells") == len(HEADER),
        parse_digits(regexp_replace(get("cells", 1), r"\.0*$", "")),
    )
    parsed = materialize(
        data_lines.select(
            "file", "line", to_epoch_hour(time).alias("hour"), count.alias("events")
        )
    )
    is_valid = col("hour").isNotNull() & col("events").isNotNull()
    workspace.write(
        parsed.filter(~is_valid).select("file", "line"), "quarantine/hourly_count_lines"
    )
    aggs = F.sum("events").alias("events"), count_distinct("file").alias("n_files")
    return workspace.write(
        fill_missing_hours(parsed.filter(is_valid).groupBy("hour").agg(*aggs), "hour"),
        IMPORTED_SERIES,
    )
