"""Map layers that aggregate points into square grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, explode, lit

from spokewise.functions.geo import grid_cell

# Heat maps use cells of about 400 m.
HEAT_CELLS_PER_DEGREE = 256


def build_grid_layer(
    points: DataFrame,
    zoom_levels: Sequence[int],
    by: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``markers``, ``measures`` and the mean position per zoom level (``cells_per_degree``) and cell."""
    exploded = points.withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
    return exploded.groupBy(
        *by, "cells_per_degree", *grid_cell(col("cells_per_degree"))
    ).agg(
        count("*").alias("markers"),
        *measures,
        avg("lat").alias("mean_lat"),
        avg("lon").alias("mean_lon")
    )
