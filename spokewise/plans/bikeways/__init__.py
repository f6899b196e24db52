"""The bikeway inventory."""

from spokewise.plans.bikeways.coverage import (
    accidents_bikeway_proximity,
    bikeways_coverage_load,
)
from spokewise.plans.bikeways.lengths import (
    bikeways_correlation,
    bikeways_length_box,
    bikeways_length_histogram,
    bikeways_length_outliers,
)
from spokewise.plans.bikeways.network import (
    bikeways_borough_map,
    bikeways_borough_report,
    bikeways_growth_by_year,
    bikeways_length_matrix,
)

__all__ = [
    "accidents_bikeway_proximity",
    "bikeways_borough_map",
    "bikeways_borough_report",
    "bikeways_correlation",
    "bikeways_coverage_load",
    "bikeways_growth_by_year",
    "bikeways_length_box",
    "bikeways_length_histogram",
    "bikeways_length_matrix",
    "bikeways_length_outliers",
]
