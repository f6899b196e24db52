"""Cyclist accident reports."""

from spokewise.plans.accidents.corrections import accidents_corrections_upsert
from spokewise.plans.accidents.load import accidents_clean_load
from spokewise.plans.accidents.maps import (
    accidents_borough_location_check,
    accidents_borough_map,
    accidents_geojson_layer,
    accidents_hotspot_centres,
    accidents_nearest_station,
    accidents_web_mercator,
)
from spokewise.plans.accidents.reports import (
    accidents_age_ranking,
    accidents_calendar_report,
    accidents_category_report,
    accidents_fatal_cases,
    accidents_injury_classes,
    accidents_injury_phrases,
    accidents_per_trip_by_hour,
)

__all__ = [
    "accidents_age_ranking",
    "accidents_borough_location_check",
    "accidents_borough_map",
    "accidents_calendar_report",
    "accidents_category_report",
    "accidents_clean_load",
    "accidents_corrections_upsert",
    "accidents_fatal_cases",
    "accidents_geojson_layer",
    "accidents_hotspot_centres",
    "accidents_injury_classes",
    "accidents_injury_phrases",
    "accidents_nearest_station",
    "accidents_per_trip_by_hour",
    "accidents_web_mercator",
]
