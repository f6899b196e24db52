"""Jobs for general road accident data: the coded census and the borough reports."""

from spokewise.plans.road.borough_reports import (
    borough_reports_load,
    borough_reports_ranking,
    borough_reports_total_check,
)
from spokewise.plans.road.incidents import road_incidents_decode

__all__ = [
    "borough_reports_load",
    "borough_reports_ranking",
    "borough_reports_total_check",
    "road_incidents_decode",
]
