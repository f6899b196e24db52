"""Cyclist survey jobs."""

from spokewise.plans.survey.load import survey_address_text, survey_clean_load
from spokewise.plans.survey.motives import survey_motives_matrix, survey_motives_radar
from spokewise.plans.survey.riders import (
    survey_crash_crosstabs,
    survey_crash_share,
    survey_profile_report,
)
from spokewise.plans.survey.rides import (
    survey_borough_sankey,
    survey_purpose_sankey,
    survey_ride_time_box,
)

__all__ = [
    "survey_address_text",
    "survey_borough_sankey",
    "survey_clean_load",
    "survey_crash_crosstabs",
    "survey_crash_share",
    "survey_motives_matrix",
    "survey_motives_radar",
    "survey_profile_report",
    "survey_purpose_sankey",
    "survey_ride_time_box",
]
