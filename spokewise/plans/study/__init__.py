"""Jobs that span the whole study."""

from spokewise.plans.study.refresh import study_refresh
from spokewise.plans.study.safety import borough_safety_profile

__all__ = [
    "borough_safety_profile",
    "study_refresh",
]
