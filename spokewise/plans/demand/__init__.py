"""Hourly demand series and forecasts."""

from spokewise.plans.demand.backtest import demand_forecast_backtest
from spokewise.plans.demand.forecast import (
    demand_baseline_worst_days,
    demand_forecast,
    demand_forecast_daily_errors,
    demand_forecast_importance,
    demand_forecast_next_week,
    demand_forecast_retrain,
)
from spokewise.plans.demand.regions import (
    region_demand_forecast,
    region_demand_pooled_forecast,
)
from spokewise.plans.demand.series import (
    demand_box_by_hour_and_month,
    demand_calendar_features,
    demand_hourly_series,
    demand_series_summary,
)

__all__ = [
    "demand_baseline_worst_days",
    "demand_box_by_hour_and_month",
    "demand_calendar_features",
    "demand_forecast",
    "demand_forecast_backtest",
    "demand_forecast_daily_errors",
    "demand_forecast_importance",
    "demand_forecast_next_week",
    "demand_forecast_retrain",
    "demand_hourly_series",
    "demand_series_summary",
    "region_demand_forecast",
    "region_demand_pooled_forecast",
]
