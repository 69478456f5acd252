"""Column expressions shared by the operators."""

from cohortlens.functions.columns import (
    band,
    classify,
    grid_thresholds,
    logistic,
    nan_to_null,
    prediction_dates,
    safe_percent,
    school_year,
    utc_day,
    value_missing,
)

__all__ = ["band", "classify", "grid_thresholds", "logistic", "nan_to_null", "prediction_dates",
           "safe_percent", "school_year", "utc_day", "value_missing"]
