"""Names and default parameters shared by every module."""

from __future__ import annotations

# Length of one reading step; a reading's energy is power_kw * STEP_MINUTES / 60.
STEP_MINUTES = 30

# Quantile of a meter's strictly positive daily energies that marks a day active.
ACTIVE_QUANTILE = 0.2

# Months of the two named seasons; every other month is "mid".
WINTER_MONTHS = (12, 1, 2)
SUMMER_MONTHS = (6, 7, 8)
SEASONS = ("winter", "summer", "mid")

# Added to a meter's mean daily energy before dividing seasonal means by it.
RATIO_EPS = 1e-9

# The 19 per-meter features, in the order every model sees them.
FEATURES = (
    "active_day_rate",
    "n_runs",
    "mean_run_len",
    "max_run_len",
    "mean_gap_len",
    "max_gap_len",
    "mean_daily_kwh",
    "p95_daily_kwh",
    "cv_daily_kwh",
    "active_rate_weekday",
    "active_rate_weekend",
    "mean_kwh_weekday",
    "mean_kwh_weekend",
    "winter_minus_summer",
    "seasonality_amp",
    "r_global",
    "r_mid",
    "r_summer",
    "r_winter",
)

# Features used to read a segment as primary or secondary / atypical use.
SUMMARY_FEATURES = (
    "active_day_rate",
    "max_gap_len",
    "winter_minus_summer",
    "cv_daily_kwh",
    "r_summer",
)

# Segmentation defaults.
FINAL_K = 10
FINAL_RESTARTS = 50
SWEEP_KS = (2, 3, 4, 5, 6)
SWEEP_RESTARTS = 20
SEED = 42

# Classification defaults.
TEST_FRACTION = 0.2
THRESHOLD = 0.5
THRESHOLDS = (0.30, 0.40, 0.50, 0.60, 0.70)
