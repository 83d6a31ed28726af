"""Default parameters of the heat-extreme jobs.

Every job takes these as arguments; the values here are the defaults a
caller gets when it passes nothing.
"""

from __future__ import annotations

# Study region: latitude and longitude bounds, both ends included.
LAT_MIN, LAT_MAX = 6.0, 38.0
LON_MIN, LON_MAX = 68.0, 98.0

# Season kept by the extraction: March to June.
SEASON_MONTHS = (3, 4, 5, 6)

# A land cell has land_mask at or above this fraction; a missing mask is ocean.
LAND_THRESHOLD = 0.5

# netCDF default fill value for doubles; readings equal to it are missing.
FILL_VALUE = 9.969209968386869e36

# Climatology used when a month has no valid land normal in the region.
DEFAULT_CLIMATOLOGY = 25.0

# Heatwave label: the temperature this many rows ahead against the q-th percentile.
LEAD_STEPS = 10
PERCENTILE = 0.9

# Labels compare with a tolerance so last-bit differences in a percentile do not flip ties.
LABEL_TOLERANCE = 1e-9

# Share of distinct dates given to training in the chronological split.
TRAIN_FRACTION = 0.8

# Share of rows in the test part of the random split.
TEST_FRACTION = 0.2

SEED = 42

# Features of the six classifiers, in model order.
LOCAL_FEATURES = (
    "temperature_anomaly",
    "temperature_celsius",
    "climatology",
    "temp_anom_diff_1d",
    "areal_weight",
    "land_mask",
    "doy_sin",
    "doy_cos",
    "month",
)

# Candidate features of the forecaster; those present and numeric are used, nulls as 0.
POOLED_FEATURES = (
    "temperature_anomaly",
    "climatology",
    "temperature_celsius",
    "areal_weight",
    "land_mask",
    "temp_anom_prev_day",
    "temp_anom_diff_1d",
    "doy_sin",
    "doy_cos",
    "latitude",
    "longitude",
    "day_of_year",
    "month",
)

# Columns the classifier preparation requires before it starts.
REQUIRED_COLUMNS = (
    "date",
    "month",
    "day_of_year",
    "latitude",
    "longitude",
    "temperature_anomaly",
    "climatology",
    "temperature_celsius",
    "areal_weight",
    "land_mask",
    "temp_anom_diff_1d",
)

OBSERVATION_KEY = ("date", "latitude", "longitude")
