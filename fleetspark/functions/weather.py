"""Labels derived from hourly weather values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wind-speed band limits in km/h: below the first is calm, below the second moderate.
WIND_CALM_BELOW_KMPH = 20.0
WIND_MODERATE_BELOW_KMPH = 40.0

# Condition-code bands: best up to 2, average up to 5, worse codes are worst.
BAND_BEST_MAX = 2.0
BAND_AVERAGE_MAX = 5.0
BANDS = ["best", "average", "worst"]


def clean_number(c: Column) -> Column:
    """NaN becomes null, so it fails every test the same way null does."""
    return F.when(~F.isnan(c), c)


def rain_flag(prcp: Column) -> Column:
    """1 when precipitation is positive, else 0; null and NaN count as dry."""
    return F.when(clean_number(prcp) > 0, F.lit(1)).otherwise(F.lit(0))


def wind_band(wind_speed: Column) -> Column:
    """calm, moderate or strong from wind speed in km/h; null stays null."""
    w = clean_number(wind_speed)
    return (F.when(w < WIND_CALM_BELOW_KMPH, F.lit("calm"))
            .when(w < WIND_MODERATE_BELOW_KMPH, F.lit("moderate"))
            .when(w.isNotNull(), F.lit("strong")))


def condition_band(coco: Column) -> Column:
    """best, average or worst from a condition code; null and NaN are in no band."""
    c = clean_number(coco)
    return (F.when(c <= BAND_BEST_MAX, F.lit("best"))
            .when(c <= BAND_AVERAGE_MAX, F.lit("average"))
            .when(c.isNotNull(), F.lit("worst")))
