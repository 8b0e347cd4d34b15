"""Column expressions: lenient parsing, time arithmetic and geometry."""

from ridemart.functions.calendar import (
    date_key,
    date_series,
    iso_week,
    month_end,
    month_end_flag,
    month_name,
    weekday_flag,
    weekday_from_monday,
    weekday_from_sunday,
    weekday_name,
)
from ridemart.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from ridemart.functions.parsing import (
    as_text,
    normalized_key,
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_float,
    parse_int,
    parse_local_timestamp,
    strip_blanks,
)
from ridemart.functions.timeparts import (
    age_years,
    age_years_between_dates,
    duration_seconds,
    epoch_seconds,
    hour_of_epoch,
    minute_of_epoch,
    months_elapsed,
    quarter_hour_slot,
    utc_instant,
)

__all__ = [
    "date_key",
    "date_series",
    "iso_week",
    "month_end",
    "month_end_flag",
    "month_name",
    "months_elapsed",
    "weekday_flag",
    "weekday_from_monday",
    "weekday_from_sunday",
    "weekday_name",
    "EARTH_RADIUS_KM",
    "age_years",
    "age_years_between_dates",
    "as_text",
    "duration_seconds",
    "epoch_seconds",
    "haversine_km",
    "hour_of_epoch",
    "minute_of_epoch",
    "normalized_key",
    "parse_boolean",
    "parse_date",
    "parse_decimal",
    "parse_float",
    "parse_int",
    "parse_local_timestamp",
    "quarter_hour_slot",
    "strip_blanks",
    "unit_vector",
    "utc_instant",
]
