"""Time arithmetic on parsed trip times.

Trip times are local wall-clock text with no zone, and the warehouse treats
them as UTC. Everything here works from the zone-less `timestamp_ntz` value or
from whole epoch seconds, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_seconds(local_ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC of a `timestamp_ntz`."""
    day = F.unix_date(F.to_date(local_ts)).cast("long")
    return (
        day * SECONDS_PER_DAY
        + F.hour(local_ts).cast("long") * 3600
        + F.minute(local_ts) * 60
        + F.second(local_ts)
    )


def utc_instant(epoch: Column) -> Column:
    """A `timestamp` (an instant) from whole epoch seconds."""
    return F.timestamp_seconds(epoch)


def duration_seconds(start_epoch: Column, end_epoch: Column) -> Column:
    """Seconds from start to end; negative when the end comes first."""
    return end_epoch - start_epoch


def hour_of_epoch(epoch: Column) -> Column:
    """Hour of day, 0-23, in UTC."""
    return F.floor(F.pmod(epoch, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def minute_of_epoch(epoch: Column) -> Column:
    """Minute of the hour, 0-59, in UTC."""
    return F.floor(F.pmod(epoch, F.lit(3600)) / 60).cast("int")


def quarter_hour_slot(minute: Column, width: int = 15) -> Column:
    """The `width`-minute slot of the hour, numbered from 1 (1-4 for 15)."""
    return F.floor(minute / width) + 1


def _calendar_months(at_date: Column, since: Column) -> Column:
    """Months between two dates by year and month alone."""
    return (F.year(at_date) - F.year(since)) * 12 + (F.month(at_date) - F.month(since))


def _full_month(at_date: Column, since: Column) -> Column:
    """True when both days of month are equal or both are month ends."""
    same_day = F.dayofmonth(at_date) == F.dayofmonth(since)
    return same_day | ((at_date == F.last_day(at_date)) & (since == F.last_day(since)))


def months_elapsed(at_local: Column, since: Column) -> Column:
    """Fractional months from `since` (a date) to `at_local` (a `timestamp_ntz`).

    Whole months from the year and month, plus a fraction on a 31-day month:
    none when both days of month are equal or both are month ends, else
    (day difference plus the time-of-day difference in days) / 31. Rounded
    to 8 places.
    """
    at_date = F.to_date(at_local)
    seconds_of_day = (
        F.hour(at_local) * 3600 + F.minute(at_local) * 60 + F.second(at_local)
    ).cast("double")
    fraction = (
        (F.dayofmonth(at_date) - F.dayofmonth(since)).cast("double") + seconds_of_day / SECONDS_PER_DAY
    ) / 31.0
    whole_months = _calendar_months(at_date, since).cast("double")
    months = whole_months + F.when(_full_month(at_date, since), F.lit(0.0)).otherwise(fraction)
    return F.round(months, 8)


def age_years(at_local: Column, birthday: Column) -> Column:
    """Whole years from `birthday` (a date) to `at_local` (a `timestamp_ntz`).

    `months_elapsed` divided by 12 and truncated toward zero, so someone born
    on 29 February ages on 28 February in common years. Only whole months
    count for that, so they are found without fractions, which are slow to round.
    """
    at_date = F.to_date(at_local)
    months = _calendar_months(at_date, birthday)
    day_before = F.dayofmonth(at_date) < F.dayofmonth(birthday)
    begun = (
        F.when(_full_month(at_date, birthday), 0)
        .when((months > 0) & day_before, 1)
        .when((months < 0) & ~day_before, -1)
        .otherwise(0)
    )
    return ((months - begun) / 12).cast("int")


def age_years_between_dates(at_date: Column, birthday: Column) -> Column:
    """`age_years` for two dates (no time of day)."""
    return age_years(at_date.cast("timestamp_ntz"), birthday)
