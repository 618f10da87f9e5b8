"""Calendar arithmetic and random date generation on wall-clock timestamps.

Nothing here converts to a timezone-aware timestamp, so results are independent of the session time zone and DST.
"""

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.functions.arrays import date_array
from tradeloom.functions.draws import Draws
from tradeloom.settings import DaySpan

# Working hours, and the settlement lag in calendar days.
OPENING_HOUR = 9
CLOSING_HOUR = 18
SETTLEMENT_DAYS = 3

_MICROS_PER_HOUR = 3_600_000_000


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(' ')}'")


def days(count: int) -> Column:
    """Return an interval of `count` days."""
    return F.expr(f"INTERVAL '{count:d}' DAY")


def shift_months(timestamp: Column, months: int) -> Column:
    """Shift by calendar months, preserving the time of day. The day is clamped to the end of the target month."""
    return timestamp + F.expr(f"INTERVAL '{months:d}' MONTH")


def settlement_time(trade_time: Column) -> Column:
    """Return a trade's settlement time, counting calendar days (weekends included)."""
    return trade_time + days(SETTLEMENT_DAYS)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def in_working_hours(timestamp: Column | str) -> Column:
    return F.hour(timestamp).between(OPENING_HOUR, CLOSING_HOUR - 1)


def months_around(day: date, back: int = 0, ahead: int = 0) -> DaySpan:
    """Return the date range from `back` calendar months before `day` to `ahead` months after it."""

    def add_months(months: int) -> date:
        year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
        return date(
            year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1])
        )

    return DaySpan(add_months(-back), add_months(ahead))


def calendar_days(span: DaySpan) -> Column:
    """Return an array of the dates in `span`, weekends included. Explode it to repeat each row once per day."""
    return F.expr(f"sequence(DATE '{span.first}', DATE '{span.last}')")


def business_days(span: DaySpan) -> Column:
    """Return an array of the Monday-to-Friday dates in `span`. No holiday calendar is applied."""
    dates = (span.first + timedelta(days=offset) for offset in range(len(span)))
    weekdays = [day for day in dates if day.weekday() < 5]
    if not weekdays:
        raise ValueError(f"there is no business day from {span.first} to {span.last}")
    return date_array(weekdays)


def random_business_day(draws: Draws, name: str, span: DaySpan) -> Column:
    """Sample a Monday-to-Friday date uniformly from `span`."""
    candidates = business_days(span)
    return F.get(candidates, draws.below(f"{name}/day", F.size(candidates)).cast("int"))


def random_working_time(draws: Draws, name: str, day: Column) -> Column:
    """Sample a timestamp uniformly within working hours on the date of `day`, even if it falls on a weekend."""
    micros = draws.below(
        f"{name}/time", (CLOSING_HOUR - OPENING_HOUR) * _MICROS_PER_HOUR
    )
    since_midnight = F.expr("INTERVAL '0.000001' SECOND") * (
        micros + OPENING_HOUR * _MICROS_PER_HOUR
    )
    return F.to_date(day).cast("timestamp_ntz") + since_midnight


def random_time_after(
    draws: Draws, name: str, start: Column, min_days: int, max_days: int
) -> Column:
    """Add a uniform, fractional number of days to `start`, then sample a working-hours timestamp on that date."""
    shifted_time = start + (
        days(min_days) + days(max_days - min_days) * draws.uniform(f"{name}/wait")
    )
    return random_working_time(draws, name, shifted_time)


def random_update_time(
    draws: Draws, name: str, start: Column, as_of: datetime, recent_days: int = 365
) -> Column:
    """Sample a working-hours timestamp on a date between `start` and `as_of`, biased towards recent dates.

    Half of the samples that are more than `recent_days` whole days old are redrawn from the last `recent_days` days.
    """
    now = timestamp_ntz_literal(as_of)
    age = (now - start) * draws.uniform(f"{name}/age")
    should_redraw = (age >= days(recent_days + 1)) & draws.chance(f"{name}/redraw", 0.5)
    final_age = F.when(
        should_redraw, days(recent_days) * draws.uniform(f"{name}/recent age")
    ).otherwise(age)
    return random_working_time(draws, name, now - final_age)


def passes_monthly_ramp(draws: Draws, name: str, timestamp: Column | str) -> Column:
    """Return true with probability 70.5% on the 1st, rising one percentage point per day, capped at 100% on the 31st.

    This models data quality improving towards month end. Null timestamps return false.
    """
    return F.coalesce(
        draws.chance(name, (F.dayofmonth(timestamp) + 69.5) / 100), F.lit(False)
    )
