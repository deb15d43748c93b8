"""Calendar terms of a wall clock: date parts, period labels, demand periods,
cyclical encodings, daylight hours and the stand-in electricity price.

Inputs are ``TIMESTAMP_NTZ`` wall clocks (see :mod:`heatcast.functions.timeparse`).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatcast.functions.numeric import positive_part, round_half_even

# Approximate daylight hours in southern Finland for months January..December.
DAYLIGHT_HOURS_BY_MONTH = [6, 7, 9, 12, 15, 17, 18, 17, 14, 11, 8, 6]

# Demand periods of the local clock on weekdays, both ends included.
MORNING_RAMP_HOURS = (6, 9)
EVENING_PEAK_HOURS = (16, 20)

# Heating degree base temperature, degrees C.
HDH_BASE_C = 17.0


def weekday_monday0(wall_clock: Column) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    return F.weekday(wall_clock).cast("int")


def calendar_columns(wall_clock: Column) -> dict[str, Column]:
    """Year, month, hour and Monday-based day of week of a wall clock."""
    return {
        "year": F.year(wall_clock).cast("int"),
        "month": F.month(wall_clock).cast("int"),
        "hour": F.hour(wall_clock).cast("int"),
        "dayofweek": weekday_monday0(wall_clock),
    }


def year_month_label(wall_clock: Column) -> Column:
    """Zero-padded ``YYYY-MM``."""
    return F.date_format(wall_clock, "yyyy-MM")


def month_day_label(wall_clock: Column) -> Column:
    """Zero-padded ``MM-DD``."""
    return F.date_format(wall_clock, "MM-dd")


def date_label(wall_clock: Column) -> Column:
    """Zero-padded ``YYYY-MM-DD``."""
    return F.date_format(wall_clock, "yyyy-MM-dd")


def is_weekend(dayofweek: Column) -> Column:
    return (dayofweek >= 5).cast("int")


def in_weekday_hours(dayofweek: Column, hour: Column, hours: tuple[int, int]) -> Column:
    return ((dayofweek < 5) & hour.between(hours[0], hours[1])).cast("int")


def demand_period_columns(dayofweek: Column, hour: Column) -> dict[str, Column]:
    """Weekend, morning-ramp and evening-peak flags (holidays are ignored)."""
    return {
        "is_weekend": is_weekend(dayofweek),
        "morning_ramp": in_weekday_hours(dayofweek, hour, MORNING_RAMP_HOURS),
        "evening_peak": in_weekday_hours(dayofweek, hour, EVENING_PEAK_HOURS),
    }


def cyclical_columns(hour: Column, month: Column, dayofweek: Column) -> dict[str, Column]:
    """Sine/cosine of ``2*pi*x/p`` for hour (24), 1-based month (12) and weekday (7)."""
    out = {}
    for name, value, period in (("hour", hour, 24.0), ("month", month, 12.0), ("dow", dayofweek, 7.0)):
        angle = F.lit(2.0 * math.pi) * value.cast("double") / F.lit(period)
        out[f"{name}_sin"] = F.sin(angle)
        out[f"{name}_cos"] = F.cos(angle)
    return out


def daylight_hours(month: Column, table: list[int] | None = None) -> Column:
    """Fixed daylight figure of a 1-based month."""
    values = table or DAYLIGHT_HOURS_BY_MONTH
    return F.element_at(F.array(*[F.lit(v) for v in values]), month).cast("int")


def heating_degree_hours(temperature: Column, base: float = HDH_BASE_C) -> Column:
    """``max(base - T, 0)`` to 2 decimals; missing temperature stays missing."""
    return round_half_even(positive_part(F.lit(float(base)) - temperature), 2)


def placeholder_price(utc_clock: Column, noise: Column | None = None) -> Column:
    """Deterministic stand-in electricity price in EUR/MWh on the UTC clock.

    ``max(0, 50 + 15 sin(2 pi (month-1)/12) + 20 sin(2 pi hour/24) + noise)``,
    times 2.8 for the price-crisis months 2021-09 through 2022-12, to 2 decimals.
    """
    month = F.month(utc_clock).cast("double")
    hour = F.hour(utc_clock).cast("double")
    base = (
        F.lit(50.0)
        + F.lit(15.0) * F.sin(F.lit(2.0 * math.pi) * (month - F.lit(1.0)) / F.lit(12.0))
        + F.lit(20.0) * F.sin(F.lit(2.0 * math.pi) * hour / F.lit(24.0))
    )
    if noise is not None:
        base = base + noise
    price = F.greatest(base, F.lit(0.0))
    ym = F.date_format(utc_clock, "yyyy-MM")
    crisis = (ym >= F.lit("2021-09")) & (ym <= F.lit("2022-12"))
    price = F.when(crisis, price * F.lit(2.8)).otherwise(price)
    return round_half_even(price, 2)
