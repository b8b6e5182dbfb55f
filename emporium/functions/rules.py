"""Business rules as Spark Column expressions.

Each rule is a pure function from Columns to a Column so that it can be
used in any projection and tested on its own.  Branches are tested top to
bottom and the first true branch wins; a NULL input falls through to the
last branch unless said otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels and thresholds of the rules, as they appear in reports.
WEIGHT_LIGHT_BELOW = 2000
WEIGHT_MEDIUM_BELOW = 10000
HIGH_TICKET_ABOVE = 500
FLASH_MAX_DAYS = 2
STANDARD_MAX_DAYS = 7

LIGHT, MEDIUM, HEAVY = "Light", "Medium", "Heavy"
POSITIVE, NEUTRAL, NEGATIVE = "Positive", "Neutral", "Negative"
CANCELED = "Canceled"
DELIVERED_LATE = "Delivered Late"
DELIVERED_ON_TIME = "Delivered OnTime"
DELAYED_IN_TRANSIT = "Delayed In Transit"
IN_TRANSIT_ON_TIME = "In Transit OnTime"
FLASH, STANDARD, SLOW = "Flash (<48h)", "Standard (1w)", "Slow (>1w)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_count(start_date: Column | str, end_date: Column | str) -> Column:
    """Calendar days from ``start_date`` to ``end_date``; may be negative."""
    return F.datediff(_col(end_date), _col(start_date))


def is_on_time(delivered_ts: Column | str, estimated_ts: Column | str) -> Column:
    """Delivered no later than the promised instant; false when unknown."""
    return F.coalesce(_col(delivered_ts) <= _col(estimated_ts), F.lit(False))


def volume_cm3(length: Column | str, height: Column | str, width: Column | str) -> Column:
    """Product of the three dimensions, widened first so it cannot overflow."""
    return _col(length).cast("long") * _col(height).cast("long") * _col(width).cast("long")


def weight_class(weight_g: Column | str) -> Column:
    """Light below 2000 g, Medium below 10000 g, otherwise (NULL too) Heavy."""
    w = _col(weight_g)
    return (
        F.when(w < WEIGHT_LIGHT_BELOW, F.lit(LIGHT))
        .when(w < WEIGHT_MEDIUM_BELOW, F.lit(MEDIUM))
        .otherwise(F.lit(HEAVY))
    )


def sentiment(score: Column | str) -> Column:
    """Positive from 4, Neutral at 3, otherwise (NULL too) Negative."""
    s = _col(score)
    return F.when(s >= 4, F.lit(POSITIVE)).when(s == 3, F.lit(NEUTRAL)).otherwise(F.lit(NEGATIVE))


def has_comment(message: Column | str) -> Column:
    """More than one character in the untrimmed message; NULL stays NULL."""
    return F.char_length(_col(message)) > 1


def is_installment(installments: Column | str) -> Column:
    """More than one instalment; NULL stays NULL."""
    return _col(installments) > 1


def is_high_ticket(price: Column | str) -> Column:
    """Price above 500, freight ignored; false when the price is unknown."""
    return F.coalesce(_col(price) > HIGH_TICKET_ABOVE, F.lit(False))


def as_of_literal(as_of: _dt.datetime | str) -> Column:
    """A fixed UTC instant as a timestamp literal."""
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(f"{as_of}+0000"), "yyyy-MM-dd HH:mm:ssZ")


def delivery_status(
    status: Column | str,
    delay_days: Column | str,
    estimated_ts: Column | str,
    as_of: Column,
) -> Column:
    """Delivery state of an order as seen at the instant ``as_of``.

    Canceled orders are Canceled; delivered ones are late when delivered
    after the promised day; anything else is in transit, delayed once the
    promise has passed.
    """
    st, delay, est = _col(status), _col(delay_days), _col(estimated_ts)
    delivered = F.when(delay > 0, F.lit(DELIVERED_LATE)).otherwise(F.lit(DELIVERED_ON_TIME))
    return (
        F.when(st == "canceled", F.lit(CANCELED))
        .when(st == "delivered", delivered)
        .when(est < as_of, F.lit(DELAYED_IN_TRANSIT))
        .otherwise(F.lit(IN_TRANSIT_ON_TIME))
    )


def speed_class(lead_time_days: Column | str) -> Column:
    """Flash up to 2 days, Standard up to 7, otherwise (NULL too) Slow."""
    d = _col(lead_time_days)
    return (
        F.when(d <= FLASH_MAX_DAYS, F.lit(FLASH))
        .when(d <= STANDARD_MAX_DAYS, F.lit(STANDARD))
        .otherwise(F.lit(SLOW))
    )


def round_half_up_mean(total: Column, count: Column, scale: int) -> Column:
    """Exact half-up rounding of ``total / count`` for integer sums.

    Works on integers only, so no binary floating point rounding can move a
    value across a half-way point.  NULL when ``count`` is 0.
    """
    factor = 10**scale
    num = F.lit(2 * factor) * total + count
    den = F.lit(2) * count
    # floor division: subtracting the non-negative remainder leaves an exact
    # multiple of the divisor
    rounded = (num - F.pmod(num, den)) / den
    return F.when(count > 0, rounded / F.lit(float(factor)))
