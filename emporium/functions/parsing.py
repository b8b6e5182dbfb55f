"""Strict readers for the text columns of landed files.

Landed files carry every value as text.  These helpers give a typed value
only when the text has the documented shape and NULL otherwise, whatever the
session's ANSI setting, so a load never fails on dirty input and never
guesses at foreign formats such as ``31/12/2017 10:00``, ``129,90`` or
``2.0``.  All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of valid text, as regular expressions over the whole value.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
MONEY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
COORDINATE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text naming a real instant, read as UTC.

    The explicit ``+0000`` offset makes the result independent of the
    session time zone; impossible dates such as ``2017-02-30`` give NULL.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ"))
    return F.when(c.rlike(TIME_PATTERN), parsed)


def parse_time_date(c: Column | str) -> Column:
    """The calendar date of :func:`parse_time`, taken from the text itself.

    Taking the date from the validated text keeps it in UTC even when the
    session time zone is not UTC.
    """
    c = _col(c)
    return F.when(parse_time(c).isNotNull(), F.to_date(F.substring(c, 1, 10)))


def parse_int(c: Column | str) -> Column:
    """Optional sign and digits, surrounding spaces allowed, as int."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("int"))


def parse_money(c: Column | str) -> Column:
    """Optional sign, digits and at most two decimals, as decimal(18,2)."""
    c = _col(c)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast(MONEY_TYPE))


def parse_coordinate(c: Column | str) -> Column:
    """Optional sign, digits and optional decimals, as double."""
    c = _col(c)
    return F.when(c.rlike(COORDINATE_PATTERN), c.try_cast("double"))


# Kinds of typed raw columns whose shape alone decides; times must also name a real instant.
PATTERNS = {"integer": INTEGER_PATTERN, "money": MONEY_PATTERN, "coordinate": COORDINATE_PATTERN}


def is_unparsable(kind: str, c: Column | str) -> Column:
    """True when the text is present but breaks the rule of ``kind``.

    A number too large for its column obeys the rule, so it isn't reported.
    """
    c = _col(c)
    return c.isNotNull() & (parse_time(c).isNull() if kind == "time" else ~c.rlike(PATTERNS[kind]))
