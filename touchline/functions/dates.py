"""Match dates and season codes as column expressions.

Source files write dates day first, with a four-digit year in some files and a two-digit year in others.
A season code such as ``2627`` names the season running from 1 July 2026 to 30 June 2027.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/year with one- or two-digit day and month and a two- or four-digit year.
_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$"
# Two-digit years from this value upward belong to the 1900s, the rest to the 2000s.
_TWO_DIGIT_PIVOT = 69


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(" \t\n\r\f\u000b"))


def parse_day_first(c: Column | str) -> Column:
    """Parse ``d/m/yyyy`` or ``d/m/yy`` text into a DATE; anything else, impossible dates included, is NULL.

    Two-digit years 00-68 mean 2000-2068 and 69-99 mean 1969-1999. Never raises. One pattern check
    validates the shape; the parts then come from a plain split.
    """
    text = strip_whitespace(c)
    parts = F.split(text, "/")
    day = F.element_at(parts, 1).cast("int")
    month = F.element_at(parts, 2).cast("int")
    year_text = F.element_at(parts, 3)
    short_year = year_text.cast("int")
    year = (
        F.when(F.length(year_text) == 4, short_year)
        .when(short_year >= _TWO_DIGIT_PIVOT, short_year + 1900)
        .otherwise(short_year + 2000)
    )
    valid = F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return F.when(text.rlike(_DAY_FIRST), valid)


def is_season_code(c: Column | str) -> Column:
    """True for four digits whose last pair is the first pair plus one, modulo 100 (``2627``, ``9900``)."""
    code = _col(c)
    first = F.substring(code, 1, 2).cast("int")
    second = F.substring(code, 3, 2).cast("int")
    valid = code.rlike("^[0-9]{4}$") & (second == (first + 1) % 100)
    return F.coalesce(valid, F.lit(False))


def season_start_year(c: Column | str) -> Column:
    """``'2627'`` -> 2026: the digits 20 followed by the code's first two characters."""
    return F.concat(F.lit("20"), F.substring(_col(c), 1, 2)).try_cast("int")


def season_label(c: Column | str) -> Column:
    """``'2627'`` -> ``'2026/27'``."""
    code = _col(c)
    return F.concat(F.lit("20"), F.substring(code, 1, 2), F.lit("/"), F.substring(code, 3, 2))


def season_start(c: Column | str) -> Column:
    """First day of the season, 1 July of its start year; NULL for an invalid code."""
    return F.when(is_season_code(c), F.make_date(season_start_year(c), F.lit(7), F.lit(1)))


def season_end(c: Column | str) -> Column:
    """Last day of the season, 30 June of the year after its start; NULL for an invalid code."""
    return F.when(is_season_code(c), F.make_date(season_start_year(c) + 1, F.lit(6), F.lit(30)))
