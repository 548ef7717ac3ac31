"""Casts from raw text: strict where a bad value must stop the build, lenient where it may become NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_DIGITS = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (other white space is kept)."""
    return F.trim(_col(c))


def lenient_int(c: Column | str) -> Column:
    """INT when the space-trimmed text is an optional sign and digits within INT range, else NULL."""
    text = trim_spaces(c)
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("int"))


def lenient_double(c: Column | str) -> Column:
    """DOUBLE when the text is digits with an optional point and fraction, else NULL."""
    text = _col(c)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def strict_int(c: Column | str, name: str = "value") -> Column:
    """INT of the text; NULL stays NULL and any other non-integer text fails the query.

    The failure does not depend on ANSI mode: the cast is tried and a miss raises an error.
    """
    text = _col(c)
    value = text.try_cast("int")
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{name}: not an integer: "), text)).cast("int"),
    ).otherwise(value)
