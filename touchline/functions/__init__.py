"""Column expressions: date and season parsing, hashed keys, lenient casts and match points."""

from touchline.functions.casts import lenient_double, lenient_int, strict_int, trim_spaces
from touchline.functions.dates import (
    is_season_code,
    parse_day_first,
    season_end,
    season_label,
    season_start,
    season_start_year,
    strip_whitespace,
)
from touchline.functions.keys import hashed_key
from touchline.functions.results import match_points, result_label

__all__ = [
    "hashed_key",
    "is_season_code",
    "lenient_double",
    "lenient_int",
    "match_points",
    "parse_day_first",
    "result_label",
    "season_end",
    "season_label",
    "season_start",
    "season_start_year",
    "strict_int",
    "strip_whitespace",
    "trim_spaces",
]
