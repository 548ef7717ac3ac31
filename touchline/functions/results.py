"""League points and W/D/L labels from the full-time result code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_points(result: Column | str, side: str) -> Column:
    """3 for a win, 1 for a draw, else 0, judged only by the exact code ``H``, ``D`` or ``A``.

    A NULL, lower-case or unknown code gives 0 to both sides; goals never matter.
    """
    code = F.col(result) if isinstance(result, str) else result
    win = {"home": "H", "away": "A"}[side]
    return F.when(code == win, F.lit(3)).when(code == "D", F.lit(1)).otherwise(F.lit(0))


def result_label(points: Column | str) -> Column:
    """``W`` for 3 points, ``D`` for 1, else ``L``."""
    p = F.col(points) if isinstance(points, str) else points
    return F.when(p == 3, F.lit("W")).when(p == 1, F.lit("D")).otherwise(F.lit("L"))
