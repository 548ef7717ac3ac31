"""Unpivoting mirrored home and away columns into one row per side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_sides(df: DataFrame, sides: list[dict[str, Column]]) -> DataFrame:
    """One output row per input row and side; each side maps output names to expressions.

    Runs as ``inline(array(struct, ...))`` inside one projection: a single scan and no shuffle.
    """
    names = list(sides[0])
    structs = [F.struct(*[side[n].alias(n) for n in names]) for side in sides]
    return df.select(F.inline(F.array(*structs))).select(*names)
