"""Dimension lookups by join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_keys(df: DataFrame, dim: DataFrame, name_col: str, key_col: str, roles: dict[str, str]) -> DataFrame:
    """Swap names for dimension keys, once per role; rows whose name has no dimension row drop out.

    ``roles`` maps each name column of ``df`` to the key column it becomes (``home_team`` to
    ``home_team_key``). Each lookup is an inner equi-join on the name; the planner broadcasts the
    dimension when its measured size allows and shuffles otherwise.
    """
    out = df
    for name, key in roles.items():
        side = dim.select(F.col(name_col).alias(f"_{name}_name"), F.col(key_col).alias(key))
        out = out.join(side, out[name] == side[f"_{name}_name"], "inner").drop(f"_{name}_name")
    return out
