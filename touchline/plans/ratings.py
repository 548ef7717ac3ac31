"""Team strength from goal margins: a least-squares fit within each league-season."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fit(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one league-season, given the number of matches and the sum of margins of each pair of teams.

    The normal equations have a solution for every constant added to a group of linked teams. The one of least norm
    sums to 0 in each group.
    """
    teams, at = np.unique(np.concatenate([pairs["home_team_key"], pairs["away_team_key"]]), return_inverse=True)
    home, away = at[: len(pairs)], at[len(pairs) :]
    played = pairs["matches"].to_numpy(float)
    excess = pairs["margin"].to_numpy(float) - played * pairs["margin"].sum() / played.sum()
    matrix, right, matches = np.zeros((len(teams), len(teams))), np.zeros(len(teams)), np.zeros(len(teams))
    for side, other, sign in ((home, away, 1), (away, home, -1)):
        np.add.at(matrix, (side, side), played)
        np.add.at(matrix, (side, other), -played)
        np.add.at(right, side, sign * excess)
        np.add.at(matches, side, played)
    ratings = np.linalg.lstsq(matrix, right, rcond=1e-12)[0]
    first = pairs.iloc[0]
    return pd.DataFrame(
        {"season": first["season"], "div_code": first["div_code"], "team_key": teams, "matches": matches.astype(int), "rating": ratings}
    )


def team_ratings(facts: DataFrame) -> DataFrame:
    """Each team's rating in each league-season, in goals, with the number of matches behind it.

    A match's expected margin is the league-season's mean home margin plus the home team's rating minus the away
    team's; ratings make the squared errors least. They sum to 0 among teams linked by matches. Matches without goals
    or of a team against itself are left out.

    Matches are first summed by pair of teams, so a task gets at most one row for each pair of a league-season.
    """
    scored = facts.where("home_goals is not null and away_goals is not null and home_team_key <> away_team_key")
    pairs = scored.groupBy("season", "div_code", "home_team_key", "away_team_key").agg(
        F.count(F.lit(1)).alias("matches"), F.sum(F.col("home_goals").cast("bigint") - F.col("away_goals")).alias("margin")
    )
    schema = "season string, div_code string, team_key string, matches bigint, rating double"
    return pairs.groupBy("season", "div_code").applyInPandas(_fit, schema)
