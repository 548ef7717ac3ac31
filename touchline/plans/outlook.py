"""How a season may end: its remaining matches played out many times."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import season_end, season_start

SEASONS_PLAYED = 10_000  # chances are then exact to about half a percentage point
CELLS = 4_000_000  # numbers held at a time

OUTLOOK = "div_code string, team_key string, points bigint, remaining bigint, expected_points double, expected_position double, p_first double"


def positions(points: np.ndarray, difference: np.ndarray, scored: np.ndarray) -> np.ndarray:
    """Each team's position in each row of final values, by points, goal difference and goals; full ties share one."""
    key = points
    for values in (difference, scored):
        key = key * (np.ptp(values) + 1) + values - values.min()
    return 1 + (key[:, None, :] > key[:, :, None]).sum(axis=2)


def _play_out(pairs: pd.DataFrame) -> pd.DataFrame:
    """The outlook of one league, given the totals of each ordered pair of teams that has played."""
    teams, at = np.unique(np.concatenate([pairs["home_team_key"], pairs["away_team_key"]]), return_inverse=True)
    n, home, away = len(teams), at[: len(pairs)], at[len(pairs) :]
    total = {c: pairs[c].to_numpy(np.int64) for c in ("matches", "home_goals", "away_goals", "home_points", "away_points")}

    def of_team(at_home: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
        sums = np.zeros(n, np.int64)
        np.add.at(sums, home, at_home)
        np.add.at(sums, away, elsewhere)
        return sums

    played = of_team(total["matches"], total["matches"])
    scored, conceded = of_team(total["home_goals"], total["away_goals"]), of_team(total["away_goals"], total["home_goals"])
    points = of_team(total["home_points"], total["away_points"])
    home_mean, away_mean = (total[c].sum() / total["matches"].sum() for c in ("home_goals", "away_goals"))
    usual = (home_mean + away_mean) / 2

    open_pairs = ~np.eye(n, dtype=bool)
    open_pairs[home, away] = False
    hosts, guests = np.nonzero(open_pairs)
    attack, defence = scored / played, conceded / played
    scale = 1 / usual**2 if usual > 0 else 0.0
    expected = [home_mean * attack[hosts] * defence[guests] * scale, away_mean * attack[guests] * defence[hosts] * scale]
    is_host, is_guest = (np.eye(n)[side] for side in (hosts, guests))

    draw = np.random.default_rng(zlib.crc32(str(pairs["div_code"].iloc[0]).encode()))
    sums, block = np.zeros((3, n)), max(1, CELLS // (n * n))
    for first in range(0, SEASONS_PLAYED, block):
        size = min(block, SEASONS_PLAYED - first)
        ours, theirs = (draw.poisson(mean, (size, len(hosts))) for mean in expected)
        won = 3 * (ours > theirs) + (ours == theirs), 3 * (theirs > ours) + (ours == theirs)
        final = points + np.rint(won[0] @ is_host + won[1] @ is_guest).astype(np.int64)
        goals = np.rint(ours @ is_host + theirs @ is_guest).astype(np.int64)
        against = np.rint(theirs @ is_host + ours @ is_guest).astype(np.int64)
        place = positions(final, scored - conceded + goals - against, scored + goals)
        sums += final.sum(axis=0), place.sum(axis=0), (place == 1).sum(axis=0)
    means = sums / SEASONS_PLAYED
    return pd.DataFrame(
        {
            "div_code": pairs["div_code"].iloc[0],
            "team_key": teams,
            "points": points,
            "remaining": open_pairs.sum(axis=0) + open_pairs.sum(axis=1),
            "expected_points": means[0],
            "expected_position": means[1],
            "p_first": means[2],
        }
    )


def season_outlook(facts: DataFrame, season: str) -> DataFrame:
    """Each team's expected points and position at the end of ``season``, and its chance of finishing first.

    Every team meets every other of its league at home and away. Goals in the matches still to come are Poisson
    distributed; their means follow from what both teams have scored and conceded so far, and from the league's means at
    home and away. A rerun gives the same values.

    Played matches are first summed by pair of teams, so a task gets at most one row for each pair of a league.
    """
    dated = F.col("match_date").between(season_start("season"), season_end("season"))
    scored = facts.where((F.col("season") == season) & dated).where(
        "home_goals is not null and away_goals is not null and home_team_key <> away_team_key"
    )
    sums = [F.sum(c).alias(c) for c in ("home_goals", "away_goals", "home_points", "away_points")]
    pairs = scored.groupBy("div_code", "home_team_key", "away_team_key").agg(F.count(F.lit(1)).alias("matches"), *sums)
    return pairs.groupBy("div_code").applyInPandas(_play_out, OUTLOOK)
