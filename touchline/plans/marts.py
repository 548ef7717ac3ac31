"""Marts derived from staged matches: dimensions, match facts, team rows, form and standings.

Team keys are the MD5 of the team name, a pure function of the name, so facts compute them in place of
joining the team dimension twice: every staged name has a dimension row by construction, and the join
would only add two exchanges or broadcasts whose size grows with the number of teams. A dimension from another
source, with keys of its own, can be given instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import (
    hashed_key,
    match_points,
    result_label,
    season_label,
    season_start_year,
)
from touchline.operators.joins import lookup_keys
from touchline.operators.unpivot import unpivot_sides
from touchline.operators.windows import rank_within, running_totals, trailing_sums
from touchline.schemas import FACT_COLUMNS, TEAM_MATCH_COLUMNS

# The staged columns that results, form and standings are made of.
RESULT_COLUMNS = ["match_key", "season", "div_code", "match_date", "home_team", "away_team", "home_goals", "away_goals", "full_time_result"]


def team_dimension(staged: DataFrame) -> DataFrame:
    """One row per team name seen home or away, with its key and first and last match dates."""
    sides = unpivot_sides(
        staged,
        [
            {"team_name": F.col("home_team"), "match_date": F.col("match_date")},
            {"team_name": F.col("away_team"), "match_date": F.col("match_date")},
        ],
    )
    spans = sides.groupBy("team_name").agg(
        F.min("match_date").alias("first_match_date"), F.max("match_date").alias("last_match_date")
    )
    return spans.select(
        hashed_key("team_name").alias("team_key"), "team_name", "first_match_date", "last_match_date"
    )


def season_dimension(staged: DataFrame) -> DataFrame:
    """One row per season present in staged matches, with its start year and display label."""
    seasons = staged.select(F.col("season").alias("season_key")).distinct()
    return seasons.select(
        "season_key",
        season_start_year("season_key").alias("season_start_year"),
        season_label("season_key").alias("season_label"),
    )


def match_facts(staged: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """Staged matches with team keys and points awarded from the result code alone.

    ``staged`` needs RESULT_COLUMNS. Facts lack the other columns that it lacks. Keys are hashed from the names, or
    looked up in ``teams`` (team_name, team_key) if given; matches of teams that it lacks then drop out.
    """
    if teams is None:
        keyed = staged.withColumns({f"{side}_team_key": hashed_key(f"{side}_team") for side in ("home", "away")})
    else:
        keyed = lookup_keys(staged, teams, "team_name", "team_key", {f"{side}_team": f"{side}_team_key" for side in ("home", "away")})
    facts = keyed.select(
        "*",
        match_points("full_time_result", "home").alias("home_points"),
        match_points("full_time_result", "away").alias("away_points"),
    )
    return facts.select(*[c for c in FACT_COLUMNS if c in facts.columns])


def team_matches(facts: DataFrame) -> DataFrame:
    """Two rows per match fact, one from each side, with a per-team key and W/D/L result.

    Statistics that ``facts`` lacks are left out.
    """

    def side(team: str, opponent: str, is_home: bool) -> dict:
        statistics = ["shots", "shots_on_target", "corners", "yellows", "reds"]
        return {
            "match_key": F.col("match_key"),
            "match_date": F.col("match_date"),
            "season": F.col("season"),
            "div_code": F.col("div_code"),
            "team_key": F.col(f"{team}_team_key"),
            "opponent_key": F.col(f"{opponent}_team_key"),
            "is_home": F.lit(is_home),
            "goals_for": F.col(f"{team}_goals"),
            "goals_against": F.col(f"{opponent}_goals"),
            "points": F.col(f"{team}_points"),
            **{c: F.col(f"{team}_{c}") for c in statistics if f"{team}_{c}" in facts.columns},
        }

    rows = unpivot_sides(facts, [side("home", "away", True), side("away", "home", False)])
    rows = rows.select(
        hashed_key("match_key", "team_key").alias("team_match_key"),
        "*",
        result_label("points").alias("result"),
    )
    return rows.select(*[c for c in TEAM_MATCH_COLUMNS if c in rows.columns])


def team_order() -> list:
    """A team's rows in match order; the home row first breaks the tie of a team recorded facing itself."""
    return [F.col("match_date"), F.col("match_key"), F.col("is_home").desc()]


def rolling_form(team_rows: DataFrame, n: int = 5) -> DataFrame:
    """Form before each team-match: points and goals over the team's previous ``n`` matches.

    The window runs across seasons and leagues and excludes the current match.
    """
    return trailing_sums(
        team_rows,
        by=["team_key"],
        day="match_date",
        tiebreak=team_order()[1:],
        sums={
            "points": f"points_last_{n}",
            "goals_for": f"goals_for_last_{n}",
            "goals_against": f"goals_against_last_{n}",
        },
        count_as="matches_in_window",
        n=n,
    )


def season_to_date(team_rows: DataFrame) -> DataFrame:
    """Running season points, goal difference and matches played, including the current match."""
    out = running_totals(
        team_rows,
        by=["team_key", "season", "div_code"],
        order=team_order(),
        sums={
            "season_points": F.col("points").cast("bigint"),
            "season_gd": (F.col("goals_for") - F.col("goals_against")).cast("bigint"),
        },
        ordinal_as="matches_played_season",
    )
    return out


def position_on_date(season_rows: DataFrame) -> DataFrame:
    """Rank each team among the teams of its league-season that also played that date."""
    return rank_within(
        season_rows,
        by=["season", "div_code", "match_date"],
        order=[F.col("season_points").desc_nulls_last(), F.col("season_gd").desc_nulls_last()],
        rank_as="position_on_date",
    )


TEAM_FORM_COLUMNS = [
    "team_match_key",
    "match_key",
    "team_key",
    "match_date",
    "season",
    "div_code",
    "is_home",
    "goals_for",
    "goals_against",
    "points",
    "result",
    "points_last_5",
    "goals_for_last_5",
    "goals_against_last_5",
    "matches_in_window",
    "season_points",
    "season_gd",
    "matches_played_season",
    "position_on_date",
]


def team_form(team_rows: DataFrame) -> DataFrame:
    """Per team-match: form over the previous five matches, season totals to date and rank on the day."""
    base = team_rows.select(*TEAM_FORM_COLUMNS[:11])
    with_form = rolling_form(base, n=5)
    # One exchange on the league-season serves both later windows: (team, season, league) and
    # (season, league, date) are each clustered by it, and a league-season's size does not grow with data.
    by_league_season = with_form.repartition("season", "div_code")
    with_season = season_to_date(by_league_season)
    return position_on_date(with_season).select(*TEAM_FORM_COLUMNS)


def league_table(team_rows: DataFrame) -> DataFrame:
    """Standings per season and league: record, goals, points and position.

    Position orders by points, goal difference, then goals for, all descending with NULL last; full
    ties share a position. There is no head-to-head tie-break and no deduction.
    """
    totals = team_rows.groupBy("season", "div_code", "team_key").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("result") == "W").alias("won"),
        F.count_if(F.col("result") == "D").alias("drawn"),
        F.count_if(F.col("result") == "L").alias("lost"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        F.sum("points").alias("points"),
    )
    totals = totals.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    ranked = rank_within(
        totals,
        by=["season", "div_code"],
        order=[
            F.col("points").desc_nulls_last(),
            F.col("goal_difference").desc_nulls_last(),
            F.col("goals_for").desc_nulls_last(),
        ],
        rank_as="position",
    )
    return ranked.select(
        "season",
        "div_code",
        "team_key",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        "goal_difference",
        "points",
        "position",
    )


def head_to_head(team_rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Record of every ordered pair of teams over all seasons and leagues, with both names.

    Aggregates first (partial aggregation before the one shuffle on the pair), then attaches names. The
    name lookups are plain joins: the planner broadcasts the team dimension when its measured size is
    under the broadcast threshold and falls back to a shuffled join when it is not.
    """
    pairs = team_rows.groupBy("team_key", "opponent_key").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("points") == 3).alias("wins"),
        F.count_if(F.col("points") == 1).alias("draws"),
        F.count_if(F.col("points") == 0).alias("losses"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        (F.sum("points") / F.count(F.lit(1))).alias("points_per_game"),
    )
    names = teams.select("team_key", "team_name")
    opponents = teams.select(F.col("team_key").alias("opponent_key"), F.col("team_name").alias("opponent_name"))
    named = pairs.join(names, "team_key", "left").join(opponents, "opponent_key", "left")
    return named.select(
        "opponent_key",
        "team_key",
        "matches",
        "wins",
        "draws",
        "losses",
        "goals_for",
        "goals_against",
        "points_per_game",
        "team_name",
        "opponent_name",
    )


def home_advantage(team_rows: DataFrame) -> DataFrame:
    """Home minus away points per game per team, league and season; NULL when a side has no match."""
    return (
        team_rows.groupBy("team_key", "div_code", "season")
        .agg(
            F.avg(F.when(F.col("is_home"), F.col("points"))).alias("ppg_home"),
            F.avg(F.when(~F.col("is_home"), F.col("points"))).alias("ppg_away"),
        )
        .withColumn("home_advantage", F.col("ppg_home") - F.col("ppg_away"))
    )
