"""Standings by date, missing fixtures, streaks, ratings, features and forecasts. Made-up matches where none are given."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, duck, spark_rows
from touchline import duckdb_sql, jobs
from touchline.plans.marts import team_matches
from touchline.plans.ratings import team_ratings
from touchline.plans.warehouse import full_build

STATEMENTS = {
    "standings_by_date": duckdb_sql.STANDINGS_BY_DATE,
    "missing_fixtures": duckdb_sql.MISSING_FIXTURES,
    "team_streaks": duckdb_sql.TEAM_STREAKS,
    "match_features": duckdb_sql.MATCH_FEATURES,
    "referee_profile": duckdb_sql.REFEREE_PROFILE,
    "odds_calibration": duckdb_sql.ODDS_CALIBRATION,
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb_sql(spark, sf_small, odd_dir, name):
    for folder in (sf_small, odd_dir):
        assert_same(getattr(jobs, name)(spark, folder), duck(folder), STATEMENTS[name])


def made_facts(spark, rows):
    """Facts from rows of day, home, away, home goals and away goals."""
    start = dt.date(2024, 8, 1)
    full = []
    for k, (day, home, away, hg, ag) in enumerate(rows):
        result = None if hg is None or ag is None else "H" if hg > ag else "A" if hg < ag else "D"
        points = {"H": (3, 0), "D": (1, 1), "A": (0, 3), None: (0, 0)}[result]
        full.append((f"m{k:03}", start + dt.timedelta(day), "2425", "E0", home, away, hg, ag, result, *points))
    schema = """match_key string, match_date date, season string, div_code string, home_team_key string, away_team_key string,
        home_goals int, away_goals int, full_time_result string, home_points int, away_points int"""
    return spark.createDataFrame(full, schema)


def test_last_date_equals_the_league_table(spark, sf_small):
    by_date, final = jobs.standings_by_date(spark, sf_small), jobs.league_table(spark, sf_small)
    whole = jobs.match_facts(spark, sf_small).groupBy("season", "div_code").agg(F.count_if(F.expr("home_goals is null or away_goals is null")).alias("open"), F.max("match_date").alias("match_date"))
    whole = whole.where("open = 0").drop("open")
    columns = ["season", "div_code", "team_key", "played", "points", "goals_for", "goal_difference", "position"]
    last = by_date.join(whole, ["season", "div_code", "match_date"], "left_semi").select(*columns)
    assert last.count() > 0
    assert spark_rows(last) == spark_rows(final.join(whole, ["season", "div_code"], "left_semi").select(*columns))


def test_unexplained_margins_of_each_team_sum_to_zero(spark, sf_small):
    facts = full_build(spark.read.parquet(f"{sf_small}/landed_matches.parquet")).facts
    scored = facts.where("home_goals is not null and away_goals is not null and home_team_key <> away_team_key").cache()
    rating = {(r.season, r.div_code, r.team_key): r for r in team_ratings(facts).collect()}
    home = {(r.season, r.div_code): r.h for r in scored.groupBy("season", "div_code").agg(F.avg(F.expr("home_goals - away_goals")).alias("h")).collect()}
    left, matches = dict.fromkeys(rating, 0.0), dict.fromkeys(rating, 0)
    for r in scored.collect():
        league = (r.season, r.div_code)
        teams = [(*league, r.home_team_key), (*league, r.away_team_key)]
        error = r.home_goals - r.away_goals - home[league] - rating[teams[0]].rating + rating[teams[1]].rating
        for team, sign in zip(teams, (1, -1)):
            left[team] += sign * error
            matches[team] += 1
    assert max(map(abs, left.values())) < 1e-6
    assert matches == {k: r.matches for k, r in rating.items()}


def test_ratings_sum_to_zero_in_each_group_of_linked_teams(spark):
    facts = made_facts(spark, [(1, "a", "b", 3, 0), (2, "c", "d", 0, 1), (3, "d", "e", 2, 2), (4, "a", "a", 9, 0), (5, "b", "a", None, 1)])
    found = {r.team_key: r.rating for r in team_ratings(facts).collect()}
    home = 2 / 3
    assert found["a"] + found["b"] == pytest.approx(0, abs=1e-9)
    assert found["c"] + found["d"] + found["e"] == pytest.approx(0, abs=1e-9)
    assert found["a"] - found["b"] == pytest.approx(3 - home)
    assert found["c"] - found["d"] == pytest.approx(-1 - home)
    assert found["d"] - found["e"] == pytest.approx(-home)
