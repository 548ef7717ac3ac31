"""The outlook of a season, against every way in which a small one can end. Matches are made up."""

import datetime as dt
from itertools import product
from math import exp, factorial

import pytest

from touchline import jobs
from touchline.plans.outlook import season_outlook

SCHEMA = """season string, div_code string, match_date date, home_team_key string, away_team_key string,
    home_goals int, away_goals int, home_points int, away_points int"""


def facts(spark, games, league="E0"):
    rows = []
    for home, away, ours, theirs in games:
        points = (None, None) if ours is None else (3, 0) if ours > theirs else (0, 3) if ours < theirs else (1, 1)
        rows.append(("2627", league, dt.date(2026, 9, 1), home, away, ours, theirs, *points))
    return spark.createDataFrame(rows, SCHEMA)


def brute_outlook(games, most=9):
    """Expected points and position and the chance of the first place, over all scores of two remaining matches."""
    teams = sorted({g[0] for g in games} | {g[1] for g in games})
    left = [(h, a) for h, a in product(teams, teams) if h != a and (h, a) not in {g[:2] for g in games}]
    home, away = (sum(g[k] for g in games) / len(games) for k in (2, 3))
    usual = (home + away) / 2
    table = {t: [0, 0, 0] for t in teams}
    goals = {t: [0, 0, 0] for t in teams}

    def add(to, h, a, x, y):
        for team, ours, theirs in ((h, x, y), (a, y, x)):
            to[team] = [to[team][0] + (3 if ours > theirs else ours == theirs), to[team][1] + ours - theirs, to[team][2] + ours]

    for h, a, x, y in games:
        add(table, h, a, x, y)
        for team, ours, theirs in ((h, x, y), (a, y, x)):
            goals[team] = [goals[team][0] + ours, goals[team][1] + theirs, goals[team][2] + 1]
    mean = lambda t, k: goals[t][k] / goals[t][2]
    rates = [r for h, a in left for r in (home * mean(h, 0) * mean(a, 1) / usual**2, away * mean(a, 0) * mean(h, 1) / usual**2)]
    found = {t: [0.0, 0.0, 0.0] for t in teams}
    for score in product(range(most), repeat=2 * len(left)):
        chance = 1.0
        for k, rate in zip(score, rates):
            chance *= exp(-rate) * rate**k / factorial(k)
        final = dict(table)
        for k, (h, a) in enumerate(left):
            add(final, h, a, *score[2 * k : 2 * k + 2])
        for t in teams:
            place = 1 + sum(final[o] > final[t] for o in teams)
            found[t] = [v + chance * w for v, w in zip(found[t], (final[t][0], place, place == 1))]
    return found


def test_outlook_matches_every_way_to_finish(spark):
    games = [("a", "b", 2, 1), ("b", "c", 1, 1), ("c", "a", 0, 1), ("b", "a", 1, 0)]
    rest = [("a", "c", None, None), ("d", "d", 1, 1)]  # not played, and a team against itself
    found = {r.team_key: r for r in season_outlook(facts(spark, games + rest), "2627").collect()}
    assert set(found) == set("abc") and [found[t].points for t in "abc"] == [6, 4, 1]
    assert [found[t].remaining for t in "abc"] == [1, 1, 2]
    for team, (points, position, first) in brute_outlook(games).items():
        assert found[team].expected_points == pytest.approx(points, abs=0.06)
        assert found[team].expected_position == pytest.approx(position, abs=0.04)
        assert found[team].p_first == pytest.approx(first, abs=0.02)


def test_finished_and_goalless_leagues(spark):
    over = {r.team_key: r for r in season_outlook(facts(spark, [("a", "b", 1, 0), ("b", "a", 0, 0)]), "2627").collect()}
    assert [(over[t].expected_points, over[t].expected_position, over[t].p_first, over[t].remaining) for t in "ab"] == [(4, 1, 1, 0), (1, 2, 0, 0)]
    level = season_outlook(facts(spark, [("a", "b", 0, 0)]), "2627").collect()
    assert all((r.expected_points, r.expected_position, r.p_first) == (2, 1, 1) for r in level)


def test_outlook_of_the_current_season(spark, sf_small):
    first, again = (sorted(map(tuple, jobs.season_outlook(spark, sf_small).collect())) for _ in range(2))
    assert first == again and first
    for league in {r[0] for r in first}:
        assert sum(r[6] for r in first if r[0] == league) >= 1 - 1e-9
