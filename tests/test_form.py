"""Rolling form, season totals and ranks: golden rows and a brute-force property over skewed groups."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.operators.windows import trailing_sums
from touchline.plans import marts

TEAM_ROW_SCHEMA = (
    "team_match_key string, match_key string, match_date date, season string, div_code string, team_key string, "
    "opponent_key string, is_home boolean, goals_for int, goals_against int, points int, shots int, "
    "shots_on_target int, corners int, yellows int, reds int, result string"
)


def _rows(spec):
    out = []
    for i, (day, points, gf, ga) in enumerate(spec, start=1):
        out.append(
            (f"t{i}", f"m{i}", day, "2526", "E0", "a", "b", True, gf, ga, points, None, None, None, None, None, None)
        )
    return out


def test_golden_form_rows(spark):
    points = [3, 1, 0, 3, 3, 1, 0]
    goals = {3: (5, 4), 1: (2, 2), 0: (3, 6)}
    spec = [(dt.date(2025, 9, 2) + dt.timedelta(days=4 * i), p, *goals[p]) for i, p in enumerate(points)]
    df = spark.createDataFrame(_rows(spec), TEAM_ROW_SCHEMA)
    got = {r.team_match_key: r for r in marts.team_form(df).collect()}
    assert [got[f"t{i}"].points_last_5 for i in range(1, 8)] == [None, 3, 4, 4, 7, 10, 8]
    assert [got[f"t{i}"].matches_in_window for i in range(1, 8)] == [0, 1, 2, 3, 4, 5, 5]
    assert [got[f"t{i}"].season_points for i in range(1, 8)] == [3, 4, 4, 7, 10, 11, 11]
    assert [got[f"t{i}"].matches_played_season for i in range(1, 8)] == list(range(1, 8))


def _brute_force(rows, n):
    by_team = {}
    for r in rows:
        by_team.setdefault(r[0], []).append(r)
    out = {}
    for team_rows in by_team.values():
        team_rows.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(team_rows):
            window = team_rows[max(0, i - n) : i]
            vals = [w[3] for w in window if w[3] is not None]
            out[r[2]] = (sum(vals) if vals else None, len(window))
    return out


@settings(max_examples=8, deadline=None)
@given(seed=st.integers(min_value=0, max_value=10_000), n=st.integers(min_value=1, max_value=6))
def test_trailing_sums_match_brute_force_on_a_hot_group(spark, seed, n):
    rng = random.Random(seed)
    rows = []
    for k in range(300):
        # One team owns most rows and often plays several times a day.
        team = "hot" if rng.random() < 0.6 else f"team{rng.randrange(8)}"
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(25))
        value = None if rng.random() < 0.1 else rng.randrange(4)
        rows.append((team, day, f"k{k:04d}", value))
    df = spark.createDataFrame(rows, "team string, day date, key string, v int")
    out = trailing_sums(df, ["team"], "day", [F.col("key")], {"v": "v_sum"}, "cnt", n=n)
    got = {r.key: (r.v_sum, r.cnt) for r in out.collect()}
    assert got == _brute_force(rows, n)


def test_changing_a_match_never_changes_its_own_or_earlier_form(spark):
    start = dt.date(2025, 8, 1)
    spec = [(start + dt.timedelta(days=i), i % 4, 1, 1) for i in range(12)]
    before = spark.createDataFrame(_rows(spec), TEAM_ROW_SCHEMA)
    changed = list(spec)
    changed[6] = (changed[6][0], 3, 5, 0)
    after = spark.createDataFrame(_rows(changed), TEAM_ROW_SCHEMA)

    def form(df):
        return {r.team_match_key: (r.points_last_5, r.goals_for_last_5) for r in marts.rolling_form(df).collect()}

    b, a = form(before), form(after)
    assert all(b[f"t{i}"] == a[f"t{i}"] for i in range(1, 8))
    assert b["t8"] != a["t8"]


def test_position_on_date_ranks_only_teams_playing_that_day(spark):
    day = dt.date(2025, 9, 1)
    rows = [
        ("x1", "m1", day, "2526", "E0", "a", "b", True, 2, 0, 3, None, None, None, None, None, "W"),
        ("x2", "m1", day, "2526", "E0", "b", "a", False, 0, 2, 0, None, None, None, None, None, "L"),
        ("x3", "m2", day, "2526", "E0", "c", "d", True, 1, 1, 1, None, None, None, None, None, "D"),
        ("x4", "m2", day, "2526", "E0", "d", "c", False, 1, 1, 1, None, None, None, None, None, "D"),
    ]
    df = spark.createDataFrame(rows, TEAM_ROW_SCHEMA)
    got = {r.team_match_key: r.position_on_date for r in marts.team_form(df).collect()}
    assert got == {"x1": 1, "x3": 2, "x4": 2, "x2": 4}


def test_league_table_full_tie_shares_a_position(spark):
    day = dt.date(2025, 9, 1)
    rows = [
        ("x1", "m1", day, "2526", "E0", "a", "b", True, 1, 1, 1, None, None, None, None, None, "D"),
        ("x2", "m1", day, "2526", "E0", "b", "a", False, 1, 1, 1, None, None, None, None, None, "D"),
        ("x3", "m2", day, "2526", "E0", "c", "d", True, 0, 1, 0, None, None, None, None, None, "L"),
        ("x4", "m2", day, "2526", "E0", "d", "c", False, 1, 0, 3, None, None, None, None, None, "W"),
    ]
    table = {r.team_key: r.position for r in marts.league_table(spark.createDataFrame(rows, TEAM_ROW_SCHEMA)).collect()}
    assert table == {"d": 1, "a": 2, "b": 2, "c": 4}
