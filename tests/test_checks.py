"""Each check passes on clean rows and reports exactly the planted fault."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.operators import checks
from touchline.plans import quality
from touchline.plans.staging import stage_matches
from touchline.plans.warehouse import models_from_staged
from touchline.plans.warehouse import Models
from touchline.schemas import RAW_COLUMNS, RAW_SCHEMA

LOADED = dt.datetime(2026, 8, 20, 2, 0, 0)


def raw_row(date, home, away, hg="1", ag="0", result="H", season="2526", div="E0", odds="2.10", loaded=LOADED, **extra):
    values = dict.fromkeys(RAW_COLUMNS)
    values.update(
        date_raw=date, home_team=home, away_team=away, ft_home_goals=hg, ft_away_goals=ag, ft_result=result,
        odds_home=odds, season=season, div_code=div, _loaded_at=loaded, _source_file=f"{season}/{div}.csv",
    )
    values.update(extra)
    return tuple(values[c] for c in RAW_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


CLEAN = [
    raw_row("16/08/2025", "Alpha", "Beta"),
    raw_row("16/08/2025", "Gamma", "Delta", "2", "2", "D"),
    raw_row("23/08/2025", "Beta", "Gamma", "0", "1", "A"),
    raw_row("23/08/2025", "Delta", "Alpha", "3", "1", "H"),
]


def models(spark, rows):
    return models_from_staged(stage_matches(raw_frame(spark, rows)))


def test_clean_rows_pass_every_row_check(spark):
    m = models(spark, CLEAN)
    assert quality.check_not_null(m).count() == 0
    assert quality.check_unique(m).count() == 0
    assert quality.check_accepted_values(m).count() == 0
    assert quality.check_relationships(m).count() == 0
    assert quality.check_same_team(m).count() == 0
    assert quality.check_goals_range(m).count() == 0
    assert quality.check_odds_range(m).count() == 0
    assert quality.check_team_rows_double(m).count() == 0
    assert quality.check_league_balance(m.standings()).count() == 0
    assert quality.check_dates_in_season(m).count() == 0


def test_postponed_match_fails_not_null_three_times(spark):
    m = models(spark, CLEAN + [raw_row("30/08/2025", "Alpha", "Gamma", None, None, None)])
    assert sorted(r.column_name for r in quality.check_not_null(m).collect()) == ["away_goals", "full_time_result", "home_goals"]


def test_planted_faults_are_reported(spark):
    rows = CLEAN + [
        raw_row("30/08/2025", "Alpha", "Alpha"),
        raw_row("06/09/2025", "Beta", "Delta", "16", "0"),
        raw_row("13/09/2025", "Gamma", "Beta", odds="150.00"),
        raw_row("20/09/2025", "Delta", "Gamma", result="h", div="R00001"),
        raw_row("15/08/2026", "Beta", "Alpha"),
    ]
    m = models(spark, rows)
    assert [r.home_team for r in quality.check_same_team(m).collect()] == ["Alpha"]
    assert [r.home_goals for r in quality.check_goals_range(m).collect()] == [16]
    assert [r.odds_home for r in quality.check_odds_range(m).collect()] == [150.0]
    values = {(r.column_name, r.value) for r in quality.check_accepted_values(m).collect()}
    assert values == {("div_code", "R00001"), ("full_time_result", "h")}
    assert [r.match_date for r in quality.check_dates_in_season(m).collect()] == [dt.date(2026, 8, 15)]
    unbalanced = quality.check_league_balance(m.standings()).collect()
    assert [(r.season, r.div_code) for r in unbalanced] == [("2526", "R00001")]


def test_self_match_repeats_its_team_match_key(spark):
    m = models(spark, CLEAN + [raw_row("30/08/2025", "Alpha", "Alpha")])
    found = quality.check_unique(m).collect()
    assert [(r.table_name, r.column_name, r.occurrences) for r in found] == [("team_matches", "team_match_key", 2)]


def test_relationships_report_orphans(spark):
    m = models(spark, CLEAN)
    orphan_teams = m.teams.where("team_name != 'Alpha'")
    broken = Models(m.staged, m.seasons, orphan_teams, m.facts, m.team_rows)
    found = quality.check_relationships(broken).collect()
    assert sorted(r.column_name for r in found) == ["away_team_key", "home_team_key"]


def test_season_size_skips_the_current_season(spark):
    m = models(spark, CLEAN + [raw_row("16/08/2026", "Alpha", "Beta", season="2627")])
    assert [(r.season, r.matches) for r in quality.check_season_size(m, 3, "2627").collect()] == []
    assert [(r.season, r.matches) for r in quality.check_season_size(m, 5, "2627").collect()] == [("2526", 4)]


def test_counts_disagree_and_reconcile(spark):
    a = spark.range(4)
    b = spark.range(2)
    assert checks.counts_disagree(a, b, "a", "b", ratio=2).count() == 0
    assert checks.counts_disagree(a, b, "a", "b").collect()[0].asDict() == {"a": 4, "b": 2}
    mine = spark.createDataFrame([("x", 1, 3), ("y", 2, None), ("z", 3, 1)], "k string, position int, points int")
    official = spark.createDataFrame([("x", 1, 3), ("y", 2, 0), ("w", 4, 0)], "k string, position int, points int")
    found = {r.k for r in checks.reconcile(mine, official, ["k"], ["position", "points"]).collect()}
    assert found == {"y", "z", "w"}


def test_freshness_gate(spark):
    raw = raw_frame(spark, CLEAN)
    as_of = dt.datetime(2026, 8, 20, 2, 0, 0) + dt.timedelta(days=9)
    row = quality.source_freshness(raw, as_of).first()
    assert (row.age_hours, row.status) == (216, "warn")
    assert quality.source_freshness(raw, as_of + dt.timedelta(days=7)).first().status == "error"
    assert quality.source_freshness(raw, dt.datetime(2026, 8, 21)).first().status == "pass"
    empty = raw.where("false")
    assert quality.source_freshness(empty, as_of).first().status == "error"


def test_run_checks_reports_failures(spark):
    m = models(spark, CLEAN + [raw_row("30/08/2025", "Alpha", "Alpha")])
    report = {r.check_name: (r.failures, r.status) for r in checks.run_checks(
        {"same": quality.check_same_team(m), "goals": quality.check_goals_range(m)}
    ).collect()}
    assert report == {"same": (1, "fail"), "goals": (0, "pass")}


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(min_value=0, max_value=10_000))
def test_team_rows_double_and_leagues_balance_for_valid_results(spark, seed):
    rng = random.Random(seed)
    teams = [f"Team {i}" for i in range(6)]
    rows = []
    for day in range(1, 29):
        home, away = rng.sample(teams, 2)
        hg, ag = rng.randrange(5), rng.randrange(5)
        result = "H" if hg > ag else "A" if ag > hg else "D"
        div = rng.choice(["E0", "E1"])
        rows.append(raw_row(f"{day}/09/2025", home, away, str(hg), str(ag), result, div=div))
    m = models(spark, rows)
    assert quality.check_team_rows_double(m).count() == 0
    assert quality.check_league_balance(m.standings()).count() == 0
