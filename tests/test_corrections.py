"""Corrections by the publisher, and loads that are undone."""

import pytest

from tests.support import assert_same, duck
from tests.test_history import LATER, raw_rows
from touchline import duckdb_sql, jobs
from touchline.plans.corrections import source_corrections


def test_source_corrections_match_duckdb_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        found = jobs.source_corrections(spark, folder)
        assert_same(found, duck(folder), duckdb_sql.SOURCE_CORRECTIONS)
        assert found.where("column_name = 'date_raw'").count() > 0


def test_only_clear_changes_are_corrections(spark):
    before = raw_rows(spark, {}, {}, {"home_team": "City", "ft_home_goals": "1"}, {"home_team": "City", "ft_home_goals": "2"}, {"home_team": "Town", "date_raw": "22/08/2025"})
    same = {"date_raw": " 22/8/26\t", "home_team": " Rovers", "referee": " ", "_loaded_at": LATER}
    assert source_corrections(before, raw_rows(spark, same)).count() == 0
    after = raw_rows(spark, same | {"date_raw": "24/08/2026", "referee": " A Smith"}, {"home_team": "City", "_loaded_at": LATER}, {"home_team": "Town", "ft_result": "D"})
    found = [(r.home_team, r.column_name, r.old_value, r.new_value) for r in source_corrections(before, after).orderBy("column_name").collect()]
    assert found == [("Rovers", "date_raw", "2026-08-22", "2026-08-24"), ("Rovers", "referee", None, "A Smith")]


def test_undo_load_matches_duckdb_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert_same(jobs.undo_load(spark, folder), duck(folder), duckdb_sql.UNDO_LOAD)
