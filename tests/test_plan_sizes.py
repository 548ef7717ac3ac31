"""What jobs shuffle and how often they read files, seen in their plans. Rows are made up for the tests."""

import datetime as dt

from touchline import jobs
from touchline.operators.profiles import repeated_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_lines_are_found_without_shuffling_whole_lines(spark):
    at = dt.datetime(2026, 1, 1, 0, 0, 0, 1)
    rows = [("f", "a", None, at), ("f", "a", None, at), ("f", "a", "", at), ("f", None, "a", at), ("f", "a", None, at.replace(microsecond=2)), ("g", "a", "b", at)]
    found = repeated_lines(spark.createDataFrame(rows, "file string, home_team string, referee string, loaded timestamp"), ["file"])
    assert [tuple(r) for r in found.collect()] == [("f", 5, 4, 1)]
    shuffles = [line for line in _plan(found).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("home_team" in line for line in shuffles)


def test_backfill_counts_parse_the_downloads_once(spark, sf_small):
    assert "Generate" not in _plan(jobs.backfill_merge_counts(spark, sf_small))
