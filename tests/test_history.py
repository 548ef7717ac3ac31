"""Versions of matches over time, and the build that sets bad rows aside."""

import datetime as dt

from pyspark.sql import functions as F

from tests.support import assert_same, duck, spark_rows
from touchline import duckdb_sql, jobs
from touchline.plans.history import facts_as_of, match_versions
from touchline.plans.warehouse import full_build
from touchline.schemas import RAW_SCHEMA

EARLIER, LATER = (dt.datetime(2026, 9, day, tzinfo=dt.timezone.utc) for day in (1, 8))


def raw_rows(spark, *rows: dict):
    """Raw rows of one made-up match, changed as each of ``rows`` says."""
    usual = {
        "date_raw": "22/08/2026", "home_team": "Rovers", "away_team": "United", "ft_home_goals": "2", "ft_away_goals": "1",
        "ft_result": "H", "season": "2627", "div_code": "E0", "_loaded_at": EARLIER, "_source_file": "a.csv",
    }
    return spark.createDataFrame([tuple((usual | r).get(f.name) for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)


def test_match_versions_match_duckdb_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert_same(jobs.match_versions(spark, folder), duck(folder), duckdb_sql.MATCH_VERSIONS)


def test_versions_valid_at_a_time_are_the_facts_of_the_loads_until_then(spark, sf_small):
    loads = spark.read.parquet(f"{sf_small}/landed_matches.parquet").unionByName(spark.read.parquet(f"{sf_small}/late_loads.parquet")).cache()
    history = match_versions(loads).cache()
    moments = [r[0] for r in loads.select("_loaded_at").distinct().orderBy("_loaded_at").collect()]
    for moment in (moments[0], moments[len(moments) // 2], moments[-2], moments[-1]):
        then = full_build(loads.where(F.col("_loaded_at") <= F.lit(moment))).facts
        assert spark_rows(facts_as_of(history, moment).drop("_loaded_at")) == spark_rows(then.drop("_loaded_at"))


def test_only_a_real_change_opens_a_version(spark):
    days = [EARLIER + dt.timedelta(k) for k in range(5)]
    goals = ["2", "2", "3", "3", "2"]
    loads = raw_rows(spark, *[{"ft_home_goals": g, "_loaded_at": d, "_source_file": str(d)} for g, d in zip(goals, days)])
    found = [(r.version, r.home_goals, r.valid_from.day, r.valid_to and r.valid_to.day) for r in match_versions(loads).orderBy("version").collect()]
    assert found == [(1, 2, 1, 3), (2, 3, 3, 5), (3, 2, 5, None)]


def test_quarantine_build_matches_duckdb_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert_same(jobs.quarantine_build(spark, folder), duck(folder), duckdb_sql.QUARANTINE_BUILD)
        bad = spark.table("quarantined_matches")
        assert bad.where("size(reasons) = 0").count() == 0
        passing = duck(folder).sql(f"SELECT count(*) FROM ({duckdb_sql.PASSING_ROWS})").fetchall()[0][0]
        assert bad.count() + passing == spark.read.parquet(f"{folder}/landed_matches.parquet").count()
