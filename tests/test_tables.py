"""Sinks round-trip through fresh folders: published tables, clustered rewrites, raw table evolution."""

import glob
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from touchline import jobs
from touchline.operators.joins import lookup_keys
from touchline.plans import build, marts
from touchline.plans.staging import stage_matches
from touchline.schemas import PUBLISHED_STANDINGS_SCHEMA
from touchline.sources import tables
from touchline.sources.raw_table import RawTable, create_database, describe_columns, ensure_columns
from tests.test_checks import CLEAN, models, raw_frame, raw_row


def test_publish_replaces_rows_and_schema(spark):
    folder = tempfile.mkdtemp(prefix="publish-")
    first = spark.createDataFrame([("a", 1)], "k string, v int")
    tables.publish_table(first, "published_roundtrip", f"{folder}/t")
    second = spark.createDataFrame([("b", 2.5, "x"), ("c", 3.5, "y")], "k string, w double, z string")
    back = tables.publish_table(second, "published_roundtrip", f"{folder}/t")
    assert back.columns == ["k", "w", "z"]
    assert sorted(tuple(r) for r in back.collect()) == [("b", 2.5, "x"), ("c", 3.5, "y")]


def test_clustered_write_gives_contiguous_file_ranges(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_RECORDS_PER_FILE", 900)
    folder = tempfile.mkdtemp(prefix="clustered-")
    df = spark.range(0, 5000).selectExpr("id", "cast(id % 97 as string) as tag", "date_add(date'2020-01-01', cast(id % 700 as int)) as d")
    back = tables.write_clustered(df, f"{folder}/t", ["d", "tag"])
    assert sorted(back.collect()) == sorted(df.collect())
    ranges = []
    for path in sorted(glob.glob(f"{folder}/t/*.parquet")):
        stats = pq.ParquetFile(path).metadata.row_group(0).column(2).statistics
        ranges.append((stats.min, stats.max))
    ranges.sort()
    assert len(ranges) > 5
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_hashed_keys_are_shuffled_as_bytes_and_come_back_as_text(spark, monkeypatch):
    df = spark.range(0, 300).selectExpr("if(id % 50 = 0, null, md5(cast(id as string))) as k", "md5('x') as other", "cast(id % 7 as int) as day")
    dealt = []
    ranged = DataFrame.repartitionByRange
    monkeypatch.setattr(type(df), "repartitionByRange", lambda rows, *by: dealt.append(rows.dtypes) or ranged(rows, *by))
    back = tables.write_clustered(df, f"{tempfile.mkdtemp(prefix='hashed-')}/t", ["day", "k"], ["k"])
    assert dealt == [[("k", "binary"), ("other", "string"), ("day", "int")]]
    assert back.dtypes == df.dtypes and sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_raw_table_replaces_only_listed_slices_and_purges(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    create_database(spark, "raw_slices_db", f"{folder}/warehouse")
    table = RawTable.create(spark, "raw_slices_db.raw_matches")
    table.replace_slices(raw_frame(spark, CLEAN + [raw_row("16/08/2025", "Zeta", "Eta", div="E1")]))
    table.replace_slices(raw_frame(spark, [raw_row("17/08/2025", "Theta", "Iota", div="E1")]))
    rows = table.read().collect()
    assert sorted(r.home_team for r in rows if r.div_code == "E1") == ["Theta"]
    assert len([r for r in rows if r.div_code == "E0"]) == len(CLEAN)
    table.purge(spark.createDataFrame([("2526", "E1"), ("0102", "XX")], "season string, div_code string"))
    assert {r.div_code for r in table.read().collect()} == {"E0"}
    assert table.read().where("season = '2526'").count() == len(CLEAN)


def test_many_leagues_share_partitions_of_the_raw_table(spark):
    folder = tempfile.mkdtemp(prefix="raw-groups-")
    create_database(spark, "raw_groups_db", f"{folder}/warehouse")
    table = RawTable.create(spark, "raw_groups_db.raw_matches", grouped=True)
    landed = [raw_row("16/08/2025", "Home", f"Away{k}", div=f"L{k}") for k in range(150) for _ in range(1 + k % 2)]
    landed += [raw_row("16/08/2020", "Home", "Away", season="2021", div="L1")]
    table.replace_slices(raw_frame(spark, landed))
    assert spark.sql("SHOW PARTITIONS raw_groups_db.raw_matches").count() <= 33
    late = [raw_row("17/08/2025", "Late", "Away", div=div) for div in ("L3", "L3", "L999")]
    expected = Counter(map(tuple, raw_frame(spark, [r for r in landed if r[27:29] != ("2526", "L3")] + late).collect()))
    for _ in range(2):
        table.replace_slices(raw_frame(spark, late))
        assert Counter(map(tuple, table.read().collect())) == expected
    table.purge(spark.createDataFrame([("2021", "L1"), ("2526", "L3"), ("0102", "XX")], "season string, div_code string"))
    gone = {("2021", "L1"), ("2526", "L3")}
    left = Counter({row: n for row, n in expected.items() if row[27:29] not in gone})
    assert Counter(map(tuple, table.read().collect())) == left
    assert not [r for r in spark.sql("SHOW PARTITIONS raw_groups_db.raw_matches").collect() if "season=2021" in r[0]]


def test_schema_evolution_appends_and_never_retypes(spark):
    folder = tempfile.mkdtemp(prefix="evolve-")
    create_database(spark, "evolve_db", f"{folder}/warehouse")
    spark.createDataFrame([("a", 1)], "div_raw string, home_team int").write.format("parquet").saveAsTable("evolve_db.t")
    added = ensure_columns(spark, "evolve_db.t")
    cols = describe_columns(spark, "evolve_db.t", added).collect()
    assert [c.column_name for c in cols[:2]] == ["div_raw", "home_team"]
    assert cols[1].data_type == "int" and not cols[1].added
    assert len(cols) == 31 and all(c.added for c in cols[2:])
    assert ensure_columns(spark, "evolve_db.t") == []
    assert spark.table("evolve_db.t").count() == 1


def test_publish_view_reads_by_name(spark):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    assert [tuple(r) for r in tables.publish_view(df, "view_roundtrip").collect()] == [("a", 1)]
    assert spark.table("view_roundtrip").columns == ["k", "v"]


def test_lookup_keys_joins_each_role_and_drops_unknown_names(spark):
    staged = stage_matches(raw_frame(spark, CLEAN + [raw_row("30/08/2025", "Alpha", "Nobody")]))
    teams = marts.team_dimension(staged).where("team_name != 'Nobody'")
    looked_up = lookup_keys(staged, teams, "team_name", "team_key", {"home_team": "home_team_key", "away_team": "away_team_key"})
    facts = marts.match_facts(staged)
    expected = {(r.match_key, r.home_team_key, r.away_team_key) for r in facts.collect() if r.match_key in {x.match_key for x in looked_up.collect()}}
    assert {(r.match_key, r.home_team_key, r.away_team_key) for r in looked_up.collect()} == expected
    assert looked_up.count() == len(CLEAN)


def test_slices_of_a_table_without_partition_overwrite_are_not_replaced(spark, sf_small):
    create_database(spark, "static_db", tempfile.mkdtemp(prefix="static-"))
    spark.sql("CREATE TABLE static_db.raw USING parquet OPTIONS ('partitionOverwriteMode' 'static') PARTITIONED BY (season, div_code) "
              "AS SELECT 'x' AS home_team, '2021' AS season, 'E0' AS div_code")
    with pytest.raises(ValueError, match="overwrites all partitions"):
        RawTable(spark, "static_db.raw").replace_slices(spark.sql("SELECT 'y' AS home_team, '2122' AS season, 'E0' AS div_code"))
    assert spark.table("static_db.raw").count() == 1


def test_publishing_twice_leaves_one_table(spark, sf_small):
    once = sorted(map(tuple, jobs.home_advantage(spark, sf_small).collect()), key=str)
    tables_then = {t.name for t in spark.catalog.listTables()}
    assert sorted(map(tuple, jobs.home_advantage(spark, sf_small).collect()), key=str) == once
    assert {t.name for t in spark.catalog.listTables()} == tables_then


def test_failed_checks_block_the_tables_below(spark):
    folder = tempfile.mkdtemp(prefix="blocked-")
    m = models(spark, CLEAN)
    assert build.write_checked(m, set(), f"{folder}/a") == ["dim_season", "dim_team", "fct_match", "fct_team_match", "league_table"]
    assert build.write_checked(m, {"check_goals_range"}, f"{folder}/b") == ["dim_season", "dim_team", "fct_match"]
    assert build.write_checked(m, {"check_not_null"}, f"{folder}/c") == []


def test_nightly_build_writes_every_model_of_clean_rows(spark):
    staged = stage_matches(raw_frame(spark, CLEAN))
    official = spark.createDataFrame([], PUBLISHED_STANDINGS_SCHEMA)
    plan = build.warehouse_models(lambda: staged, lambda t: marts.match_facts(t["stage_matches"]), official, min_rows=1)
    report, _ = build.run_models(spark, plan, tempfile.mkdtemp(prefix="clean-build-"))
    assert [r[1] for r in report] == ["written"] * 7 and not any(r[3] for r in report)
