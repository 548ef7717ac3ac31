"""Independent DuckDB statements of what the jobs compute, used to test them.

Each constant is one query over views named like the input tables (``landed_matches``, ``late_loads``,
``fetched_files``, ``published_standings``). They restate the rules in plain SQL windows and joins, with none
of the Spark-side structure (struct maxima, day-split windows), so agreement is evidence both are right.
"""

from __future__ import annotations

_COUNTS = [
    "ht_home_goals",
    "ht_away_goals",
    "home_shots",
    "away_shots",
    "home_shots_on_target",
    "away_shots_on_target",
    "home_corners",
    "away_corners",
    "home_fouls",
    "away_fouls",
    "home_yellows",
    "away_yellows",
    "home_reds",
    "away_reds",
]
_ODDS = ["odds_home", "odds_draw", "odds_away"]


def _date_sql(col: str) -> str:
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    y = f"TRY_CAST(split_part({s}, '/', 3) AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match({s}, '([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}|[0-9]{{2}})') THEN "
        f"TRY_CAST(printf('%04d-%02d-%02d', CASE WHEN length(split_part({s}, '/', 3)) = 4 THEN {y} "
        f"WHEN {y} >= 69 THEN 1900 + {y} ELSE 2000 + {y} END, "
        f"TRY_CAST(split_part({s}, '/', 2) AS INTEGER), TRY_CAST(split_part({s}, '/', 1) AS INTEGER)) AS DATE) END"
    )


def _lenient_int_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') THEN TRY_CAST(trim({col}) AS INTEGER) END"


def _lenient_double_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({col} AS DOUBLE) END"


def _typed_sql(source: str) -> str:
    counts = ",\n    ".join(f"{_lenient_int_sql(c)} AS {c}" for c in _COUNTS)
    odds = ",\n    ".join(f"{_lenient_double_sql(c)} AS {c}" for c in _ODDS)
    return f"""SELECT season, div_code,
    {_date_sql('date_raw')} AS match_date,
    nullif(time_raw, '') AS kickoff_time,
    trim(home_team) AS home_team, trim(away_team) AS away_team,
    CAST(ft_home_goals AS INTEGER) AS home_goals, CAST(ft_away_goals AS INTEGER) AS away_goals,
    ft_result AS full_time_result,
    {counts},
    {odds},
    nullif(trim(referee), '') AS referee, _loaded_at, _source_file
  FROM {source}"""


_TIEBREAK = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["season", "div_code", "kickoff_time", "home_goals", "away_goals", "full_time_result"]
    + _COUNTS
    + _ODDS
    + ["referee", "_source_file"]
)


def _staged_sql(source: str) -> str:
    cols = ", ".join(
        ["match_key", "season", "div_code", "match_date", "kickoff_time", "home_team", "away_team", "home_goals", "away_goals", "full_time_result"]
        + _COUNTS
        + _ODDS
        + ["referee", "_loaded_at", "_source_file"]
    )
    return f"""SELECT {cols} FROM (
  SELECT *, md5(strftime(match_date, '%Y-%m-%d') || '-' || home_team || '-' || away_team) AS match_key,
    row_number() OVER (PARTITION BY match_date, home_team, away_team ORDER BY _loaded_at DESC, {_TIEBREAK}) AS rn
  FROM ({_typed_sql(source)}) WHERE match_date IS NOT NULL) WHERE rn = 1"""


def _facts_sql(staged: str) -> str:
    stats = ", ".join(_COUNTS + _ODDS)
    return f"""SELECT match_key, match_date, kickoff_time, season, div_code,
    md5(home_team) AS home_team_key, md5(away_team) AS away_team_key,
    home_goals, away_goals, full_time_result, {stats}, referee,
    CASE full_time_result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS home_points,
    CASE full_time_result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS away_points,
    _loaded_at
  FROM ({staged})"""


def _team_rows_sql(facts: str) -> str:
    def side(t: str, o: str, home: str) -> str:
        return f"""SELECT md5(match_key || '-' || {t}_team_key) AS team_match_key, match_key, match_date, season, div_code,
    {t}_team_key AS team_key, {o}_team_key AS opponent_key, {home} AS is_home,
    {t}_goals AS goals_for, {o}_goals AS goals_against, {t}_points AS points,
    {t}_shots AS shots, {t}_shots_on_target AS shots_on_target, {t}_corners AS corners,
    {t}_yellows AS yellows, {t}_reds AS reds,
    CASE {t}_points WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END AS result
  FROM ({facts})"""

    return f"{side('home', 'away', 'TRUE')}\nUNION ALL\n{side('away', 'home', 'FALSE')}"


STAGE_MATCHES = _staged_sql("landed_matches")
STAGED_MATCHES = STAGE_MATCHES
MATCH_FACTS = _facts_sql(STAGED_MATCHES)
TEAM_MATCHES = _team_rows_sql(MATCH_FACTS)

PARSE_DATES = f"""SELECT date_raw, {_date_sql('date_raw')} AS match_date FROM (
  SELECT date_raw FROM landed_matches UNION SELECT date_raw FROM late_loads) WHERE date_raw IS NOT NULL"""

SEASON_CODES = """SELECT season, valid,
    CASE WHEN valid THEN make_date(2000 + CAST(left(season, 2) AS INTEGER), 7, 1) END AS window_start,
    CASE WHEN valid THEN make_date(2001 + CAST(left(season, 2) AS INTEGER), 6, 30) END AS window_end,
    CASE WHEN valid THEN 2000 + CAST(left(season, 2) AS INTEGER) END AS season_start_year,
    CASE WHEN valid THEN '20' || left(season, 2) || '/' || right(season, 2) END AS season_label
  FROM (SELECT season, coalesce(regexp_full_match(season, '[0-9]{4}')
          AND TRY_CAST(right(season, 2) AS INTEGER) = (TRY_CAST(left(season, 2) AS INTEGER) + 1) % 100, FALSE) AS valid
        FROM (SELECT season FROM landed_matches UNION SELECT season FROM fetched_files))"""

MATCH_POINTS = """SELECT ft_result, home_points, away_points,
    CASE home_points WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END AS home_label,
    CASE away_points WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END AS away_label
  FROM (SELECT ft_result,
      CASE WHEN ft_result = 'H' THEN 3 WHEN ft_result = 'D' THEN 1 ELSE 0 END AS home_points,
      CASE WHEN ft_result = 'A' THEN 3 WHEN ft_result = 'D' THEN 1 ELSE 0 END AS away_points
    FROM (SELECT DISTINCT ft_result FROM landed_matches))"""

TYPED_CASTS = "\nUNION ALL\n".join(
    [
        f"SELECT DISTINCT '{c}' AS column_name, {c} AS raw_value, {_lenient_int_sql(c)} AS int_value, "
        f"CAST(NULL AS DOUBLE) AS double_value FROM landed_matches WHERE {c} IS NOT NULL"
        for c in _COUNTS
    ]
    + [
        f"SELECT DISTINCT '{c}' AS column_name, {c} AS raw_value, CAST(NULL AS INTEGER) AS int_value, "
        f"{_lenient_double_sql(c)} AS double_value FROM landed_matches WHERE {c} IS NOT NULL"
        for c in _ODDS
    ]
)

KEEP_LATEST = f"""SELECT match_date, home_team, away_team, season, div_code, _loaded_at, _source_file, rows_for_key FROM (
  SELECT *, row_number() OVER (PARTITION BY match_date, home_team, away_team
      ORDER BY _loaded_at DESC, season DESC NULLS LAST, div_code DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY match_date, home_team, away_team) AS rows_for_key
  FROM (SELECT {_date_sql('date_raw')} AS match_date, trim(home_team) AS home_team, trim(away_team) AS away_team,
          season, div_code, _loaded_at, _source_file FROM landed_matches) WHERE match_date IS NOT NULL) WHERE rn = 1"""

SURROGATE_KEYS = f"""SELECT match_key, match_date, home_team, away_team, md5(home_team) AS home_key, md5(away_team) AS away_key,
    md5(match_key || '-' || md5(home_team)) AS home_team_match_key, md5(match_key || '-' || md5(away_team)) AS away_team_match_key
  FROM ({STAGED_MATCHES})"""

TEAM_DIMENSION = f"""SELECT md5(team_name) AS team_key, team_name, min(match_date) AS first_match_date, max(match_date) AS last_match_date
  FROM (SELECT home_team AS team_name, match_date FROM ({STAGED_MATCHES}) s1
        UNION ALL SELECT away_team, match_date FROM ({STAGED_MATCHES}) s2) GROUP BY team_name"""

SEASON_DIMENSION = f"""SELECT season AS season_key, CAST('20' || left(season, 2) AS INTEGER) AS season_start_year,
    '20' || left(season, 2) || '/' || right(season, 2) AS season_label
  FROM (SELECT DISTINCT season FROM ({STAGED_MATCHES}))"""

_FORM_ORDER = "ORDER BY match_date, match_key, is_home DESC"
_LAST5 = f"OVER (PARTITION BY team_key {_FORM_ORDER} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"
_SEASON = f"OVER (PARTITION BY team_key, season, div_code {_FORM_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _form_sql(team_rows: str) -> str:
    return f"""SELECT *, CAST(rank() OVER (PARTITION BY season, div_code, match_date
      ORDER BY season_points DESC NULLS LAST, season_gd DESC NULLS LAST) AS INTEGER) AS position_on_date
  FROM (SELECT team_match_key, match_key, team_key, match_date, season, div_code, is_home, goals_for, goals_against, points, result,
    CAST(sum(points) {_LAST5} AS BIGINT) AS points_last_5,
    CAST(sum(goals_for) {_LAST5} AS BIGINT) AS goals_for_last_5,
    CAST(sum(goals_against) {_LAST5} AS BIGINT) AS goals_against_last_5,
    CAST(count(*) {_LAST5} AS BIGINT) AS matches_in_window,
    CAST(sum(points) {_SEASON} AS BIGINT) AS season_points,
    CAST(sum(goals_for - goals_against) {_SEASON} AS BIGINT) AS season_gd,
    CAST(row_number() OVER (PARTITION BY team_key, season, div_code {_FORM_ORDER}) AS INTEGER) AS matches_played_season
  FROM ({team_rows}))"""


TEAM_FORM = _form_sql(TEAM_MATCHES)
ROLLING_FORM = f"""SELECT team_match_key, is_home, points_last_5, goals_for_last_5, goals_against_last_5, matches_in_window
  FROM ({TEAM_FORM})"""
SEASON_TO_DATE = f"SELECT team_match_key, is_home, season_points, season_gd, matches_played_season FROM ({TEAM_FORM})"
POSITION_ON_DATE = f"SELECT team_match_key, is_home, position_on_date FROM ({TEAM_FORM})"


def _league_table_sql(team_rows: str) -> str:
    return f"""SELECT season, div_code, team_key, played, won, drawn, lost, goals_for, goals_against,
    goals_for - goals_against AS goal_difference, points,
    CAST(rank() OVER (PARTITION BY season, div_code ORDER BY points DESC NULLS LAST,
      goals_for - goals_against DESC NULLS LAST, goals_for DESC NULLS LAST) AS INTEGER) AS position
  FROM (SELECT season, div_code, team_key, count(*) AS played,
      CAST(count(*) FILTER (WHERE result = 'W') AS BIGINT) AS won,
      CAST(count(*) FILTER (WHERE result = 'D') AS BIGINT) AS drawn,
      CAST(count(*) FILTER (WHERE result = 'L') AS BIGINT) AS lost,
      CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
      CAST(sum(points) AS BIGINT) AS points
    FROM ({team_rows}) GROUP BY season, div_code, team_key)"""


LEAGUE_TABLE = _league_table_sql(TEAM_MATCHES)

HEAD_TO_HEAD = f"""SELECT h.opponent_key, h.team_key, matches, wins, draws, losses, goals_for, goals_against, points_per_game,
    t.team_name, o.team_name AS opponent_name
  FROM (SELECT team_key, opponent_key, count(*) AS matches,
      CAST(count(*) FILTER (WHERE points = 3) AS BIGINT) AS wins,
      CAST(count(*) FILTER (WHERE points = 1) AS BIGINT) AS draws,
      CAST(count(*) FILTER (WHERE points = 0) AS BIGINT) AS losses,
      CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
      sum(points) / count(*) AS points_per_game
    FROM ({TEAM_MATCHES}) GROUP BY team_key, opponent_key) h
  LEFT JOIN ({TEAM_DIMENSION}) t ON t.team_key = h.team_key
  LEFT JOIN ({TEAM_DIMENSION}) o ON o.team_key = h.opponent_key"""

HOME_ADVANTAGE = f"""SELECT team_key, div_code, season, ppg_home, ppg_away, ppg_home - ppg_away AS home_advantage
  FROM (SELECT team_key, div_code, season, avg(points) FILTER (WHERE is_home) AS ppg_home,
      avg(points) FILTER (WHERE NOT is_home) AS ppg_away
    FROM ({TEAM_MATCHES}) GROUP BY team_key, div_code, season)"""

# ---------------------------------------------------------------- data quality

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, match_key FROM ({STAGED_MATCHES}) WHERE {c} IS NULL"
    for c in ["match_key", "season", "match_date", "home_team", "away_team", "home_goals", "away_goals", "full_time_result"]
)


def _unique_sql(table: str, column: str, source: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, count(*) AS occurrences "
        f"FROM ({source}) WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"
    )


CHECK_UNIQUE = "\nUNION ALL\n".join(
    [
        _unique_sql("stage_matches", "match_key", STAGED_MATCHES),
        _unique_sql("team_dimension", "team_key", TEAM_DIMENSION),
        _unique_sql("team_dimension", "team_name", TEAM_DIMENSION),
        _unique_sql("season_dimension", "season_key", SEASON_DIMENSION),
        _unique_sql("match_facts", "match_key", MATCH_FACTS),
        _unique_sql("team_matches", "team_match_key", TEAM_MATCHES),
    ]
)


def _accepted_sql(table: str, column: str, source: str, values: list[str]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS occurrences "
        f"FROM ({source}) WHERE {column} IS NOT NULL AND {column} NOT IN ({listed}) GROUP BY {column}"
    )


CHECK_ACCEPTED_VALUES = "\nUNION ALL\n".join(
    [
        _accepted_sql("stage_matches", "div_code", STAGED_MATCHES, ["E0", "E1", "SP1", "D1", "I1", "F1"]),
        _accepted_sql("stage_matches", "full_time_result", STAGED_MATCHES, ["H", "D", "A"]),
        _accepted_sql("team_matches", "result", TEAM_MATCHES, ["W", "D", "L"]),
    ]
)

def _season_dimension_sql(staged: str) -> str:
    return f"""SELECT season AS season_key, CAST('20' || left(season, 2) AS INTEGER) AS season_start_year,
    '20' || left(season, 2) || '/' || right(season, 2) AS season_label
  FROM (SELECT DISTINCT season FROM ({staged}))"""


def _team_dimension_sql(staged: str) -> str:
    return f"""SELECT md5(team_name) AS team_key, team_name, min(match_date) AS first_match_date, max(match_date) AS last_match_date
  FROM (SELECT home_team AS team_name, match_date FROM ({staged}) s1
        UNION ALL SELECT away_team, match_date FROM ({staged}) s2) GROUP BY team_name"""


def _relationships_sql(facts: str, seasons: str, teams: str) -> str:
    return f"""WITH f AS ({facts}), s AS ({seasons}), t AS ({teams})
SELECT 'season' AS column_name, match_key, season AS value FROM f WHERE season IS NOT NULL AND season NOT IN (SELECT season_key FROM s)
UNION ALL SELECT 'home_team_key', match_key, home_team_key FROM f WHERE home_team_key IS NOT NULL AND home_team_key NOT IN (SELECT team_key FROM t)
UNION ALL SELECT 'away_team_key', match_key, away_team_key FROM f WHERE away_team_key IS NOT NULL AND away_team_key NOT IN (SELECT team_key FROM t)"""


def _same_team_sql(staged: str) -> str:
    return f"SELECT match_key, home_team, away_team FROM ({staged}) WHERE home_team = away_team"


def _goals_range_sql(facts: str) -> str:
    return f"SELECT match_key, home_goals FROM ({facts}) WHERE home_goals < 0 OR home_goals > 15"


def _odds_range_sql(facts: str) -> str:
    return f"SELECT match_key, odds_home FROM ({facts}) WHERE odds_home < 1.0 OR odds_home > 100"


def _season_size_sql(facts: str) -> str:
    return f"""SELECT season, count(*) AS matches FROM ({facts}) WHERE season <> '2627'
  GROUP BY season HAVING count(*) < 1500"""


def _team_rows_double_sql(team_rows: str, facts: str) -> str:
    return f"""SELECT team_rows, match_rows FROM (SELECT (SELECT count(*) FROM ({team_rows})) AS team_rows,
  (SELECT count(*) FROM ({facts})) AS match_rows) WHERE team_rows <> 2 * match_rows"""


def _league_balance_sql(league: str) -> str:
    return f"""SELECT season, div_code, won, lost, goals_for, goals_against FROM (
  SELECT season, div_code, CAST(sum(won) AS BIGINT) AS won, CAST(sum(lost) AS BIGINT) AS lost,
    CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against
  FROM ({league}) GROUP BY season, div_code)
  WHERE won IS DISTINCT FROM lost OR goals_for IS DISTINCT FROM goals_against OR won IS NULL OR goals_for IS NULL"""


def _dates_in_season_sql(facts: str) -> str:
    return f"""SELECT match_key, season, match_date FROM ({facts})
  WHERE match_date < make_date(2000 + CAST(left(season, 2) AS INTEGER), 7, 1)
     OR match_date > make_date(2001 + CAST(left(season, 2) AS INTEGER), 6, 30)"""


def _reconcile_sql(league: str, teams: str) -> str:
    return f"""WITH mine AS (
    SELECT l.season, l.div_code, t.team_name, l.position, l.points, l.goal_difference
    FROM ({league}) l JOIN ({teams}) t ON t.team_key = l.team_key
    WHERE (l.season, l.div_code) IN (SELECT DISTINCT season, div_code FROM published_standings)),
  official AS (SELECT DISTINCT season, div_code, team_name, position, points, goal_difference FROM published_standings)
SELECT coalesce(m.season, o.season) AS season, coalesce(m.div_code, o.div_code) AS div_code,
    coalesce(m.team_name, o.team_name) AS team_name,
    m.position AS my_position, o.position AS official_position, m.points AS my_points, o.points AS official_points,
    m.goal_difference AS my_goal_difference, o.goal_difference AS official_goal_difference
  FROM mine m FULL OUTER JOIN official o ON m.season = o.season AND m.div_code = o.div_code AND m.team_name = o.team_name
  WHERE m.team_name IS NULL OR o.team_name IS NULL OR m.position IS DISTINCT FROM o.position
     OR m.points IS DISTINCT FROM o.points OR m.goal_difference IS DISTINCT FROM o.goal_difference"""


def _source_freshness_sql(raw: str) -> str:
    as_of = "TIMESTAMPTZ '2027-01-10 06:00:00+00'"
    return f"""SELECT max_loaded_at,
    CAST(floor((epoch_us({as_of}) - epoch_us(max_loaded_at)) / 3600000000) AS BIGINT) AS age_hours,
    CASE WHEN max_loaded_at IS NULL OR {as_of} - max_loaded_at > INTERVAL 15 DAY THEN 'error'
         WHEN {as_of} - max_loaded_at > INTERVAL 8 DAY THEN 'warn' ELSE 'pass' END AS status
  FROM (SELECT max(_loaded_at) AS max_loaded_at FROM ({raw}))"""


CHECK_RELATIONSHIPS = _relationships_sql(MATCH_FACTS, SEASON_DIMENSION, TEAM_DIMENSION)
CHECK_SAME_TEAM = _same_team_sql(STAGED_MATCHES)
CHECK_GOALS_RANGE = _goals_range_sql(MATCH_FACTS)
CHECK_ODDS_RANGE = _odds_range_sql(MATCH_FACTS)
CHECK_SEASON_SIZE = _season_size_sql(MATCH_FACTS)
CHECK_TEAM_ROWS_DOUBLE = _team_rows_double_sql(TEAM_MATCHES, MATCH_FACTS)
CHECK_LEAGUE_BALANCE = _league_balance_sql(LEAGUE_TABLE)
CHECK_DATES_IN_SEASON = _dates_in_season_sql(MATCH_FACTS)
RECONCILE_STANDINGS = _reconcile_sql(LEAGUE_TABLE, TEAM_DIMENSION)
SOURCE_FRESHNESS = _source_freshness_sql("SELECT * FROM landed_matches")

REPLACED_RAW = """SELECT * FROM landed_matches l WHERE NOT EXISTS (
    SELECT 1 FROM late_loads n WHERE n.season = l.season AND n.div_code = l.div_code)
  UNION ALL SELECT * FROM late_loads"""

EVENT_FRESHNESS = f"""SELECT div_code, last_match_date, CAST(DATE '2027-01-10' - last_match_date AS INTEGER) AS days_quiet,
    CASE WHEN DATE '2027-01-10' - last_match_date > 15 THEN 'error' WHEN DATE '2027-01-10' - last_match_date > 8 THEN 'warn'
         ELSE 'pass' END AS status
  FROM (SELECT div_code, max(match_date) AS last_match_date FROM ({_staged_sql(f'({REPLACED_RAW})')})
        WHERE season = '2627' GROUP BY div_code)"""

SLICE_PROFILE = """SELECT season, div_code, count(*) AS rows, count(time_raw) AS time_filled, count(referee) AS referee_filled,
    count(odds_home) AS odds_filled, count(home_shots) AS shots_filled FROM landed_matches GROUP BY season, div_code"""

WRONG_SEASON_AUDIT = f"""SELECT season, div_code, rows, dated_rows, outside_rows FROM (
  SELECT season, div_code, count(*) AS rows, count(d) AS dated_rows,
    count(*) FILTER (WHERE d IS NOT NULL AND (NOT valid OR d < make_date(2000 + y, 7, 1) OR d > make_date(2001 + y, 6, 30))) AS outside_rows,
    bool_and(valid) AS all_valid
  FROM (SELECT season, div_code, {_date_sql('date_raw')} AS d,
          coalesce(regexp_full_match(season, '[0-9]{{4}}') AND TRY_CAST(right(season, 2) AS INTEGER) = (TRY_CAST(left(season, 2) AS INTEGER) + 1) % 100, FALSE) AS valid,
          TRY_CAST(left(season, 2) AS INTEGER) AS y FROM landed_matches)
  GROUP BY season, div_code) WHERE outside_rows > 0 OR NOT all_valid"""

DUPLICATE_LINE_AUDIT = """SELECT season, div_code, _source_file, lines, distinct_lines, lines - distinct_lines AS extra_copies FROM (
  SELECT season, div_code, _source_file, CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_lines
  FROM (SELECT *, count(*) AS n FROM landed_matches GROUP BY ALL) GROUP BY season, div_code, _source_file)
  WHERE lines > distinct_lines"""

# ---------------------------------------------------------------- slices and incremental builds

_FACT_COLUMNS = (
    ["match_key", "match_date", "kickoff_time", "season", "div_code", "home_team_key", "away_team_key", "home_goals", "away_goals", "full_time_result"]
    + _COUNTS
    + _ODDS
    + ["referee", "home_points", "away_points", "_loaded_at"]
)
_RAW_COLUMNS = (
    "div_raw, date_raw, time_raw, home_team, away_team, ft_home_goals, ft_away_goals, ft_result, ht_home_goals, "
    "ht_away_goals, ht_result, home_shots, away_shots, home_shots_on_target, away_shots_on_target, home_corners, "
    "away_corners, home_fouls, away_fouls, home_yellows, away_yellows, home_reds, away_reds, odds_home, odds_draw, "
    "odds_away, referee, season, div_code, _loaded_at, _source_file"
)

REPLACE_SLICES = f"SELECT {_RAW_COLUMNS} FROM ({REPLACED_RAW})"

PURGE_SLICES = f"""SELECT {_RAW_COLUMNS} FROM landed_matches
  WHERE (season, div_code) NOT IN (SELECT season, div_code FROM ({WRONG_SEASON_AUDIT}))"""

_PREVIOUS_FACTS = MATCH_FACTS
_LATE_FACTS = _facts_sql(_staged_sql(f"({REPLACED_RAW})"))

SINCE_WATERMARK = f"""SELECT * FROM ({_LATE_FACTS})
  WHERE _loaded_at > (SELECT coalesce(max(_loaded_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM ({_PREVIOUS_FACTS})) - INTERVAL 3 DAY"""

INCREMENTAL_UPSERT = f"""SELECT * FROM ({_PREVIOUS_FACTS}) p WHERE match_key NOT IN (SELECT match_key FROM ({SINCE_WATERMARK}))
  UNION ALL SELECT * FROM ({SINCE_WATERMARK})"""

UPSERT_COUNTS = f"""SELECT count(*) AS source_rows,
    count(*) FILTER (WHERE match_key IN (SELECT match_key FROM ({_PREVIOUS_FACTS}))) AS updated_rows,
    count(*) FILTER (WHERE match_key NOT IN (SELECT match_key FROM ({_PREVIOUS_FACTS}))) AS inserted_rows
  FROM ({SINCE_WATERMARK})"""

FULL_REFRESH_FACTS = _LATE_FACTS

_DIFFERS = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _FACT_COLUMNS if c != "match_key")

INCREMENTAL_VS_FULL_REFRESH = f"""SELECT coalesce(a.match_key, b.match_key) AS match_key,
    CASE WHEN b.match_key IS NULL THEN 'only_incremental' WHEN a.match_key IS NULL THEN 'only_full' ELSE 'values_differ' END AS kind
  FROM ({INCREMENTAL_UPSERT}) a FULL OUTER JOIN ({FULL_REFRESH_FACTS}) b ON a.match_key = b.match_key
  WHERE a.match_key IS NULL OR b.match_key IS NULL OR {_DIFFERS}"""

_LATE_STAGED = _staged_sql(f"({REPLACED_RAW})")

ORPHAN_FACTS = f"""SELECT match_key, match_date, season, div_code, home_team_key, away_team_key FROM ({INCREMENTAL_UPSERT})
  WHERE match_key NOT IN (SELECT match_key FROM ({_LATE_STAGED}))"""

STANDINGS_CHANGE_AFTER_MERGE = f"""SELECT coalesce(b.season, a.season) AS season, coalesce(b.div_code, a.div_code) AS div_code,
    coalesce(b.team_key, a.team_key) AS team_key, b.points AS points_before, a.points AS points_after,
    b.goal_difference AS goal_difference_before, a.goal_difference AS goal_difference_after,
    b.position AS position_before, a.position AS position_after
  FROM ({_league_table_sql(_team_rows_sql(_PREVIOUS_FACTS))}) b
  FULL OUTER JOIN ({_league_table_sql(_team_rows_sql(INCREMENTAL_UPSERT))}) a
    ON a.season = b.season AND a.div_code = b.div_code AND a.team_key = b.team_key
  WHERE a.team_key IS NULL OR b.team_key IS NULL OR a.points IS DISTINCT FROM b.points
     OR a.goal_difference IS DISTINCT FROM b.goal_difference OR a.position IS DISTINCT FROM b.position"""

CHECK_FACT_COUNT = f"""SELECT fact_rows, staged_rows FROM (SELECT (SELECT count(*) FROM ({INCREMENTAL_UPSERT})) AS fact_rows,
  (SELECT count(*) FROM ({_LATE_STAGED})) AS staged_rows) WHERE fact_rows <> staged_rows"""

BUILD_LOG = f"""SELECT TIMESTAMP '2027-01-09 06:00:00' AS logged_at, 'dev' AS target, 'fct_match' AS model,
    (SELECT count(*) FROM ({_PREVIOUS_FACTS})) AS row_count, 'run-1' AS invocation_id
  UNION ALL SELECT TIMESTAMP '2027-01-10 06:00:00', 'dev', 'fct_match', (SELECT count(*) FROM ({INCREMENTAL_UPSERT})), 'run-2'"""

# ---------------------------------------------------------------- downloads and load runs

_HEADERS = [
    ("Div", "div_raw"), ("Date", "date_raw"), ("Time", "time_raw"), ("HomeTeam", "home_team"),
    ("AwayTeam", "away_team"), ("FTHG", "ft_home_goals"), ("FTAG", "ft_away_goals"), ("FTR", "ft_result"),
    ("HTHG", "ht_home_goals"), ("HTAG", "ht_away_goals"), ("HTR", "ht_result"), ("HS", "home_shots"),
    ("AS", "away_shots"), ("HST", "home_shots_on_target"), ("AST", "away_shots_on_target"),
    ("HC", "home_corners"), ("AC", "away_corners"), ("HF", "home_fouls"), ("AF", "away_fouls"),
    ("HY", "home_yellows"), ("AY", "away_yellows"), ("HR", "home_reds"), ("AR", "away_reds"),
    ("B365H", "odds_home"), ("B365D", "odds_draw"), ("B365A", "odds_away"), ("Referee", "referee"),
]
_MAPPED_TEXT = ", ".join(c for _, c in _HEADERS)
_STATS_HEADERS = "['HS', 'AS', 'HST', 'AST', 'HC', 'AC', 'HF', 'AF', 'HY', 'AY', 'HR', 'AR']"
_MAPPED_HEADERS = "[" + ", ".join(f"'{h}'" for h, _ in _HEADERS) + "]"


def _split_fields(line: str) -> str:
    segments = f"string_split({line}, '\"')"
    protected = (
        f"array_to_string(list_transform({segments}, lambda seg, i: CASE WHEN (len({segments}) - i) % 2 = 1 "
        f"THEN replace(seg, ',', chr(1)) ELSE seg END), '')"
    )
    return f"list_transform(string_split({protected}, ','), lambda x: replace(x, chr(1), ','))"


def _screened(source: str) -> str:
    return _SCREENED.replace("FROM fetched_files)", f"FROM ({source}))")


_SCREENED = """screened AS (
  SELECT file_id, url, season, div_code, fetched_at, status, body, CAST(length(body) AS INTEGER) AS chars,
    coalesce(status = 200 AND length(body) >= 100, FALSE) AS usable,
    row_number() OVER (PARTITION BY season, div_code ORDER BY fetched_at DESC, file_id DESC) = 1 AS effective,
    coalesce(regexp_full_match(season, '[0-9]{4}') AND TRY_CAST(right(season, 2) AS INTEGER) = (TRY_CAST(left(season, 2) AS INTEGER) + 1) % 100, FALSE) AS valid
  FROM fetched_files)"""


def _parse_ctes(src: str) -> str:
    """CTEs ``lines``, ``files`` and ``rows`` parsing the bodies of CTE ``src``."""
    body = f"regexp_replace(regexp_replace(body, '^' || chr(65279), ''), '\\r?\\n$', '')"
    cells = ",\n      ".join(
        f"CASE WHEN l.f[list_position(h.header, '{hdr}')] IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN NULL "
        f"ELSE l.f[list_position(h.header, '{hdr}')] END AS {col}"
        for hdr, col in _HEADERS
    )
    return f"""lines AS (
  SELECT file_id, pos - 1 AS line_no, {_split_fields("regexp_replace(raw_line, '\\r$', '')")} AS f
  FROM (SELECT file_id, unnest(ls) AS raw_line, generate_subscripts(ls, 1) AS pos
        FROM (SELECT file_id, string_split({body}, chr(10)) AS ls FROM {src}))),
files AS (
  SELECT file_id, any_value(f) FILTER (WHERE line_no = 0) AS header, max(len(f)) FILTER (WHERE line_no > 0) AS widest
  FROM lines GROUP BY file_id),
readable_files AS (SELECT file_id, header, widest IS NULL OR widest <= len(header) AS readable FROM files),
rows AS (
  SELECT * FROM (
    SELECT l.file_id, CAST(l.line_no AS INTEGER) AS line_number,
      {cells}
    FROM lines l JOIN readable_files h USING (file_id) WHERE l.line_no > 0 AND h.readable)
  WHERE home_team IS NOT NULL AND away_team IS NOT NULL)"""


SCREEN_FILES = f"""WITH {_SCREENED}
SELECT file_id, season, div_code, status, chars, usable, effective FROM screened"""

READ_SOURCE_CSV = f"""WITH {_SCREENED}, usable_files AS (SELECT * FROM screened WHERE usable), {_parse_ctes('usable_files')}
SELECT file_id, line_number, {_MAPPED_TEXT} FROM rows"""

HEADER_DRIFT_REPORT = f"""WITH {_SCREENED}, usable_files AS (SELECT * FROM screened WHERE usable), {_parse_ctes('usable_files')}
SELECT file_id, CAST(len(header) AS INTEGER) AS fields,
    list_filter({_MAPPED_HEADERS}, lambda m: NOT coalesce(list_contains(header, m), FALSE)) AS missing,
    list_filter(header, lambda h, i: NOT list_contains({_MAPPED_HEADERS}, h) AND list_position(header, h) = i) AS extra,
    list_filter(header, lambda h, i: list_contains({_STATS_HEADERS}, h) AND list_position(header, h) = i)
      <> list_filter({_STATS_HEADERS}, lambda s: coalesce(list_contains(header, s), FALSE)) AS reordered
  FROM files"""


def _report_ctes(per_file: bool, source: str = "SELECT * FROM fetched_files") -> str:
    requested = "SELECT * FROM screened" + ("" if per_file else " WHERE effective")
    return f"""{_screened(source)},
requested AS ({requested}),
cand AS (SELECT * FROM requested WHERE valid AND usable),
{_parse_ctes('cand')},
stats AS (
  SELECT file_id, count(*) AS rows_read, count(*) FILTER (WHERE d IS NULL) AS undated_rows, count(d) AS dated_rows,
    min(d) AS first_date, max(d) AS last_date,
    count(*) FILTER (WHERE d IS NOT NULL AND (d < make_date(2000 + y, 7, 1) OR d > make_date(2001 + y, 6, 30))) AS outside_rows
  FROM (SELECT r.file_id, {_date_sql('r.date_raw')} AS d, TRY_CAST(left(c.season, 2) AS INTEGER) AS y
        FROM rows r JOIN cand c USING (file_id))
  GROUP BY file_id),
report AS (
  SELECT q.season, q.div_code, q.file_id, q.url, q.fetched_at, q.body,
    q.valid AND q.usable AND coalesce(f.readable, FALSE) AS read_ok,
    coalesce(s.dated_rows, 0) > 0 AND coalesce(s.outside_rows, 0) = 0 AS accepted,
    CASE WHEN NOT q.valid THEN 'invalid' WHEN NOT q.usable THEN 'skipped'
         WHEN NOT coalesce(f.readable, FALSE) OR coalesce(s.dated_rows, 0) = 0 OR coalesce(s.outside_rows, 0) > 0 THEN 'rejected'
         ELSE 'loaded' END AS verdict,
    s.rows_read, s.undated_rows, s.dated_rows, s.first_date, s.last_date
  FROM requested q LEFT JOIN readable_files f USING (file_id) LEFT JOIN stats s USING (file_id))"""


LOAD_REPORT = f"""WITH {_report_ctes(False)}
SELECT season, div_code, file_id, verdict,
    CASE WHEN read_ok THEN coalesce(rows_read, 0) END AS rows_read,
    CASE WHEN read_ok THEN coalesce(undated_rows, 0) END AS undated_rows,
    CASE WHEN read_ok THEN first_date END AS first_date, CASE WHEN read_ok THEN last_date END AS last_date
  FROM report"""

SLICE_GUARD = f"""WITH {_report_ctes(False)}
SELECT season, div_code, coalesce(dated_rows, 0) AS dated_rows, first_date, last_date, accepted FROM report WHERE read_ok"""

_RAW_TEXT_COLUMNS = ", ".join(f"r.{c}" for _, c in _HEADERS)

WRITE_LANDING = f"""WITH {_report_ctes(False)}
SELECT {_RAW_TEXT_COLUMNS}, q.season, q.div_code, TIMESTAMPTZ '2027-01-10 06:00:00+00' AS _loaded_at, q.url AS _source_file
  FROM rows r JOIN report q USING (file_id) WHERE q.verdict = 'loaded'"""

ARCHIVE_SOURCE = f"""WITH {_report_ctes(False)}
SELECT season, div_code, url, body AS text, CAST(length(body) AS INTEGER) AS chars FROM report WHERE verdict = 'loaded'"""

LOAD_SLICES = f"""SELECT {_RAW_COLUMNS} FROM landed_matches
  WHERE (season, div_code) NOT IN (SELECT season, div_code FROM ({ARCHIVE_SOURCE}))
UNION ALL SELECT * FROM ({WRITE_LANDING})"""

_BACKFILL_FACTS = _facts_sql(_staged_sql(f"({LOAD_SLICES})"))
_BACKFILL_CHANGES = f"""SELECT * FROM ({_BACKFILL_FACTS})
  WHERE _loaded_at > (SELECT max(_loaded_at) FROM ({_PREVIOUS_FACTS})) - INTERVAL 3 DAY"""

BACKFILL_MERGE_COUNTS = f"""SELECT count(*) AS source_rows,
    count(*) FILTER (WHERE match_key IN (SELECT match_key FROM ({_PREVIOUS_FACTS}))) AS updated_rows,
    count(*) FILTER (WHERE match_key NOT IN (SELECT match_key FROM ({_PREVIOUS_FACTS}))) AS inserted_rows
  FROM ({_BACKFILL_CHANGES})"""

STREAM_FILE_INGEST = f"""WITH {_report_ctes(True)},
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season, div_code ORDER BY fetched_at DESC, file_id DESC) AS rank
                 FROM report WHERE verdict = 'loaded') WHERE rank = 1)
SELECT {_RAW_COLUMNS} FROM landed_matches WHERE (season, div_code) NOT IN (SELECT season, div_code FROM winners)
UNION ALL
SELECT {_RAW_TEXT_COLUMNS}, w.season, w.div_code, w.fetched_at AS _loaded_at, w.url AS _source_file
  FROM rows r JOIN winners w USING (file_id)"""

# ---------------------------------------------------------------- published tables, streams and reports

PUBLISH_TABLE = LEAGUE_TABLE
CLUSTERED_WRITE = MATCH_FACTS

NOTEBOOK_MARTS = f"""SELECT 'h2h' AS table_name, (SELECT count(*) FROM ({HEAD_TO_HEAD})) AS row_count
  UNION ALL SELECT 'home_advantage', (SELECT count(*) FROM ({HOME_ADVANTAGE}))"""

_LATE_ONLY_STAGED = _staged_sql("late_loads")
STREAM_FACT_MERGE = f"""SELECT * FROM ({_PREVIOUS_FACTS}) WHERE match_key NOT IN (SELECT match_key FROM ({_LATE_ONLY_STAGED}))
  UNION ALL SELECT * FROM ({_facts_sql(_LATE_ONLY_STAGED)})"""

_REPORTED_CHECKS = {
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_relationships": CHECK_RELATIONSHIPS,
    "check_same_team": CHECK_SAME_TEAM,
    "check_goals_range": CHECK_GOALS_RANGE,
    "check_odds_range": CHECK_ODDS_RANGE,
    "check_season_size": CHECK_SEASON_SIZE,
    "check_team_rows_double": CHECK_TEAM_ROWS_DOUBLE,
    "check_league_balance": CHECK_LEAGUE_BALANCE,
    "check_dates_in_season": CHECK_DATES_IN_SEASON,
    "reconcile_standings": RECONCILE_STANDINGS,
}
CHECK_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS failures, CASE WHEN count(*) > 0 THEN 'fail' ELSE 'pass' END AS status FROM ({sql})"
    for name, sql in _REPORTED_CHECKS.items()
)

# ---------------------------------------------------------------- nightly builds and the daily run

_STAGE_REQUIRED = ["match_key", "season", "match_date", "home_team", "away_team", "home_goals", "away_goals", "full_time_result"]


def _fails(sql: str) -> str:
    return f"(SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM ({sql}))"


def _build_sql(raw: str, incremental: bool, prelude: str = "") -> str:
    """Per model: written or skipped, its rows and its failing checks, under the freshness gate.

    Every stage is a named, materialized CTE, so each is computed once however many checks read it.
    With ``incremental``, facts are the previous full build over ``landed_matches`` merged with the
    recent facts of ``raw``, and the fact-count check is added.
    """
    ctes = [f"b_raw AS MATERIALIZED ({raw})", f"b_staged AS MATERIALIZED ({_staged_sql('b_raw')})"]
    staged = "SELECT * FROM b_staged"
    if incremental:
        ctes += [
            f"b_previous AS MATERIALIZED ({_PREVIOUS_FACTS})",
            f"""b_changes AS MATERIALIZED (SELECT * FROM ({_facts_sql(staged)})
  WHERE _loaded_at > (SELECT max(_loaded_at) FROM b_previous) - INTERVAL 3 DAY)""",
            """b_facts AS MATERIALIZED (SELECT * FROM b_previous WHERE match_key NOT IN (SELECT match_key FROM b_changes)
  UNION ALL SELECT * FROM b_changes)""",
        ]
    else:
        ctes.append(f"b_facts AS MATERIALIZED ({_facts_sql(staged)})")
    facts = "SELECT * FROM b_facts"
    ctes += [
        f"b_seasons AS MATERIALIZED ({_season_dimension_sql(staged)})",
        f"b_teams AS MATERIALIZED ({_team_dimension_sql(staged)})",
        f"b_rows AS MATERIALIZED ({_team_rows_sql(facts)})",
        f"b_league AS MATERIALIZED ({_league_table_sql('SELECT * FROM b_rows')})",
    ]
    seasons, teams, rows, league = "SELECT * FROM b_seasons", "SELECT * FROM b_teams", "SELECT * FROM b_rows", "SELECT * FROM b_league"
    not_null = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, match_key FROM ({staged}) WHERE {c} IS NULL" for c in _STAGE_REQUIRED
    )
    fact_checks = [
        _relationships_sql(facts, seasons, teams),
        _goals_range_sql(facts),
        _odds_range_sql(facts),
        _season_size_sql(facts),
        _dates_in_season_sql(facts),
    ]
    if incremental:
        fact_checks.append(
            f"""SELECT fact_rows, staged_rows FROM (SELECT (SELECT count(*) FROM b_facts) AS fact_rows,
  (SELECT count(*) FROM b_staged) AS staged_rows) WHERE fact_rows <> staged_rows"""
        )
    checks = {
        "stage": [
            not_null,
            _same_team_sql(staged),
            _accepted_sql("stage_matches", "div_code", staged, ["E0", "E1", "SP1", "D1", "I1", "F1"]),
            _accepted_sql("stage_matches", "full_time_result", staged, ["H", "D", "A"]),
            _unique_sql("stage_matches", "match_key", staged),
        ],
        "season": [_unique_sql("season_dimension", "season_key", seasons)],
        "team": [_unique_sql("team_dimension", "team_key", teams), _unique_sql("team_dimension", "team_name", teams)],
        "facts": fact_checks,
        "rows": [_accepted_sql("team_matches", "result", rows, ["W", "D", "L"]), _team_rows_double_sql(rows, facts)],
        "form": [],
        "league": [_league_balance_sql(league), _reconcile_sql(league, teams)],
    }
    sources = {"stage": "b_staged", "season": "b_seasons", "team": "b_teams", "facts": "b_facts", "rows": "b_rows", "form": "b_rows", "league": "b_league"}
    flags = ", ".join(
        [f"{' + '.join(_fails(c) for c in found) if found else '0'} AS f_{m}" for m, found in checks.items()]
        + [f"(SELECT count(*) FROM {table}) AS n_{m}" for m, table in sources.items()]
    )
    written = {
        "stage": "g.open",
        "season": "g.open AND f.f_stage = 0",
        "team": "g.open AND f.f_stage = 0",
        "facts": "g.open AND f.f_stage = 0 AND f.f_team = 0",
        "rows": "g.open AND f.f_stage = 0 AND f.f_team = 0 AND f.f_facts = 0",
        "form": "g.open AND f.f_stage = 0 AND f.f_team = 0 AND f.f_facts = 0 AND f.f_rows = 0",
        "league": "g.open AND f.f_stage = 0 AND f.f_team = 0 AND f.f_facts = 0 AND f.f_rows = 0",
    }
    names = {"stage": "stage_matches", "season": "season_dimension", "team": "team_dimension", "facts": "match_facts",
             "rows": "team_matches", "form": "team_form", "league": "league_table"}
    selects = "\nUNION ALL\n".join(
        f"SELECT '{names[m]}' AS model, CASE WHEN {w} THEN 'written' ELSE 'skipped' END AS status, "
        f"CASE WHEN {w} THEN f.n_{m} END AS row_count, CASE WHEN {w} THEN CAST(f.f_{m} AS INTEGER) END AS failed_checks "
        f"FROM g, f"
        for m, w in written.items()
    )
    head = f"{prelude},\n" if prelude else ""
    return f"""WITH {head}{',\n'.join(ctes)},
g AS (SELECT status <> 'error' AS open FROM ({_source_freshness_sql('SELECT * FROM b_raw')})),
f AS (SELECT {flags})
{selects}"""


WAREHOUSE_BUILD = _build_sql("SELECT * FROM landed_matches", incremental=False)
INCREMENTAL_BUILD = _build_sql(REPLACED_RAW, incremental=True)

_DAILY_PRELUDE = f"""{_report_ctes(False, "SELECT * FROM fetched_files WHERE season = '2627'")},
daily_report AS MATERIALIZED (SELECT * FROM report),
daily_rows AS MATERIALIZED (
  SELECT {_RAW_TEXT_COLUMNS}, q.season, q.div_code, TIMESTAMPTZ '2027-01-10 06:00:00+00' AS _loaded_at, q.url AS _source_file
  FROM rows r JOIN report q USING (file_id) WHERE q.verdict = 'loaded'),
daily_raw AS MATERIALIZED (
  SELECT {_RAW_COLUMNS} FROM landed_matches
  WHERE (season, div_code) NOT IN (SELECT season, div_code FROM daily_report WHERE verdict = 'loaded')
  UNION ALL SELECT * FROM daily_rows)"""
_DAILY_BUILD = _build_sql("SELECT * FROM daily_raw", incremental=True, prelude=_DAILY_PRELUDE)

DAILY_RUN = f"""WITH {_DAILY_PRELUDE},
load AS (
  SELECT CASE WHEN count(*) FILTER (WHERE verdict = 'rejected') > 0
                OR (count(*) > 0 AND count(*) FILTER (WHERE verdict = 'skipped') = count(*)) THEN 'failed' ELSE 'ok' END AS status,
         count(*) FILTER (WHERE verdict = 'loaded') AS loaded
  FROM daily_report),
fresh AS (SELECT status, age_hours FROM ({_source_freshness_sql('SELECT * FROM daily_raw')})),
built AS (SELECT count(*) FILTER (WHERE status = 'written') AS written FROM ({_DAILY_BUILD}))
SELECT 'load' AS step, status, CAST(loaded AS BIGINT) AS detail FROM load
UNION ALL SELECT 'freshness', status, age_hours FROM fresh
UNION ALL SELECT 'build',
    CASE WHEN load.status = 'failed' OR fresh.status = 'error' THEN 'not_run' WHEN built.written = 7 THEN 'ok' ELSE 'partial' END,
    CASE WHEN load.status = 'failed' OR fresh.status = 'error' THEN 0 ELSE built.written END
  FROM load, fresh, built"""

STANDINGS_BY_DATE = f"""WITH rows AS MATERIALIZED ({TEAM_MATCHES}),
totals AS (
  SELECT g.season, g.div_code, g.match_date, g.team_key, count(r.team_key) AS played,
    CAST(coalesce(sum(r.points), 0) AS BIGINT) AS points, CAST(coalesce(sum(r.goals_for), 0) AS BIGINT) AS goals_for,
    CAST(coalesce(sum(r.goals_for), 0) - coalesce(sum(r.goals_against), 0) AS BIGINT) AS goal_difference
  FROM (SELECT * FROM (SELECT DISTINCT season, div_code, match_date FROM rows)
        JOIN (SELECT DISTINCT season, div_code, team_key FROM rows) USING (season, div_code)) g
  LEFT JOIN rows r ON r.season = g.season AND r.div_code = g.div_code AND r.team_key = g.team_key AND r.match_date <= g.match_date
  GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY season, div_code, match_date
    ORDER BY points DESC, goal_difference DESC, goals_for DESC) AS INTEGER) AS position FROM totals"""

MISSING_FIXTURES = f"""WITH done AS MATERIALIZED (SELECT * FROM ({MATCH_FACTS}) WHERE season <> '2627'),
teams AS (SELECT season, div_code, home_team_key AS team FROM done UNION SELECT season, div_code, away_team_key FROM done)
SELECT h.season, h.div_code, h.team AS home_team_key, a.team AS away_team_key, count(d.match_key) AS meetings
  FROM teams h JOIN teams a ON h.season = a.season AND h.div_code = a.div_code AND h.team <> a.team
  LEFT JOIN done d ON d.season = h.season AND d.div_code = h.div_code AND d.home_team_key = h.team AND d.away_team_key = a.team
  GROUP BY ALL HAVING count(d.match_key) <> 1
UNION ALL
SELECT season, div_code, NULL, NULL, 0 FROM (SELECT DISTINCT season FROM done) s, (SELECT DISTINCT div_code FROM done) d
  WHERE NOT EXISTS (SELECT 1 FROM done WHERE done.season = s.season AND done.div_code = d.div_code)"""


def _streak_sql(kind: str, ends_with: str) -> str:
    """Runs as gaps between row numbers: those of all rows less those of the rows inside runs."""
    return f"""SELECT team_key, season, length AS longest_{kind}, first_date AS {kind}_from FROM (
    SELECT *, row_number() OVER (PARTITION BY team_key, season ORDER BY length DESC, first_date) AS best FROM (
      SELECT team_key, season, count(*) AS length, min(match_date) AS first_date FROM (
        SELECT *, place - row_number() OVER (PARTITION BY team_key, season ORDER BY place) AS run FROM numbered
        WHERE result <> '{ends_with}') GROUP BY team_key, season, run)) WHERE best = 1"""


TEAM_STREAKS = f"""WITH numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY team_key, season {_FORM_ORDER}) AS place FROM ({TEAM_MATCHES}))
SELECT team_key, season, coalesce(longest_unbeaten, 0) AS longest_unbeaten, unbeaten_from,
    coalesce(longest_winless, 0) AS longest_winless, winless_from
  FROM (SELECT DISTINCT team_key, season FROM numbered)
  LEFT JOIN ({_streak_sql('unbeaten', 'L')}) USING (team_key, season)
  LEFT JOIN ({_streak_sql('winless', 'W')}) USING (team_key, season)"""

REFEREE_PROFILE = f"""SELECT season, div_code, referee, count(*) AS matches,
    {", ".join(
        f"CASE WHEN count(home_{c}) + count(away_{c}) > 0 THEN CAST(coalesce(sum(home_{c}), 0) + coalesce(sum(away_{c}), 0) AS BIGINT) END AS {c}"
        for c in ("yellows", "reds", "fouls"))},
    {", ".join(f"avg(home_{c} + away_{c}) AS {c}_per_match" for c in ("yellows", "reds", "fouls"))},
    count(*) FILTER (WHERE full_time_result = 'H') / nullif(count(*) FILTER (WHERE full_time_result IN ('H', 'D', 'A')), 0) AS home_win_rate
  FROM ({MATCH_FACTS}) WHERE referee IS NOT NULL GROUP BY season, div_code, referee"""

ODDS_CALIBRATION = f"""WITH priced AS (
  SELECT div_code, full_time_result, 1 / odds_home + 1 / odds_draw + 1 / odds_away AS total, odds_home, odds_draw, odds_away
  FROM ({MATCH_FACTS}) WHERE odds_home BETWEEN 1 AND 100 AND odds_draw BETWEEN 1 AND 100 AND odds_away BETWEEN 1 AND 100
    AND full_time_result IN ('H', 'D', 'A')),
outcomes AS (
  {" UNION ALL ".join(f"SELECT div_code, '{o}' AS outcome, 1 / {c} / total AS p, full_time_result = '{o}' AS hit FROM priced"
                      for o, c in (("H", "odds_home"), ("D", "odds_draw"), ("A", "odds_away")))})
SELECT div_code, outcome, CAST(least(floor(round(p, 6) * 10), 9) AS INTEGER) AS band, count(*) AS matches,
    avg(p) AS implied_probability, avg(CAST(hit AS INTEGER)) AS actual_rate
  FROM outcomes GROUP BY ALL"""

_FEATURE_SIDES = """SELECT match_key, match_date, season, div_code, 'home' AS side, home_team_key AS team, away_team_key AS other,
    home_points AS points, coalesce(home_goals - away_goals, 0) AS gd FROM matches
  UNION ALL SELECT match_key, match_date, season, div_code, 'away', away_team_key, home_team_key, away_points,
    coalesce(away_goals - home_goals, 0) FROM matches"""


def _of_side(side: str) -> str:
    """Each value of one side, from the rows that pair a match with the earlier matches of its teams."""
    return f"""CAST(sum(points) FILTER (WHERE side = '{side}' AND back <= 5) AS BIGINT) AS {side}_points_last_5,
    CAST(sum(gd) FILTER (WHERE side = '{side}' AND back <= 5) AS BIGINT) AS {side}_goal_difference_last_5,
    CAST(min(days) FILTER (WHERE side = '{side}') AS INTEGER) AS {side}_rest_days,
    avg(points) FILTER (WHERE side = '{side}' AND same_league) AS {side}_season_ppg"""


MATCH_FEATURES = f"""WITH matches AS MATERIALIZED (SELECT * FROM ({MATCH_FACTS}) WHERE home_team_key <> away_team_key),
sides AS MATERIALIZED ({_FEATURE_SIDES}),
earlier AS (
  SELECT s.match_key, s.side, p.points, p.gd, s.match_date - p.match_date AS days, p.other = s.other AS met,
    p.season = s.season AND p.div_code = s.div_code AS same_league,
    row_number() OVER (PARTITION BY s.match_key, s.side ORDER BY p.match_date DESC, p.match_key DESC) AS back
  FROM sides s JOIN sides p ON p.team = s.team AND p.match_date < s.match_date),
found AS (
  SELECT match_key, {_of_side('home')}, {_of_side('away')},
    count(*) FILTER (WHERE side = 'home' AND met) AS h2h_matches,
    CAST(coalesce(sum(points) FILTER (WHERE side = 'home' AND met), 0) AS BIGINT) AS h2h_points
  FROM earlier GROUP BY match_key)
SELECT match_key, match_date, full_time_result, home_points_last_5, away_points_last_5, home_goal_difference_last_5,
    away_goal_difference_last_5, home_rest_days, away_rest_days, home_season_ppg, away_season_ppg,
    coalesce(h2h_matches, 0) AS h2h_matches, coalesce(h2h_points, 0) AS h2h_points
  FROM matches LEFT JOIN found USING (match_key)"""

_LOADS = f"""SELECT * FROM (
  SELECT *, md5(strftime(match_date, '%Y-%m-%d') || '-' || home_team || '-' || away_team) AS match_key,
    row_number() OVER (PARTITION BY match_date, home_team, away_team, _loaded_at ORDER BY {_TIEBREAK}) AS rn
  FROM ({_typed_sql("(SELECT * FROM landed_matches UNION ALL SELECT * FROM late_loads)")}) WHERE match_date IS NOT NULL) WHERE rn = 1"""
_VERSIONED = ", ".join(c for c in _FACT_COLUMNS if c not in ("match_key", "_loaded_at"))
_BY_LOAD = "OVER (PARTITION BY match_key ORDER BY _loaded_at)"
MATCH_VERSIONS = f"""WITH loads AS (
  SELECT *, row({_VERSIONED}) AS current_values, lag(row({_VERSIONED})) {_BY_LOAD} AS earlier_values, row_number() {_BY_LOAD} AS place
  FROM ({_facts_sql(_LOADS)}))
SELECT match_key, {_VERSIONED}, CAST(row_number() {_BY_LOAD} AS INTEGER) AS version, _loaded_at AS valid_from,
    lead(_loaded_at) {_BY_LOAD} AS valid_to
  FROM loads WHERE place = 1 OR current_values IS DISTINCT FROM earlier_values"""

_SEASON_CODE = "regexp_full_match(season, '[0-9]{4}') AND CAST(right(season, 2) AS INTEGER) = (CAST(left(season, 2) AS INTEGER) + 1) % 100"
_MATCH_DAY = _date_sql("date_raw")
_DIGITS = "'[+-]?[0-9]+'"
PASSING_ROWS = f"""SELECT * FROM landed_matches WHERE {_SEASON_CODE}
    AND {_MATCH_DAY} BETWEEN make_date(2000 + CAST(left(season, 2) AS INTEGER), 7, 1) AND make_date(2001 + CAST(left(season, 2) AS INTEGER), 6, 30)
    AND regexp_full_match(trim(ft_home_goals), {_DIGITS}) AND regexp_full_match(trim(ft_away_goals), {_DIGITS})
    AND TRY_CAST(trim(ft_home_goals) AS INTEGER) BETWEEN 0 AND 15 AND ft_result IN ('H', 'D', 'A')
    AND trim(home_team) <> trim(away_team)
    AND coalesce({_lenient_double_sql('odds_home')} BETWEEN 1 AND 100, TRUE)"""
QUARANTINE_BUILD = _facts_sql(_staged_sql(f"({PASSING_ROWS})"))

BACKFILL_SEASONS = f"""WITH {_report_ctes(False)},
wanted AS (SELECT unnest(['1920', '2021', '2122', '2223', '2324', '2425', '2526', '2627', '9999']) AS season),
verdicts AS (
  SELECT w.season, coalesce(r.verdict, 'skipped') AS verdict, r.rows_read FROM wanted w, (SELECT DISTINCT div_code FROM landed_matches) l
  LEFT JOIN report r ON r.season = w.season AND r.div_code = l.div_code WHERE w.season <> '9999'),
counts AS (
  SELECT season, count(*) AS requested, count(*) FILTER (WHERE verdict = 'loaded') AS loaded,
    count(*) FILTER (WHERE verdict = 'skipped') AS skipped, count(*) FILTER (WHERE verdict = 'rejected') AS rejected,
    CAST(coalesce(sum(rows_read) FILTER (WHERE verdict = 'loaded'), 0) AS BIGINT) AS rows_loaded
  FROM verdicts GROUP BY season)
SELECT season, CASE WHEN requested IS NULL THEN 'invalid' WHEN rejected > 0 OR skipped = requested THEN 'failed' ELSE 'ok' END AS status,
    requested, loaded, skipped, rejected, rows_loaded
  FROM wanted LEFT JOIN counts USING (season)"""


def _drift_sql(model: str, dev: str, prod: str, keys: list[str]) -> str:
    same = " AND ".join(f"d.{k} IS NOT DISTINCT FROM p.{k}" for k in keys)
    dev_only, prod_only = f"p.{keys[0]} IS NULL", f"d.{keys[0]} IS NULL"
    return f"""SELECT '{model}' AS model, count(*) FILTER (WHERE NOT {prod_only}) AS dev_rows, count(*) FILTER (WHERE NOT {dev_only}) AS prod_rows,
    count(*) FILTER (WHERE {dev_only}) AS only_dev, count(*) FILTER (WHERE {prod_only}) AS only_prod,
    count(*) FILTER (WHERE NOT {dev_only} AND NOT {prod_only} AND d IS DISTINCT FROM p) AS changed
  FROM ({dev}) d FULL JOIN ({prod}) p ON {same}"""


def _environment_sql(staged: str, facts: str) -> list[str]:
    """The models of an environment in order, without load times."""
    dimensions = [x.replace(STAGED_MATCHES, f"SELECT * FROM {staged}") for x in (SEASON_DIMENSION, TEAM_DIMENSION)]
    rows = _team_rows_sql(f"SELECT * FROM {facts}")
    stored = [f"SELECT * EXCLUDE (_loaded_at) FROM {x}" for x in (staged, facts)]
    return [stored[0], *dimensions, stored[1], rows, _form_sql(rows), _league_table_sql(rows)]


_MODEL_KEYS = {
    "stage_matches": ["match_key"],
    "season_dimension": ["season_key"],
    "team_dimension": ["team_key"],
    "match_facts": ["match_key"],
    "team_matches": ["team_match_key", "is_home"],
    "team_form": ["team_match_key", "is_home"],
    "league_table": ["season", "div_code", "team_key"],
}
ENVIRONMENT_DIFF = f"""WITH dev_staged AS MATERIALIZED ({STAGED_MATCHES}), dev_facts AS MATERIALIZED ({_facts_sql("SELECT * FROM dev_staged")}),
prod_staged AS MATERIALIZED ({_LATE_STAGED}), prod_facts AS MATERIALIZED ({INCREMENTAL_UPSERT})
""" + "\nUNION ALL\n".join(
    _drift_sql(model, dev, prod, keys)
    for (model, keys), dev, prod in zip(
        _MODEL_KEYS.items(), _environment_sql("dev_staged", "dev_facts"), _environment_sql("prod_staged", "prod_facts")
    )
)

# The raw table after the late slices of the current season were undone.
_UNDONE_RAW = """SELECT l.* FROM landed_matches l
    WHERE (season, div_code) NOT IN (SELECT (season, div_code) FROM late_loads WHERE season <> '2627')
  UNION ALL SELECT * FROM late_loads WHERE season <> '2627'"""
UNDO_LOAD = _facts_sql(_staged_sql(f"({_UNDONE_RAW})"))

_COMPARED = ["time_raw", "ft_home_goals", "ft_away_goals", "ft_result", "ht_home_goals", "ht_away_goals", "ht_result", *_COUNTS[2:], *_ODDS, "referee"]


def _fixture_rows_sql(source: str) -> str:
    """One row for each match of ``source`` whose rows agree, with its latest load time."""
    start = "make_date(2000 + CAST(left(season, 2) AS INTEGER), 7, 1)"
    return f"""SELECT season, div_code, home, away, any_value(v) AS v, max(_loaded_at) AS loaded FROM (
      SELECT season, div_code, trim(home_team) AS home, trim(away_team) AS away, _loaded_at,
        {{'date_raw': CAST({_MATCH_DAY} AS VARCHAR), {', '.join(f"'{c}': nullif(trim({c}), '')" for c in _COMPARED)}}} AS v
      FROM {source} WHERE {_MATCH_DAY} IS NULL
        OR CASE WHEN {_SEASON_CODE} THEN {_MATCH_DAY} >= {start} AND {_MATCH_DAY} < {start} + INTERVAL 1 YEAR ELSE FALSE END)
    GROUP BY season, div_code, home, away HAVING count(DISTINCT CAST(v AS VARCHAR)) = 1"""


SOURCE_CORRECTIONS = f"""WITH old AS MATERIALIZED ({_fixture_rows_sql('landed_matches')}), new AS MATERIALIZED ({_fixture_rows_sql('late_loads')})
""" + "\nUNION ALL\n".join(
    f"""SELECT season, div_code, home AS home_team, away AS away_team, '{c}' AS column_name, old.v.{c} AS old_value, new.v.{c} AS new_value,
    new.loaded AS corrected_at FROM old JOIN new USING (season, div_code, home, away) WHERE old.v.{c} IS DISTINCT FROM new.v.{c}"""
    for c in ["date_raw", *_COMPARED]
)
