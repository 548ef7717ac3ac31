"""Column rules: day-first dates, season codes, lenient casts, points and hashed keys."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from touchline.functions import (
    hashed_key,
    is_season_code,
    lenient_double,
    lenient_int,
    match_points,
    parse_day_first,
    result_label,
    season_end,
    season_label,
    season_start,
    season_start_year,
)


def _one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_day_first_dates(spark):
    cases = {
        "17/08/2024": dt.date(2024, 8, 17),
        "17/08/24": dt.date(2024, 8, 17),
        "03/04/2025": dt.date(2025, 4, 3),
        "3/4/2025": dt.date(2025, 4, 3),
        " 1/7/69\t": dt.date(1969, 7, 1),
        "30/6/68": dt.date(2068, 6, 30),
        "29/2/2024": dt.date(2024, 2, 29),
        "": None,
        None: None,
        "31/02/2025": None,
        "29/2/2023": None,
        "not a date": None,
        "2021-09-11": None,
        "??/10/2023": None,
        "17/08/202": None,
        "TBC": None,
    }
    got = _one_column(spark, list(cases), parse_day_first)
    assert got == list(cases.values())


def test_season_codes(spark):
    codes = ["2627", "9900", "0102", "9999", "2626", "262", "abcd", None]
    valid = _one_column(spark, codes, is_season_code)
    assert valid == [True, True, True, False, False, False, False, False]
    assert _one_column(spark, ["2627"], season_start) == [dt.date(2026, 7, 1)]
    assert _one_column(spark, ["2627"], season_end) == [dt.date(2027, 6, 30)]
    assert _one_column(spark, ["9999"], season_start) == [None]
    assert _one_column(spark, ["2627"], season_start_year) == [2026]
    assert _one_column(spark, ["2627"], season_label) == ["2026/27"]


def test_lenient_casts(spark):
    texts = [" 4", "4", "+5", "-2", "3.0", "-", "x", "1O", "2147483648", "", None]
    assert _one_column(spark, texts, lenient_int) == [4, 4, 5, -2, None, None, None, None, None, None, None]
    odds = ["2.35", "2", "1,85", "2.1O", "-", " 2.35", "2.", None]
    assert _one_column(spark, odds, lenient_double) == [2.35, 2.0, None, None, None, None, None, None]


def test_points_and_labels_use_the_exact_result_code(spark):
    codes = ["H", "D", "A", "h", " H", None, "X"]
    home = _one_column(spark, codes, lambda c: match_points(c, "home"))
    away = _one_column(spark, codes, lambda c: match_points(c, "away"))
    assert home == [3, 1, 0, 0, 0, 0, 0]
    assert away == [0, 1, 3, 0, 0, 0, 0]
    assert _one_column(spark, [3, 1, 0, None], result_label, "int") == ["W", "D", "L", "L"]


def test_hashed_key_is_md5_of_dash_joined_text(spark):
    df = spark.createDataFrame([(dt.date(2024, 8, 17), "Athletic", "Rovers FC")], "d date, h string, a string")
    key = df.select(hashed_key(F.date_format("d", "yyyy-MM-dd"), "h", "a")).first()[0]
    assert key == hashlib.md5("2024-08-17-Athletic-Rovers FC".encode()).hexdigest()
    single = df.select(hashed_key("h")).first()[0]
    assert single == hashlib.md5(b"Athletic").hexdigest()
