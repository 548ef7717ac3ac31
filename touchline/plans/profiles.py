"""Profiles of referees and of bookmakers' odds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.forecast import ODDS, fair_odds
from touchline.plans.quality import RESULT_CODES


def referee_profile(facts: DataFrame) -> DataFrame:
    """Cards, fouls and home win rate of each referee in each league-season.

    Totals skip missing counts. Means take the matches in which both teams' counts are known.
    """
    kinds = ["yellows", "reds", "fouls"]
    totals = [F.sum(F.when(F.coalesce(f"home_{c}", f"away_{c}").isNotNull(), F.coalesce(f"home_{c}", F.lit(0)) + F.coalesce(f"away_{c}", F.lit(0)))).alias(c) for c in kinds]
    means = [F.avg(F.col(f"home_{c}") + F.col(f"away_{c}")).alias(f"{c}_per_match") for c in kinds]
    home_win = F.when(F.col("full_time_result").isin(RESULT_CODES), (F.col("full_time_result") == "H").cast("int"))
    known = facts.where(F.col("referee").isNotNull())
    return known.groupBy("season", "div_code", "referee").agg(F.count(F.lit(1)).alias("matches"), *totals, *means, F.avg(home_win).alias("home_win_rate"))


def odds_calibration(facts: DataFrame) -> DataFrame:
    """How often outcomes occurred, against the probability that their odds implied, by league and tenth.

    An outcome's implied probability is its share of the match's inverse odds, which takes out the bookmaker's margin.
    """
    priced = facts.where(fair_odds() & F.col("full_time_result").isin(RESULT_CODES))
    total = sum(1 / F.col(c) for c in ODDS)
    implied = (
        F.struct(F.lit(code).alias("outcome"), (1 / F.col(column) / total).alias("implied"), (F.col("full_time_result") == code).cast("int").alias("occurred"))
        for code, column in zip(RESULT_CODES, ODDS)
    )
    rows = priced.select("div_code", F.inline(F.array(*implied)))
    band = F.least(F.floor(F.round("implied", 6) * 10), F.lit(9)).cast("int")
    return rows.groupBy("div_code", "outcome", band.alias("band")).agg(
        F.count(F.lit(1)).alias("matches"), F.avg("implied").alias("implied_probability"), F.avg("occurred").alias("actual_rate")
    )
