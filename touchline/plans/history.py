"""The history of matches: every version that the publisher has loaded, with its period of validity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.dedupe import keep_latest
from touchline.plans import marts
from touchline.plans.staging import MATCH_IDENTITY, TIEBREAK_ORDER, match_key, typed_rows


def versions(loads: DataFrame, key: str, loaded_at: str) -> DataFrame:
    """``loads`` (one row per key and load time) without those that repeat the load before them.

    Adds ``version`` (1, 2, ... per key), ``valid_from`` and ``valid_to`` (when the next version opened, NULL for the
    last one) and drops ``loaded_at``. NULL equals NULL. A key has as many rows as it has loads, so the windows stay
    small, and one shuffle serves all of them.
    """
    values = [c for c in loads.columns if c not in (key, loaded_at)]
    by_load = Window.partitionBy(key).orderBy(loaded_at)
    now = F.struct(*values)
    marked = loads.withColumn("_changed", (F.row_number().over(by_load) == 1) | ~F.lag(now).over(by_load).eqNullSafe(now))
    opened = marked.where("_changed")
    return opened.select(
        key,
        *values,
        F.row_number().over(by_load).alias("version"),
        F.col(loaded_at).alias("valid_from"),
        F.lead(loaded_at).over(by_load).alias("valid_to"),
    )


def match_versions(raw: DataFrame) -> DataFrame:
    """Every version of every match in ``raw``, which holds all loads, as fact rows with their period of validity.

    Rows of one match with the same load time are one load; the same one counts as in staging.
    """
    typed = typed_rows(raw).where(F.col("match_date").isNotNull())
    loads = keep_latest(typed.select(*MATCH_IDENTITY, "_loaded_at", *TIEBREAK_ORDER), keys=[*MATCH_IDENTITY, "_loaded_at"], order_by=[])
    return versions(marts.match_facts(loads.withColumn("match_key", match_key())), "match_key", "_loaded_at")


def facts_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The facts as they stood at ``moment``, loads of that moment included."""
    at = F.lit(moment).cast("timestamp")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).drop("version", "valid_to").withColumnRenamed("valid_from", "_loaded_at")
