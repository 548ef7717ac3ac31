"""The full warehouse build as one lazily composed set of DataFrames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from touchline.plans import marts
from touchline.plans.staging import stage_matches


class Models:
    """Staging and the marts derived from it, in dependency order.

    Each model is composed on first use only, so a job that needs the standings never analyses the
    dimensions. Models given to the constructor (for instance read back from storage) are used as is.
    """

    def __init__(
        self,
        staged: DataFrame,
        seasons: DataFrame | None = None,
        teams: DataFrame | None = None,
        facts: DataFrame | None = None,
        team_rows: DataFrame | None = None,
    ):
        self.staged = staged
        for name, value in (("seasons", seasons), ("teams", teams), ("facts", facts), ("team_rows", team_rows)):
            if value is not None:
                self.__dict__[name] = value

    @cached_property
    def seasons(self) -> DataFrame:
        return marts.season_dimension(self.staged)

    @cached_property
    def teams(self) -> DataFrame:
        return marts.team_dimension(self.staged)

    @cached_property
    def facts(self) -> DataFrame:
        return marts.match_facts(self.staged)

    @cached_property
    def team_rows(self) -> DataFrame:
        return marts.team_matches(self.facts)

    def form(self) -> DataFrame:
        return marts.team_form(self.team_rows)

    def standings(self) -> DataFrame:
        return marts.league_table(self.team_rows)

    def head_to_head(self) -> DataFrame:
        return marts.head_to_head(self.team_rows, self.teams)

    def home_advantage(self) -> DataFrame:
        return marts.home_advantage(self.team_rows)


def models_from_staged(staged: DataFrame) -> Models:
    return Models(staged)


def full_build(raw: DataFrame, columns: list[str] | None = None) -> Models:
    """Every model over a raw table, from scratch. With ``columns``, only those staged columns are read."""
    return Models(stage_matches(raw, columns))


def models_from_facts(facts: DataFrame, staged: DataFrame) -> Models:
    """Models downstream of an existing (for instance incrementally merged) fact table."""
    return Models(staged, facts=facts)
