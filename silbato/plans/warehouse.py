"""The warehouse: staging, dimensions and facts over one raw snapshot.

`Warehouse` holds every table as a lazy DataFrame derived from the current
raw snapshot. Nothing runs until a report or a writer asks for rows; Catalyst
then plans the whole path and prunes what the report does not read.
`publish` writes the dimension and fact tables (and the parsed staging) as
Parquet and returns a warehouse that reads them back, so reports over a
published build never parse the JSON again.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from silbato.plans import dimensions as dims
from silbato.plans import facts
from silbato.plans import raw as raw_plans
from silbato.plans import staging

TABLES = ("dim_seasons", "dim_teams", "dim_referees", "dim_players", "dim_matches",
          "fact_cards", "fact_penalties", "fact_reviews", "fact_fouls", "fact_added_time")
STAGING = ("match_header", "match_officials", "match_events", "match_comments")


class Warehouse:
    """Staging, dimensions and facts of one raw snapshot, as lazy DataFrames.

    `tables` holds those that exist already, or functions that open them on first use.
    """

    def __init__(self, current: DataFrame | None = None, tables: dict[str, DataFrame | Callable[[], DataFrame]] | None = None):
        self._current = current
        self._tables = dict(tables or {})
        self.published: tuple[str, ...] = ()

    @classmethod
    def from_raw_log(cls, raw: DataFrame) -> "Warehouse":
        """Warehouse over the current snapshot of a raw landing log."""
        return cls(raw_plans.current_snapshot(raw))

    @classmethod
    def from_snapshot(cls, current: DataFrame) -> "Warehouse":
        """Warehouse over an already reduced snapshot (one row per source and key)."""
        return cls(current)

    def _get(self, name: str, build):
        table = self._tables.get(name, build)
        if not isinstance(table, DataFrame):
            table = self._tables[name] = table()
        return table

    @property
    def current(self) -> DataFrame:
        return self._current

    @cached_property
    def pages(self) -> DataFrame:
        return staging.parsed_pages(self._current)

    @property
    def parsed_pages(self) -> DataFrame:
        """Typed header of each page with its raw role, event and comment arrays: all that is read from the JSON."""
        return self._get("parsed_pages", lambda: staging.header_from_pages(self.pages))

    @property
    def header_with_arrays(self) -> DataFrame:
        """Parsed pages with their officials."""
        return self._get("_header_with_arrays", lambda: staging.with_officials(self.parsed_pages))

    @property
    def match_header(self) -> DataFrame:
        return self._get("match_header", lambda: self.header_with_arrays.select(*staging.HEADER_COLUMNS))

    @property
    def match_officials(self) -> DataFrame:
        return self._get("match_officials", lambda: staging.match_officials(self.header_with_arrays))

    @property
    def match_events(self) -> DataFrame:
        return self._get("match_events", lambda: staging.match_events(self.header_with_arrays))

    @property
    def match_comments(self) -> DataFrame:
        return self._get("match_comments", lambda: staging.match_comments(self.header_with_arrays))

    @property
    def dim_seasons(self) -> DataFrame:
        return self._get("dim_seasons", lambda: dims.dim_seasons(self.match_header))

    @property
    def dim_teams(self) -> DataFrame:
        return self._get("dim_teams", lambda: dims.dim_teams(self.match_header))

    @property
    def dim_referees(self) -> DataFrame:
        return self._get("dim_referees", lambda: dims.dim_referees(self.match_officials))

    @property
    def dim_players(self) -> DataFrame:
        return self._get("dim_players", lambda: dims.dim_players(self.match_events))

    @property
    def dim_matches(self) -> DataFrame:
        return self._get("dim_matches", lambda: dims.dim_matches(self.header_with_arrays))

    @property
    def fact_cards(self) -> DataFrame:
        return self._get("fact_cards", lambda: facts.fact_cards(self.match_events, self.dim_matches, self.dim_teams))

    @property
    def fact_penalties(self) -> DataFrame:
        return self._get("fact_penalties",
                         lambda: facts.fact_penalties(self.match_events, self.dim_matches, self.dim_teams))

    @property
    def fact_reviews(self) -> DataFrame:
        return self._get("fact_reviews",
                         lambda: facts.fact_reviews(self.match_events, self.dim_matches, self.match_officials))

    @property
    def foul_mentions(self) -> DataFrame:
        return self._get("foul_mentions",
                         lambda: facts.foul_mentions(self.match_comments, self.dim_matches, self.dim_teams))

    @property
    def fact_fouls(self) -> DataFrame:
        return self._get("fact_fouls",
                         lambda: facts.fact_fouls(self.match_comments, self.dim_matches, self.dim_teams))

    @property
    def fact_added_time(self) -> DataFrame:
        return self._get("fact_added_time", lambda: facts.fact_added_time(self.match_comments, self.dim_matches))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def staged(self, spark: SparkSession, root: str) -> "Warehouse":
        """Write the parsed pages (typed header plus event and comment arrays) under `root`; derive from them.

        Every table of the warehouse hangs off one JSON parse. Without a
        materialised stage, Spark would repeat the snapshot reduction and the
        parse in every branch of a plan that reads several tables; with it,
        the parse runs once and each branch reads only the Parquet columns it
        needs. Officials are picked after reading it back, so that only names
        are shuffled for them and not whole pages.
        """
        path = os.path.join(root, "parsed_pages")
        self.parsed_pages.write.mode("errorifexists").parquet(path)
        return Warehouse(self._current, {"parsed_pages": spark.read.parquet(path)})

    def publish(self, spark: SparkSession, root: str, names: tuple[str, ...] = STAGING + TABLES) -> "Warehouse":
        """Write staging, dimensions and facts (or the given `names`) as Parquet under `root`.

        Returns a warehouse over the written tables. The parsed header (with
        its event and comment arrays) is written first and the rest is
        derived from it, so the payload JSON is parsed once per build.
        """
        staged = self.staged(spark, root)
        out = {"parsed_pages": staged.parsed_pages}
        for name in names:
            path = os.path.join(root, name)
            staged.table(name).write.mode("errorifexists").parquet(path)
            out[name] = spark.read.parquet(path)
        built = Warehouse(self._current, out)
        built.published = ("parsed_pages",) + tuple(names)
        return built
