"""Match and fact tables kept by season, of which a refresh replaces only the seasons that it touches.

Each run writes the seasons it derives under a folder of its own, and then an
index that says where every season now lies. Until the index is written,
readers see the tables as they were; a season that lost its last row leaves
nothing behind, as it would if partitions were overwritten in place.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Collection
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from silbato.functions.keys import surrogate_key
from silbato.plans import dimensions as dims, staging
from silbato.plans.warehouse import TABLES, Warehouse
from silbato.sources.log import LandingLog
from silbato.sources.schemas import RAW_SCHEMA
from silbato.sources.tables import read_raw
from silbato.workspace import complete_tables, new_version

BY_SEASON = tuple(name for name in TABLES if name == "dim_matches" or name.startswith("fact_"))
SHARED = ("dim_seasons", "dim_teams", "dim_referees")  # small, and derived from the headers of all pages
PLAYERS = "season_players"
UNKNOWN = "unknown"


def season_of_keys(pages: DataFrame) -> DataFrame:
    """(natural_key, season): the season whose tables hold all that a key's pages tell; the greatest if they differ."""
    return pages.groupBy("natural_key").agg(F.coalesce(F.max("season_code"), F.lit(UNKNOWN)).alias("season"))


class SeasonTables:
    """The tables under `root`. `included` names the batches of landings that they take account of."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        index = complete_tables(spark, os.path.join(root, "index")).get("index")
        rows = spark.read.parquet(index).collect() if index else []  # one for each season and batch
        self.versions = {r.name: r.version for r in rows if r.kind == "season"}
        self.included = {r.name for r in rows if r.kind == "batch"}
        self.latest = next((r.version for r in rows if r.kind == "shared"), None)

    @cached_property
    def _schemas(self) -> dict:
        empty = Warehouse.from_raw_log(self.spark.createDataFrame([], RAW_SCHEMA))
        return {name: empty.table(name).schema for name in BY_SEASON + SHARED} | {
            PLAYERS: empty.match_events.select("player_name").schema}

    def with_season(self, name: str) -> DataFrame:
        """A table kept by season, with the column `season`."""
        schema, places = StructType([*self._schemas[name], StructField("season", StringType())]), {}
        for season, version in self.versions.items():
            places.setdefault(version, []).append(season)
        parts = [self.spark.read.schema(schema).parquet(os.path.join(self.root, version, name))
                 .where(F.col("season").isin(seasons)) for version, seasons in places.items()]
        return reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], schema))

    def warehouse(self) -> Warehouse:
        """All dimensions and facts, for reports."""
        shared = {n: self.spark.read.schema(self._schemas[n]).parquet(os.path.join(self.root, self.latest, n)) for n in SHARED}
        players = self.with_season(PLAYERS).drop("season")
        return Warehouse(tables=shared | {n: self.with_season(n).drop("season") for n in BY_SEASON} | {
            "dim_players": dims.dim_players(players)})

    def affected(self, pages: DataFrame, landed: DataFrame) -> list[str]:
        """Seasons that change if `pages` take the place of those before and the keys in `landed` were landed again.

        These are the seasons that the keys were in or are in now, and those in
        which a team plays or is named whose row in the team dimension changes.
        """
        keys, of_key = landed.select("natural_key").distinct(), season_of_keys(pages)
        before = self.with_season("dim_matches").select(F.col("slug").alias("natural_key"), "season").join(keys, "natural_key", "left_semi")
        found = before.select("season").unionByName(of_key.join(keys, "natural_key", "left_semi").select("season"))
        old, new = self.warehouse().dim_teams, dims.dim_teams(pages)
        teams = old.exceptAll(new).unionByName(new.exceptAll(old)).select("source_id").distinct()
        if not teams.isEmpty():
            named = F.array_distinct(F.concat(F.array("home_source_id", "away_source_id"), F.col("teams.team_source_id")))
            of_team = (pages.withColumn("teams", staging.typed_events("events", ("team_source_id",)))
                       .select("natural_key", F.explode(named).alias("source_id")).join(teams, "source_id", "left_semi"))
            found = found.unionByName(of_key.join(of_team.select("natural_key"), "natural_key", "left_semi").select("season"))
        return sorted(r.season for r in found.distinct().collect())

    def follow(self, log: LandingLog, before: DataFrame, pages: Callable[[], DataFrame]) -> None:
        """Bring the tables up to `log`, deriving only the seasons that its new landings touch.

        `before` are the parsed pages of the log's starting table, from which
        the first call derives every season; `pages` gives those of the log as
        it is now, and is called only if there are new landings.
        """
        if not self.latest:
            self.replace(before)
        new = {os.path.basename(path): path for path in log.segments if os.path.basename(path) not in self.included}
        if new:
            now = pages()
            self.replace(now, self.affected(now, read_raw(self.spark, *new.values())), list(new))

    def replace(self, pages: DataFrame, seasons: Collection[str] | None = None, batches: Collection[str] = ()) -> None:
        """Derive the tables of the given seasons (None: all) from the parsed pages and put them in place of those before."""
        version, of_key = new_version(), season_of_keys(pages)
        if seasons is not None:
            of_key = of_key.where(F.col("season").isin(list(seasons)))
        own = pages.join(of_key.select("natural_key"), "natural_key", "left_semi")
        path = lambda name: os.path.join(self.root, version, name)
        whole = Warehouse(tables={"parsed_pages": pages})
        for name in SHARED:
            whole.table(name).write.parquet(path(name))
        derived = Warehouse(tables={"parsed_pages": own, "dim_teams": self.spark.read.schema(self._schemas["dim_teams"]).parquet(path("dim_teams"))})
        of_match = of_key.select(surrogate_key("natural_key").alias("match_id"), "season")
        for name in BY_SEASON:
            derived.table(name).join(of_match, "match_id").write.partitionBy("season").parquet(path(name))
        players = derived.match_events.select("natural_key", "player_name").distinct().join(of_key, "natural_key")
        players.select("player_name", "season").distinct().write.partitionBy("season").parquet(path(PLAYERS))
        now = [r.season for r in of_key.select("season").distinct().collect()]
        kept = {} if seasons is None else {s: v for s, v in self.versions.items() if s not in seasons}
        rows = [("season", s, v) for s, v in (kept | dict.fromkeys(now, version)).items()]
        rows += [("shared", "", version), *(("batch", b, version) for b in self.included | set(batches))]
        (self.spark.createDataFrame(rows, "kind string, name string, version string").coalesce(1)
         .write.parquet(os.path.join(self.root, "index", version, "index")))
        self.__init__(self.spark, self.root)
