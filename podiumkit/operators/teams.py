"""Medals of teams and clubs: the official medal table, its forecast, and the clubs behind the medals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podiumkit import functions as X
from podiumkit.functions import patterns as P
from podiumkit.operators.cleaning import valid_ids

YEARS_BETWEEN_GAMES = 4
# The size of the next Games is judged by this many past ones.
USUAL_SIZE_GAMES = 3


def team_medal_table(results: DataFrame) -> DataFrame:
    """Gold, silver and bronze medals and the rank of each competing team per Games, from raw results.

    A medal is one (team, event, colour) at one Games, so the members of a team,
    or a repeated row, count once.  Teams rank by gold, then silver, then bronze,
    and share a rank when equal in all three.  Results without a team are left
    out; an unknown year or season forms groups of its own.
    """
    medals = (
        results.filter("noc IS NOT NULL")
        .select(
            X.games_year("games").alias("games_year"), X.season("games").alias("season"), "noc", "discipline", "event",
            X.normalize_medal("medal").alias("medal"),
        )
        .filter(F.col("medal").isin(*P.MEDAL_POINTS)).distinct()
    )
    colours = [F.count_if(F.col("medal") == colour).alias(colour) for colour in P.MEDAL_POINTS]
    table = medals.groupBy("games_year", "season", "noc").agg(*colours, F.count(F.lit(1)).alias("total_medals"))
    ahead = Window.partitionBy("games_year", "season").orderBy(*(F.desc(colour) for colour in P.MEDAL_POINTS))
    return table.withColumn("rank", F.rank().over(ahead))


def medal_forecast(medal_table: DataFrame) -> DataFrame:
    """Medals that each team is expected to win at every Games but a season's first, and at the next one.

    The forecast is the team's share of all medals won so far, at Games of the
    usual size: the median number of medals of the last three.  One edition of
    unusual size so neither inflates the next forecast nor a team's strength.  Only
    earlier editions are used, so past forecasts are an honest test of the next.
    ``actual_medals`` is NULL for the next Games.  The tables involved have a row
    per team and Games, whatever the number of results.
    """
    won = medal_table.filter("games_year IS NOT NULL AND season IS NOT NULL").select("season", "games_year", "noc", "total_medals")
    held = won.groupBy("season", "games_year").agg(F.sum("total_medals").alias("size"))
    coming = held.groupBy("season").agg((F.max("games_year") + YEARS_BETWEEN_GAMES).alias("games_year"), F.lit(None).cast("bigint").alias("size"))
    order = Window.partitionBy("season").orderBy("games_year")
    recent = F.array_sort(F.collect_list("size").over(order.rowsBetween(-USUAL_SIZE_GAMES, -1)))
    middle = lambda sizes: (F.get(sizes, F.floor((F.size(sizes) - 1) / 2)) + F.get(sizes, F.floor(F.size(sizes) / 2))) / 2
    editions = held.unionByName(coming).select(
        "season", "games_year", F.col("size").isNotNull().alias("held"), middle(recent).alias("usual_size"),
        F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("all_medals"),
    )
    teams = won.select("season", "noc").distinct()
    # A row per team and edition, with zeros where it won nothing.
    grid = editions.join(teams, "season").join(won, ["season", "games_year", "noc"], "left").withColumn(
        "medals", F.coalesce("total_medals", F.lit(0))
    )
    earlier = Window.partitionBy("season", "noc").orderBy("games_year").rowsBetween(Window.unboundedPreceding, -1)
    return grid.withColumn("own_medals", F.sum("medals").over(earlier)).filter("own_medals > 0").select(
        "games_year", "season", "noc", (F.col("own_medals") / F.col("all_medals") * F.col("usual_size")).alias("predicted_medals"),
        F.when(F.col("held"), F.col("medals")).alias("actual_medals"),
    )


def club_medal_table(bios: DataFrame, results_clean: DataFrame) -> DataFrame:
    """Members, medalists, medals and points of every club named in the biographies.

    An athlete id belongs to every club that one of its biographies names, once
    each, and its medals count for all of them.  Results are summed up per id
    before they meet the clubs, so an id with very many results moves as one row.
    """
    items = F.explode(F.transform(F.split("affiliations", " / "), lambda item: F.trim(item))).alias("club")
    members = valid_ids(bios).select(X.athlete_id("athlete_id").alias("athlete_id"), items).filter("club != ''").distinct()
    won = results_clean.filter("athlete_id IS NOT NULL AND points > 0").groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("medals"), F.sum("points").alias("points")
    )
    return members.join(won, "athlete_id", "left").groupBy("club").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("medals").alias("medalists"),
        F.coalesce(F.sum("medals"), F.lit(0)).alias("medals"),
        F.coalesce(F.sum("points"), F.lit(0)).alias("total_points"),
    )
