"""Live reports over the ingested feed results.

Each report is its own streaming query over the results table that the
ingest appends to, so reports can be added, restarted or replayed without
touching the ingest.  The cleaned athletes are a static table read from the
published clean layer; Spark broadcasts it while it is small and shuffles
both sides otherwise.

The results table withdraws a row when an earlier copy of its message turns up.
Row-by-row reports pass ``change`` on, and their readers leave withdrawn rows out.
Counts add ``change`` up: they are small tables, a row per hour or per group of
the report, kept whole in the stream's state, so nothing that comes late is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumkit import functions as X
from podiumkit import schemas
from podiumkit.operators.master import with_age_columns
from podiumkit.streaming.feed import LATE_AFTER_SECONDS

ENRICHED_COLUMNS = ["msg_id"] + schemas.MASTER.fieldNames()
# What tells which rows of a row-by-row report stand.
REVISION_COLUMNS = ["arrived_at", "change"]


def enrich(clean_feed: DataFrame, athletes_clean: DataFrame) -> DataFrame:
    """Each feed result joined to its athlete's physique and birth data, with age group and BMI.

    A left join on ``athlete_id`` exactly as the master table: NULL ids never
    match, k athlete rows give k rows, unmatched results are kept once.
    """
    side = athletes_clean.select("athlete_id", *schemas.MASTER_ATHLETE_COLUMNS)
    return with_age_columns(clean_feed.join(side, "athlete_id", "left")).select(*ENRICHED_COLUMNS, *REVISION_COLUMNS)


def unattributed(clean_feed: DataFrame, athletes_clean: DataFrame) -> DataFrame:
    """Feed results with no id or an id that no athlete has, with the raw id and name text."""
    known = (
        athletes_clean.select("athlete_id")
        .where(F.col("athlete_id").isNotNull())
        .distinct()
        .withColumn("known", F.lit(True))
    )
    reason = F.when(F.col("athlete_id").isNull(), F.lit("no id")).otherwise(F.lit("unknown id"))
    return (
        clean_feed.join(known, "athlete_id", "left")
        .filter(F.col("known").isNull())
        .select(
            "msg_id",
            "sent_at",
            F.col("raw_athlete_id").alias("athlete_id"),
            F.col("raw_as_name").alias("as_name"),
            reason.alias("reason"),
            *REVISION_COLUMNS,
        )
    )


def _count(counted: Column) -> Column:
    """Number of standing rows for which ``counted`` holds."""
    return F.sum(F.when(counted, F.col("change")).otherwise(0))


def _per_group(rows: DataFrame, keys: Sequence[str | Column], **figures: Column) -> DataFrame:
    """Figures of every group that still has a standing row."""
    standing = F.sum("change").alias("standing")
    counted = rows.groupBy(*keys).agg(standing, *(figure.cast("bigint").alias(name) for name, figure in figures.items()))
    return counted.filter("standing > 0").drop("standing")


def medals_per_hour(clean_feed: DataFrame) -> DataFrame:
    """Messages, medals and points per whole UTC hour of sending, with the hour's latest arrival."""
    hours = _per_group(
        clean_feed, [F.window("sent_at", "1 hour")],
        messages=F.sum("change"), medals=_count(F.col("medal").isNotNull()), points=F.sum(F.col("points") * F.col("change")),
        latest_arrival=F.unix_micros(F.max("arrived_at")),
    )
    return hours.select(F.col("window.start").alias("window_start"), "messages", "medals", "points", "latest_arrival")


def with_final_hours(hours: DataFrame) -> DataFrame:
    """Replaces the latest arrivals by ``final``: whether the hour can take no further message.

    An on-time message arrives at most an hour after it was sent.  So an hour is
    final once any message has arrived more than an hour after its end.  The
    clocks of senders play no part.
    """
    latest = hours.agg(F.max("latest_arrival")).scalar()
    closes = F.unix_micros("window_start") + F.lit((3600 + LATE_AFTER_SECONDS) * 1_000_000)
    return hours.select("window_start", "messages", "medals", "points", (closes < latest).alias("final"))


def podium_rate_by_discipline(enriched: DataFrame) -> DataFrame:
    """Podium rates per Games year, age group and discipline over the enriched feed."""
    rates = _per_group(
        enriched, ["games_year", "age_group", "discipline"],
        total_athletes=_count(F.col("athlete_id").isNotNull()), podium_appearances=_count(F.col("medal").isNotNull()),
    )
    return rates.withColumn("appearance_pct", X.percentage("podium_appearances", "total_athletes"))


def live_year_points(enriched: DataFrame) -> DataFrame:
    """Points per Games year and age group over the enriched feed."""
    return _per_group(enriched, ["games_year", "age_group"], total_points=F.sum(F.col("points") * F.col("change")))


def medal_breakdown_by_country(enriched: DataFrame) -> DataFrame:
    """Gold, silver and bronze counts per Games year and birth country over the enriched feed."""
    medals = {colour: _count(F.col("medal") == colour) for colour in ("gold", "silver", "bronze")}
    table = _per_group(enriched, ["games_year", "country"], **medals)
    return table.withColumn("total_medals", F.col("gold") + F.col("silver") + F.col("bronze"))


def combine_year_points(archive_points: DataFrame, live_points: DataFrame) -> DataFrame:
    """Archive totals plus live totals per Games year and age group."""
    both = archive_points.unionByName(live_points)
    return both.groupBy("games_year", "age_group").agg(F.sum("total_points").cast("bigint").alias("total_points"))


def deliveries_per_hour(feed: DataFrame) -> DataFrame:
    """Feed rows per UTC hour of landing."""
    return feed.groupBy(F.window("landed_at", "1 hour")).agg(F.count(F.lit(1)).alias("deliveries")).select(
        F.col("window.start").alias("hour_start"), "deliveries"
    )


def arrivals_per_hour(arrivals: DataFrame) -> DataFrame:
    """First arrivals of messages per UTC hour of arrival, with how many were late or early.

    ``arrivals`` holds the changes to messages (sent_at, arrived_at, change), on
    time and late alike.
    """
    delay = F.unix_micros("arrived_at") - F.unix_micros("sent_at")
    hours = _per_group(
        arrivals, [F.window("arrived_at", "1 hour")],
        messages=F.sum("change"), late_messages=_count(delay > F.lit(LATE_AFTER_SECONDS * 1_000_000)), early_messages=_count(delay < 0),
    )
    return hours.select(F.col("window.start").alias("hour_start"), "messages", "late_messages", "early_messages")


def feed_health(deliveries: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Deliveries and arrivals per hour side by side; redeliveries are deliveries that were not arrivals.

    Every arrival is one of the deliveries of its hour, so the hours of the
    deliveries cover all hours.
    """
    joined = deliveries.join(arrivals, "hour_start", "left")
    messages = F.coalesce("messages", F.lit(0))
    return joined.select(
        "hour_start",
        "deliveries",
        messages.alias("messages"),
        (F.col("deliveries") - messages).alias("redelivered"),
        F.coalesce("late_messages", F.lit(0)).alias("late_messages"),
        F.coalesce("early_messages", F.lit(0)).alias("early_messages"),
    )


def combine_medal_breakdown(archive: DataFrame, live_counts: DataFrame) -> DataFrame:
    """Archive and live gold, silver and bronze counts added per Games year and birth country."""
    both = archive.select("games_year", "country", "gold", "silver", "bronze").unionByName(
        live_counts.select("games_year", "country", "gold", "silver", "bronze")
    )
    out = both.groupBy("games_year", "country").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("gold", "silver", "bronze")]
    )
    return out.withColumn("total_medals", F.col("gold") + F.col("silver") + F.col("bronze"))
