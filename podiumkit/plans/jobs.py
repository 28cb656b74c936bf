"""Runnable jobs: each takes a session and the folder holding the raw tables.

The folder holds ``athlete_bios.parquet``, ``event_results.parquet`` and
``result_feed.parquet``.  Every job reads the whole tables with declared
schemas and returns a DataFrame.  The cleaning, master and report jobs also
publish their table into its layer (clean, quarantine or transformed) under
a stable root for the data folder, inside the shared ``spark.checkpoint.dir``,
replacing the earlier output; they return the rows read back.  The CSV
export and the year-partitioned master use the same root; the remaining
jobs that write use a fresh folder there for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumkit import schemas
from podiumkit.operators import analytics, columns, identity, master, models, quality, reports, teams
from podiumkit.operators.cleaning import clean_athletes as _clean_athletes
from podiumkit.operators.cleaning import clean_results as _clean_results
from podiumkit.operators.cleaning import quarantine_athletes as _quarantine_athletes
from podiumkit.operators.cleaning import valid_ids as _valid_ids
from podiumkit.plans import pipeline
from podiumkit.session import layers_root, run_folder
from podiumkit.sources import files

BIOS, RESULTS, FEED = "athlete_bios", "event_results", "result_feed"

# The cleaned athlete columns that the reports use.
KEPT_ATHLETE_COLUMNS = (
    "athlete_id", "name", "sex", "noc", "height_cm", "weight_kg", "born_date", "death_date",
    "born_year", "death_year", "city", "region", "country",
)
# Biography text that the cleaning has parsed, or never uses.
DROPPED_BIO_COLUMNS = (
    "roles", "full_name", "used_name", "born", "died", "measurements", "affiliations",
    "nick_petnames", "titles", "other_names", "nationality", "original_name", "name_order",
)


def bios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw biographies of a data folder."""
    return files.read_athlete_bios(spark, files.table_path(data_dir, BIOS))


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw results of a data folder."""
    return files.read_event_results(spark, files.table_path(data_dir, RESULTS))


def athletes_clean_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned athletes of a data folder, not published."""
    return _clean_athletes(bios(spark, data_dir))


def results_clean_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned results of a data folder, not published."""
    return _clean_results(results(spark, data_dir))


def master_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table of a data folder, not published."""
    return master.build_master(results_clean_of(spark, data_dir), athletes_clean_of(spark, data_dir))


def master_of_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """The master rows of one Games year.

    A Games year is the first four digits of the Games text, so its rows
    all contain those digits; that weaker condition reaches the Parquet scan
    as a pushed filter and skips row groups of other years before any
    parsing, while the exact year test still decides.
    """
    raw = results(spark, data_dir).filter(F.col("games").contains(str(year)))
    table = master.build_master(_clean_results(raw), athletes_clean_of(spark, data_dir))
    return reports.for_year(table, year)


def published(spark: SparkSession, data_dir: str, layer: str, name: str, df: DataFrame) -> DataFrame:
    """Writes a table into its layer under the data folder's layer root and reads it back."""
    path = pipeline.layer_path(layers_root(spark, data_dir), layer, name)
    files.write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def stored_report(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Writes a report to a fresh folder and reads it back, for jobs that use it more than once."""
    path = f"{run_folder(spark, name)}/report"
    files.write_parquet(df, path)
    return files.read_parquet(spark, path, df.schema)


def podium_by_country_of_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Podium rates by country and age group of one Games year, stored."""
    return stored_report(spark, "podium_of_year", reports.podium_rate_by_country(master_of_year(spark, data_dir, year)))


# Cleaning and the master table.


def clean_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed athletes from biographies with a valid id, published with the quarantined rest."""
    raw = bios(spark, data_dir)
    published(spark, data_dir, pipeline.QUARANTINE, "athletes_quarantine", _quarantine_athletes(raw))
    return published(spark, data_dir, pipeline.CLEAN, "athletes_clean", _clean_athletes(raw))


def quarantine_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biographies set aside for a missing or malformed id, published unchanged."""
    return published(spark, data_dir, pipeline.QUARANTINE, "athletes_quarantine", _quarantine_athletes(bios(spark, data_dir)))


def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed results, one per raw row, published to the clean layer."""
    return published(spark, data_dir, pipeline.CLEAN, "results_clean", results_clean_of(spark, data_dir))


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result with its athlete's physique, birth data, age, age group and BMI, published."""
    return published(spark, data_dir, pipeline.TRANSFORMED, "master", master_of(spark, data_dir))


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return published(spark, data_dir, pipeline.TRANSFORMED, name, pipeline.REPORTS[name](master_of(spark, data_dir)))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results with all athlete attributes, known athletes only."""
    return master.join_inner(results_clean_of(spark, data_dir), athletes_clean_of(spark, data_dir))


def orphan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results that no athlete claims, with the reason."""
    return master.orphan_results(results_clean_of(spark, data_dir), athletes_clean_of(spark, data_dir))


def gender_sex_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose event gender contradicts the athlete's recorded sex."""
    return master.gender_sex_mismatch(results_clean_of(spark, data_dir), athletes_clean_of(spark, data_dir))


# Reports.


def year_total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal points per Games year and age group, published to the transformed layer."""
    return _report(spark, data_dir, "year_total_points")


def podium_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, medals and medal percentage per Games year and age group, published."""
    return _report(spark, data_dir, "podium_rate_by_age")


def podium_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same per Games year, birth country and age group, published."""
    return _report(spark, data_dir, "podium_rate_by_country")


def podium_rate_by_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same per Games year, age group and discipline, published."""
    return _report(spark, data_dir, "podium_rate_by_discipline")


def physical_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height and weight means and deviations per year, discipline and flag, published."""
    return _report(spark, data_dir, "physical_stats")


def medals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal appearances per birth country at the 2022 Games."""
    return reports.medals_by_country(master_of_year(spark, data_dir, 2022), 2022)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten birth countries with most medal appearances at the 2022 Games."""
    return reports.top_countries(master_of_year(spark, data_dir, 2022), 2022, 10)


def top_country_medal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medals by age group of the ten leading countries of 2022."""
    return reports.top_country_medal_matrix(podium_by_country_of_year(spark, data_dir, 2022), 10)


def sorted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points report numbered in reading order."""
    return reports.sorted_report(
        stored_report(spark, "sorted_report", reports.year_total_points(master_of(spark, data_dir)))
    )


def medal_breakdown_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold, silver and bronze counts per Games year and birth country."""
    return reports.medal_breakdown_by_country(master_of(spark, data_dir))


def country_points_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal points and medal-winning entries per Games year and birth country."""
    return reports.country_points_by_year(master_of(spark, data_dir))


# Analytics.


def games_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, distinct athlete ids and medal appearances per Games year and season."""
    return analytics.games_participation(results_clean_of(spark, data_dir))


def approx_distinct_athletes_by_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct athlete ids per Games year and season."""
    return analytics.approx_distinct_athletes_by_games(results_clean_of(spark, data_dir))


def event_programme_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events, entries and gendered entries per Games year, season and discipline."""
    return analytics.event_programme_size(results_clean_of(spark, data_dir))


def athlete_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, medals, points, Games span and disciplines per athlete id."""
    return analytics.athlete_career_summary(results_clean_of(spark, data_dir), athletes_clean_of(spark, data_dir))


def medal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive Games with a medal per athlete."""
    return analytics.medal_streaks(results_clean_of(spark, data_dir))


def age_trend_by_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median age at the Games per discipline and decade."""
    return analytics.age_trend_by_discipline(master_of(spark, data_dir))


def age_stats_by_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youngest, oldest and mean age at the Games per season and discipline."""
    return analytics.age_stats_by_discipline(master_of(spark, data_dir))


def bmi_stats_by_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean BMI of medalists and non-medalists per discipline."""
    return analytics.bmi_stats_by_discipline(master_of(spark, data_dir))


def lifespan_by_birth_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifespan of deceased athletes by decade of birth."""
    return analytics.lifespan_by_birth_decade(athletes_clean_of(spark, data_dir))


def approx_height_quantiles_by_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th height percentiles per discipline."""
    return analytics.approx_height_quantiles_by_discipline(master_of(spark, data_dir))


def approx_median_age_by_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median age at the Games per Games year and season."""
    return analytics.approx_median_age_by_games(master_of(spark, data_dir))


def athletes_by_birth_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes with an entry, entries, medal-winning entries and Games span per birth country."""
    return analytics.athletes_by_birth_country(master_of(spark, data_dir))


def athlete_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many athletes of each debut Games come back to each later one of the season."""
    return analytics.athlete_retention(results_clean_of(spark, data_dir))


def country_medals_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medals per Games year and birth country beside those its disciplines and ages lead one to expect."""
    return analytics.country_medals_vs_expected(master_of(spark, data_dir))


def team_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medals and rank of each competing team per Games, a team event's medal counting once."""
    return teams.team_medal_table(results(spark, data_dir))


def medal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast medals of each team at the next Games, back-tested on every past edition."""
    return teams.medal_forecast(stored_report(spark, "medal_table", team_medal_table(spark, data_dir)))


def club_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, medalists, medals and points of every club named in the biographies."""
    return teams.club_medal_table(bios(spark, data_dir), results_clean_of(spark, data_dir))


def feed_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, first arrivals, redeliveries, late and early arrivals per hour of landing."""
    return analytics.feed_health_by_hour(files.read_result_feed(spark, files.table_path(data_dir, FEED)))


def athlete_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids linked through a shared lower-cased name and birth year, chained into clusters."""
    return identity.athlete_identity_clusters(athletes_clean_of(spark, data_dir))


def medalist_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every master row scored with its fitted chance of a medal."""
    return models.medalist_classifier(master_of(spark, data_dir))


def impute_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned athletes with missing height and weight estimated."""
    return models.impute_measurements(athletes_clean_of(spark, data_dir))


# Audits, profiles and previews.


def select_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight biography columns that the cleaning uses."""
    return columns.select_athletes(bios(spark, data_dir))


def audit_born_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biographies whose birth text does not start with a full date."""
    return quality.audit_born_format(bios(spark, data_dir))


def audit_games_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results whose Games text holds no year followed by two words."""
    return quality.audit_games_format(results(spark, data_dir))


def audit_unknown_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows without an age at the Games."""
    return quality.unknown_age(master_of(spark, data_dir))


def audit_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athlete ids whose birth and death years contradict each other or their results."""
    return quality.audit_chronology(athletes_clean_of(spark, data_dir), results_clean_of(spark, data_dir))


def count_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biographies whose used name holds the bullet separator."""
    return quality.count_matching(bios(spark, data_dir), "used_name", "•", "bullet_names")


def age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youngest and oldest age at the Games over the master table."""
    return quality.value_range(master_of(spark, data_dir), "age", "min_age", "max_age")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and non-null count of every cleaned result column."""
    return quality.profile(results_clean_of(spark, data_dir))


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 cleaned results under an order by every column."""
    return quality.first_rows(results_clean_of(spark, data_dir), 20)


def last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 10 rows of the physique report in key order."""
    stats = reports.physical_stats(master_of(spark, data_dir))
    return quality.last_rows(stats, 10, ["games_year", "discipline", "performance_result"])


def duplicate_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw result rows that occur more than once, with their number of copies."""
    return quality.duplicate_rows(results(spark, data_dir), "copies")


def duplicate_athlete_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athlete ids listed in more than one cleaned biography."""
    return quality.duplicate_athlete_ids(athletes_clean_of(spark, data_dir))


def results_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values present and parsed per typed result field."""
    return quality.results_quality_summary(results(spark, data_dir))


def athletes_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values present and parsed per typed athlete field, valid ids only."""
    return quality.athletes_quality_summary(bios(spark, data_dir))


# Sources, sinks and projections.


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw results read from Parquet with the declared all-string schema."""
    return results(spark, data_dir)


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned results written as Parquet, replacing earlier output, and read back."""
    path = f"{run_folder(spark, 'sink_parquet')}/results_clean"
    files.write_parquet(results_clean_of(spark, data_dir), path)
    return files.read_parquet(spark, path, schemas.RESULTS_CLEAN)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned results written as CSV with a header row, and read back with their schema."""
    path = f"{run_folder(spark, 'sink_csv')}/results_clean"
    files.write_csv(results_clean_of(spark, data_dir), path)
    return files.read_csv(spark, path, schemas.RESULTS_CLEAN)


def select_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight raw result columns."""
    return columns.select_results(results(spark, data_dir))


def keep_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned athletes kept to the thirteen columns the reports use, in order."""
    return columns.keep_columns(athletes_clean_of(spark, data_dir), KEPT_ATHLETE_COLUMNS)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw biographies without the text columns that the cleaning has parsed or never uses."""
    return columns.drop_columns(bios(spark, data_dir), DROPPED_BIO_COLUMNS)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw results under their original spreadsheet headers."""
    return columns.with_original_headers(results(spark, data_dir), schemas.RESULT_HEADERS)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw results with the id as a 64-bit integer and the position as an integer; other text kept."""
    return columns.coerce_types(results(spark, data_dir), {"athlete_id": "bigint", "pos": "int"})


def valid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw biographies whose id is a valid integer, all columns unchanged."""
    return _valid_ids(bios(spark, data_dir))


def filter_games_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows of the 2022 Games."""
    return master_of_year(spark, data_dir, 2022)


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned result with its athlete's height, weight, birth and death years and country."""
    return master.join_athletes(
        results_clean_of(spark, data_dir), athletes_clean_of(spark, data_dir), "left", schemas.MASTER_ATHLETE_COLUMNS
    )


def join_semi_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2022 podium rates by country and age group of the ten leading countries only."""
    podium = podium_by_country_of_year(spark, data_dir, 2022)
    return reports.restrict_to(podium, reports.leading_countries(podium, 10), "country")


def pivot_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country by age-group matrix of 2022 medal appearances, every age group a column."""
    podium = reports.podium_rate_by_country(master_of_year(spark, data_dir, 2022))
    return reports.pivot_medals(podium.filter(podium["country"].isNotNull()))


# Publishing.


def publish_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the clean layer alone (cleaned athletes and results); returns rows per table."""
    root = layers_root(spark, data_dir)
    tables = {"athletes_clean": athletes_clean_of(spark, data_dir), "results_clean": results_clean_of(spark, data_dir)}
    pipeline.publish(tables, root, pipeline.CLEAN)
    return pipeline.published_counts(spark, root, [(pipeline.CLEAN, name) for name in tables])


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run into the data folder's layer root; returns rows per published table."""
    root = layers_root(spark, data_dir)
    return pipeline.run_pipeline(spark, bios(spark, data_dir), results(spark, data_dir), root)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the batch run, then checks that its layers reconcile."""
    raw_bios, raw_results = bios(spark, data_dir), results(spark, data_dir)
    root = run_folder(spark, "reconcile_layers")
    pipeline.run_pipeline(spark, raw_bios, raw_results, root)
    return pipeline.reconcile_layers(spark, root, raw_bios, raw_results)


def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV exports of the clean tables and three reports, replacing earlier exports; rows per folder."""
    root = f"{layers_root(spark, data_dir)}/export"
    return pipeline.export_reports_csv(spark, bios(spark, data_dir), results(spark, data_dir), root)


def publish_master_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table published with a folder per Games year, replacing earlier output, read back."""
    path = pipeline.layer_path(layers_root(spark, data_dir), pipeline.TRANSFORMED, "master_by_year")
    return pipeline.publish_master_partitioned(spark, master_of(spark, data_dir), path)


def master_from_clean_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the clean layer, then runs the stored master query over it."""
    root = run_folder(spark, "master_from_clean_views")
    pipeline.publish(
        {"athletes_clean": athletes_clean_of(spark, data_dir), "results_clean": results_clean_of(spark, data_dir)},
        root,
        pipeline.CLEAN,
    )
    return pipeline.master_from_clean_views(spark, root)
