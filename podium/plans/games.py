"""Queries over the athlete, coach and medal tables."""

from pyspark.sql import DataFrame, SparkSession

from podium.concurrency import run_concurrently
from podium.games import audits, jobs, networks, persons, rankings, summaries
from podium.games.data import Games
from podium.sources.csv_files import infer_types, read_csv_text
from podium.sources.schemas import ATHLETE_TABLES
from podium.sources.scratch import new_output_path, new_scratch_path


def medal_rankings_job(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Export the five tables to CSV and write the ranking report from the exported files."""
    csv_paths = jobs.export_csv(spark, data_dir, new_scratch_path(spark))
    output = output or new_output_path(spark, "medal-report")
    return jobs.run_medal_rankings(spark, **csv_paths, output=output, multiline=True)


def load_athlete_editions(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Export the yearly athlete tables to CSV and load them into a single table."""
    csv_paths = jobs.export_csv(
        spark, data_dir, new_scratch_path(spark), ATHLETE_TABLES.values()
    )
    paths_by_year = {year: csv_paths[name] for year, name in ATHLETE_TABLES.items()}
    output = output or new_output_path(spark, "editions")
    return jobs.load_editions(spark, paths_by_year, output, multiline=True)


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five tables to CSV and infer column types from the raw strings."""
    csv_paths = jobs.export_csv(spark, data_dir, new_scratch_path(spark), spellings={})
    raw_dfs = run_concurrently(
        spark, lambda path: read_csv_text(spark, path, True), csv_paths.values()
    )
    return infer_types(dict(zip(csv_paths, raw_dfs)))


def load_inferred_csv_job(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Export the five tables to CSV, load them with inferred schemas and profile the result."""
    csv_paths = jobs.export_csv(spark, data_dir, new_scratch_path(spark), spellings={})
    output = output or new_output_path(spark, "inferred-tables")
    return jobs.load_with_inferred_schema(
        spark, **csv_paths, output=output, multiline=True
    )


def resolve_athletes_job(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Run entity resolution on athlete IDs and write medal points per ID and per person."""
    output = output or new_output_path(spark, "persons")
    return persons.resolve_athletes(Games.load(spark, data_dir), output)


def medal_sql_views(
    spark: SparkSession, data_dir: str, statement: str = summaries.SPORT_SUMMARY_SQL
) -> DataFrame:
    """Run SQL (a sport summary by default) on the athletes, coaches, medals and awards views."""
    return summaries.run_sql(Games.load(spark, data_dir), statement)


def scored_awards(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write the awards fact table with score, medal flags, athlete, host and coach."""
    return jobs.write_awards(
        Games.load(spark, data_dir), output or new_output_path(spark, "awards")
    )


def merge_new_games(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write athlete totals for the earlier Games, then incrementally merge the latest Games."""
    games = Games.load(spark, data_dir)
    output = output or new_output_path(spark, "athlete-totals")
    *earlier_years, latest_year = games.years
    jobs.merge_games(games.only(*earlier_years), output)
    return jobs.merge_games(games.only(latest_year), output)


def best_athlete_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top athlete in each sport, with medals weighted by year."""
    return rankings.find_best_athlete_per_sport(Games.load(spark, data_dir))


def top_coaches_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five coaches per athlete country for China, India and the USA."""
    return rankings.find_top_coaches_per_country(Games.load(spark, data_dir))


def athlete_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all medallists within their sport and overall."""
    return rankings.athlete_rankings(Games.load(spark, data_dir))


def coach_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coaches by their athletes' awards, partitioned by athlete country."""
    return rankings.coach_rankings(Games.load(spark, data_dir))


def country_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country medal table for each Games."""
    return rankings.build_country_medal_table(Games.load(spark, data_dir))


def medal_weight_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sport's top athlete when one year's medal weights are applied to all years."""
    return rankings.compare_medal_weight_scenarios(Games.load(spark, data_dir))


def medal_points_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate medal points by country, sport and Games, with all subtotals."""
    return summaries.build_medal_points_cube(Games.load(spark, data_dir))


def event_medallists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the medallists for each event and flag events with unexpected medal counts."""
    return summaries.list_event_medallists(Games.load(spark, data_dir))


def athlete_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's score progression across Games and flag coach changes."""
    return summaries.athlete_progress(Games.load(spark, data_dir))


def coach_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coach's entry-to-medal conversion rate alongside the sport's overall rate."""
    return summaries.compute_coach_conversion_rates(Games.load(spark, data_dir))


def unmatched_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find medals excluded from the rankings because they have no matching entry."""
    return audits.unmatched_medals(Games.load(spark, data_dir))


def coach_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coach IDs on entries that join to zero or multiple coach rows."""
    return audits.coach_link_audit(Games.load(spark, data_dir))


def duplicate_award_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results counted more than once because of duplicate entry or medal rows."""
    return audits.audit_duplicate_awards(Games.load(spark, data_dir))


def athlete_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find athlete IDs with multiple name spellings."""
    return audits.find_athlete_name_conflicts(Games.load(spark, data_dir))


def athlete_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of athlete IDs that likely refer to the same person."""
    return audits.find_athlete_duplicate_candidates(Games.load(spark, data_dir))


def padded_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels with leading or trailing spaces, which fail to match in joins and filters."""
    return audits.audit_padded_labels(Games.load(spark, data_dir))


def training_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the athlete-coach graph."""
    return networks.find_training_groups(Games.load(spark, data_dir))


def coach_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coaches by PageRank on the graph of athlete transfers between coaches."""
    return networks.compute_coach_transfer_pagerank(Games.load(spark, data_dir))
