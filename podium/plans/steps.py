"""Intermediate tables of the main jobs, for tracing a result back to its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_json

from podium.coding import contests, events, practice, ratings, reports, users
from podium.coding.data import Archive
from podium.functions import records, scoring
from podium.games import awards, data, jobs, rankings
from podium.games.data import Games
from podium.operators import nesting
from podium.operators.ranking import filter_to_extreme
from podium.rules import REPORTED_COUNTRIES
from podium.sources import text_logs
from podium.sources.scratch import materialize, new_output_path, new_scratch_path
from podium.sources.tables import read_table


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "platform_log")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the medals table to CSV and read it back."""
    csv_path = jobs.export_csv(spark, data_dir, new_scratch_path(spark), ["medals"])
    return jobs.read_games_csv(spark, csv_path, multiline=True).open_table("medals")


def upper_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coaches with all string columns uppercased for joining."""
    return Games.load(spark, data_dir).coaches


def union_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yearly athlete tables, adding a year column."""
    return data.union_editions(Games.load(spark, data_dir).editions)


def filter_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter medals to the Games editions that are scored."""
    return awards.filter_eligible_medals(Games.load(spark, data_dir))


def filter_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter entries to the countries in the coach report."""
    return awards.filter_entries_by_country(
        Games.load(spark, data_dir), REPORTED_COUNTRIES
    )


def medal_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each medal with its gold, silver and bronze flags and its score."""
    return awards.score_medals(Games.load(spark, data_dir))


def athlete_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join athlete entries to their medals."""
    return awards.build_awards(Games.load(spark, data_dir))


def coach_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the awards attributed to each coach by sport and athlete country."""
    games = Games.load(spark, data_dir)
    return awards.attribute_awards_to_coaches(
        awards.get_awarded_entries(games), games.coaches
    )


def athlete_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's total score and medal counts."""
    return awards.compute_athlete_totals(Games.load(spark, data_dir))


def coach_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coach's total score and medal counts by athlete country."""
    games = Games.load(spark, data_dir)
    return awards.compute_coach_totals(awards.get_awarded_entries(games), games.coaches)


def rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank athletes within each sport."""
    return rankings.rank_within_sport(athlete_totals(spark, data_dir))


def medal_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank athletes across all sports."""
    return rankings.rank_overall(athlete_totals(spark, data_dir))


def top_one_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top coach for each country."""
    return rankings.select_top_k_coaches(coach_totals(spark, data_dir), 1)


def top_k_per_group(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` athletes in each sport."""
    return rankings.select_top_k_athletes(athlete_totals(spark, data_dir), k)


def ordered_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the names of each sport's top five athletes into a JSON array, ordered by rank."""
    names = to_json(nesting.ordered_list("name", ["rank"])).alias("names")
    return top_k_per_group(spark, data_dir).groupBy("sport").agg(names)


def ranking_report(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write the ranking report and return its athlete and coach name lists as JSON."""
    ranking_lists = jobs.build_ranking_lists(Games.load(spark, data_dir))
    report = jobs.write_ranking_report(
        ranking_lists, output or new_output_path(spark, "medal-report")
    )
    return report.select(*(to_json(name).alias(name) for name in report.columns))


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as text and read it back with line numbers."""
    path = new_scratch_path(spark)
    text_logs.write_text_log(_read_log(spark, data_dir), path)
    return text_logs.number_lines(text_logs.text_lines(spark.read, path))


def until_eof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines before the EOF marker."""
    return events.truncate_at_eof(_read_log(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's tag, token count and trimmed text."""
    return events.summarize_tokens(
        events.tokenize_log(_read_log(spark, data_dir))
    ).drop("line")


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the router's JSON messages without publishing them."""
    return events.route_to_topics(_read_log(spark, data_dir)).withColumn(
        "payload", expr("string(payload)")
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's tag, token count and text, or nulls if it is malformed."""
    messages = events.decode_messages(read_table(spark, data_dir, "topic_messages"))
    return events.summarize_tokens(messages).drop("payload")


def problem_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all practice submissions in the log into typed columns."""
    return events.parse_events(_read_log(spark, data_dir), records.PROBLEM)


def competition_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all contest submissions in the log into typed columns."""
    return events.parse_events(_read_log(spark, data_dir), records.COMPETITION)


def solution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all solution posts in the log into typed columns."""
    return events.parse_events(_read_log(spark, data_dir), records.SOLUTION)


def _build_report_lines(log_df: DataFrame, report: reports.Report) -> DataFrame:
    totals = materialize(
        report.totals(events.tokenize_log(events.truncate_at_eof(log_df)))
    )
    return report.documents(report.results(totals))


def json_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the practice report from the log as JSON."""
    return _build_report_lines(_read_log(spark, data_dir), reports.PracticeReport())


def nested_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contest report from the log as JSON lines of `{competition: {user: points}}`."""
    return _build_report_lines(_read_log(spark, data_dir), reports.CompetitionReport())


def union_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the practice and contest submissions."""
    return Archive.load(spark, data_dir).submissions


def speed_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contest submission's runtime, time taken and resulting speed bonus."""
    bonus = scoring.speed_bonus().alias("bonus")
    return Archive.load(spark, data_dir).contests.select(
        "seq", "runtime", "time_taken", bonus
    )


def rating_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating change for each submission."""
    deltas_df = ratings.compute_rating_deltas(union_submissions(spark, data_dir))
    return deltas_df.select("kind", "seq", "user_id", "delta")


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and passed practice submissions by language."""
    return practice.language_counts(Archive.load(spark, data_dir).practice)


def competition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each participant's total points, before and after rounding down."""
    return contests.compute_competition_totals(Archive.load(spark, data_dir).contests)


def upvote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the upvotes for each contributor."""
    return users.compute_upvote_totals(Archive.load(spark, data_dir).posts)


def max_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users tied for the highest rating."""
    ratings_df = ratings.compute_user_ratings(
        union_submissions(spark, data_dir)
    ).select("user_id", "rating")
    return filter_to_extreme(materialize(ratings_df), F.max, "rating")


def min_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contributors tied for the fewest upvotes."""
    return filter_to_extreme(upvote_totals(spark, data_dir), F.min, "upvotes")
