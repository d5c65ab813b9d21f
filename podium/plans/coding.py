"""Batch queries over the coding platform's archive."""

from pyspark.sql import DataFrame, SparkSession

from podium.coding import (
    audits,
    contests,
    estimates,
    merges,
    moderation,
    practice,
    ratings,
    users,
)
from podium.coding.data import Archive
from podium.sources.schemas import SEASON_TABLES
from podium.sources.scratch import new_output_path
from podium.sources.stored import StoredTable
from podium.sources.streams import split_by_arrival
from podium.sources.tables import read_table


def most_used_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the languages with the most practice submissions."""
    counts_df = practice.language_counts(Archive.load(spark, data_dir).practice)
    return practice.most_used_language(counts_df).drop("passed")


def most_difficult_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories with the lowest practice pass rate."""
    counts_df = practice.category_counts(Archive.load(spark, data_dir).practice)
    return practice.most_difficult_category(counts_df).selectExpr(
        "category", "passed", "submissions AS total", "pass_rate", "position"
    )


def language_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage, adoption and pass rates per language, for practice and contests."""
    return practice.language_usage(Archive.load(spark, data_dir).submissions)


def category_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute practice pass rates per category, overall and by difficulty."""
    return practice.category_pass_rates(Archive.load(spark, data_dir).practice)


def problem_difficulty_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each practice problem's observed difficulty with its stated difficulty."""
    return practice.problem_difficulty_stats(Archive.load(spark, data_dir).practice)


def runtime_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of comparable submissions slower than each accepted practice submission."""
    return practice.runtime_standing(Archive.load(spark, data_dir).practice)


def skill_adjusted_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute practice problem pass rates, adjusted for the skill of the submitting users."""
    return practice.skill_adjusted_difficulty(Archive.load(spark, data_dir).practice)


def competition_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each participant's points per competition."""
    return contests.build_competition_leaderboard(
        Archive.load(spark, data_dir).contests
    )


def contest_submission_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights, speed bonus and points of each contest submission."""
    return contests.explain_points(Archive.load(spark, data_dir).contests)


def competition_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten participants per competition, including ties."""
    return contests.competition_standings(Archive.load(spark, data_dir).contests)


def best_attempt_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard leaderboard with one that counts only the best attempt per problem."""
    return contests.build_best_attempt_leaderboard(
        Archive.load(spark, data_dir).contests
    )


def first_solvers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find who solved each contest problem first, and by what margin."""
    return contests.first_solvers(Archive.load(spark, data_dir).contests)


def competition_json_reports(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write one JSON record per competition, mapping its users to their points."""
    output = output or new_output_path(spark, "competition-reports")
    return contests.publish_competition_reports(
        Archive.load(spark, data_dir).contests, output
    )


def user_elo_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submitter's rating from all practice and contest submissions."""
    return ratings.compute_user_ratings(Archive.load(spark, data_dir).submissions)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every user's rating after each of their submissions."""
    return ratings.rating_history(Archive.load(spark, data_dir).submissions)


def global_rating_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's global rank and percentile by rating."""
    return ratings.rank_users_by_rating(Archive.load(spark, data_dir).submissions)


def rating_at_contest_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each participant's rating as of competition entry, and the strength of the field."""
    return ratings.rating_at_contest_entry(Archive.load(spark, data_dir).submissions)


def category_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated users per problem category."""
    return ratings.find_top_users_per_category(
        Archive.load(spark, data_dir).submissions
    )


def head_to_head_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly Elo ratings from results against each competition's other participants."""
    return ratings.compute_head_to_head_elo(Archive.load(spark, data_dir).contests)


def best_contributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose shared solutions earned the most upvotes."""
    return users.best_contributor(Archive.load(spark, data_dir).posts)


def contributor_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all contributors by upvotes and include each one's most upvoted post."""
    return users.contributor_rankings(Archive.load(spark, data_dir).posts)


def user_profiles(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write one profile per user, covering practice, contests, contributions and rating."""
    archive = Archive.load(spark, data_dir)
    table = StoredTable(spark, output or new_output_path(spark, "profiles"))
    return table.replace(users.user_profiles(archive.submissions, archive.posts))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each weekly cohort of new users."""
    archive = Archive.load(spark, data_dir)
    return users.compute_retention_cohorts(archive.submissions, archive.posts)


def similar_solvers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that solved nearly the same practice problems."""
    return users.find_similar_solvers(Archive.load(spark, data_dir).practice)


def solution_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each shared solution against the practice submission it references."""
    archive = Archive.load(spark, data_dir)
    return audits.audit_solution_links(archive.practice, archive.posts)


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose submission rate, resubmissions, runtimes or upvotes suggest cheating."""
    archive = Archive.load(spark, data_dir)
    return audits.find_suspicious_accounts(archive.submissions, archive.posts)


def account_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest verdict for each reviewed account and whether the moderators disagreed."""
    return moderation.get_latest_account_verdicts(
        read_table(spark, data_dir, "account_reviews")
    )


def fair_play_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season's competition ranks with and without the accounts found cheating."""
    events_df, reviews_df = (
        read_table(spark, data_dir, name) for name in SEASON_TABLES
    )
    return moderation.fair_play_standings(events_df, reviews_df)


def merge_monthly_ratings(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Incrementally update a stored ratings table, one month of submissions at a time."""
    output = output or new_output_path(spark, "ratings")
    return merges.merge_monthly_ratings(
        Archive.load(spark, data_dir).submissions, output
    )


def upsert_latest_verdicts(
    spark: SparkSession, data_dir: str, output: str = "", loads: int = 2
) -> DataFrame:
    """Upsert practice rows in batches by arrival order, keeping the latest row per submission."""
    output = output or new_output_path(spark, "verdicts")
    for batch_df in split_by_arrival(Archive.load(spark, data_dir).practice, loads):
        latest_df = merges.upsert_verdicts(batch_df, output)
    return latest_df


def approx_active_users(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Estimate weekly and cumulative distinct submitters per category from stored sketches."""
    output = output or new_output_path(spark, "user-sketches")
    return estimates.estimate_active_users(
        Archive.load(spark, data_dir).submissions, output
    )


def approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail runtimes per language and difficulty."""
    return estimates.estimate_runtime_quantiles(
        Archive.load(spark, data_dir).submissions
    )


def approx_heavy_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users, problems and competitions with a large share of submissions."""
    return estimates.find_heavy_hitters(Archive.load(spark, data_dir).submissions)


def approx_rating_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating at each percentile."""
    return estimates.estimate_rating_percentiles(
        Archive.load(spark, data_dir).submissions
    )
