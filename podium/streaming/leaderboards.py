"""Leaderboards updated incrementally from streams of contest submissions or medals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from podium.coding.contests import (
    PARTICIPANT_KEY,
    compute_participant_totals,
    score_submissions,
    get_skipped_submissions,
)
from podium.games.awards import (
    COMPETITOR_KEY,
    RESULT_KEY,
    TOTAL_COLUMNS,
    compute_competitor_totals,
    compute_medal_tallies,
)
from podium.games.data import Games
from podium.games.rankings import select_top_k_athletes
from podium.operators.joins import skew_join
from podium.rules import CONTEST_RULES, ContestRules
from podium.sources.scratch import materialize, release
from podium.sources.stored import StoredTable, last_by_aggregates, sum_aggregates
from podium.streaming.runner import (
    build_bucket_exprs,
    cached,
    upsert_streaming_aggregate,
    open_live_table,
    latest_batch_aggregates,
    run_batches,
    build_key_filter,
)


def live_leaderboard(
    submissions_df: DataFrame,
    output: str,
    interval: str | None = None,
    rules: ContestRules = CONTEST_RULES,
) -> DataFrame:
    """Maintain totals in `<output>/leaderboard` and write unscorable rows to `<output>/skipped`."""
    totals_df = compute_participant_totals(
        score_submissions(submissions_df, rules), F.max("seq").alias("last_seq")
    )
    skipped_writer = get_skipped_submissions(submissions_df).writeStream.format(
        "parquet"
    )
    extra_writers = {"skipped": skipped_writer.option("path", f"{output}/skipped")}
    return upsert_streaming_aggregate(
        totals_df, PARTICIPANT_KEY, output, "leaderboard", interval, extra_writers
    )


def rejudged_leaderboard(
    submissions_df: DataFrame,
    output: str,
    interval: str | None = None,
    rules: ContestRules = CONTEST_RULES,
) -> DataFrame:
    """Maintain `<output>/leaderboard` from each submission's latest verdict in `<output>/verdicts`.

    Totals are recomputed for the participants in each batch. Subtracting the superseded points
    instead would accumulate rounding errors, which can cost a whole point.
    """
    spark = submissions_df.sparkSession
    submission_keys = [*PARTICIPANT_KEY, "submission_id"]
    verdict_exprs = last_by_aggregates(["sent_at", "seq"], "earned")
    verdicts_table = open_live_table(
        spark,
        f"{output}/verdicts",
        submission_keys,
        verdict_exprs,
        found_by=PARTICIPANT_KEY,
    )
    score_exprs = latest_batch_aggregates("submissions", "total", "points")
    leaderboard_table = open_live_table(
        spark, f"{output}/leaderboard", PARTICIPANT_KEY, score_exprs
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            verdicts_table.upsert(str(batch_id), batch_df)
            verdicts_df = verdicts_table.read(
                build_key_filter(batch_df, PARTICIPANT_KEY)
            )
            totals_df = compute_participant_totals(
                verdicts_df, lit(batch_id).alias("batch_id")
            )
            leaderboard_table.upsert(str(batch_id), totals_df)

    scored_df = score_submissions(
        submissions_df.filter("submission_id IS NOT NULL"), rules
    )
    run_batches(
        scored_df.select(*submission_keys, *verdict_exprs),
        process_batch,
        output,
        interval,
    )
    return leaderboard_table.read().drop("batch_id")


def medal_standings(
    games: Games,
    medals_df: DataFrame,
    output: str,
    interval: str | None = None,
    k: int = 3,
) -> DataFrame:
    """Maintain the top k athletes per sport in `<output>/standings` from a stream of raw medals.

    Entries are materialized once per run. Each batch is aggregated, joined to the entries of its
    athletes only, and upserted into `<output>/totals`. When scores cannot decrease, only the
    previous top k and the batch's athletes need to be re-ranked.
    """
    spark = medals_df.sparkSession
    athlete_keys = ["id"]
    totals_table = open_live_table(
        spark,
        f"{output}/totals",
        COMPETITOR_KEY,
        sum_aggregates(*TOTAL_COLUMNS),
        found_by=athlete_keys,
    )
    standings_table = StoredTable(spark, f"{output}/standings", keep_history=False)
    [(bucket_col, bucket_expr)] = build_bucket_exprs(athlete_keys).items()
    entries_df = games.entries.selectExpr(
        *RESULT_KEY, "name", f"{bucket_expr} AS {bucket_col}"
    )
    entries_df = materialize(entries_df.sortWithinPartitions(bucket_col))
    is_monotonic = all(
        weight >= 0 for weights in games.points.values() for weight in weights
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(compute_medal_tallies(games.with_medals(batch_df))) as tallies_df:
            awards_df = skew_join(
                build_key_filter(tallies_df, athlete_keys)(entries_df),
                tallies_df,
                RESULT_KEY,
            )
            totals_table.upsert(str(batch_id), compute_competitor_totals(awards_df))
            candidate_filter, previous_loads = None, standings_table.loads()
            if (
                is_monotonic
                and previous_loads
                and previous_loads[-1].endswith(f".top{k}")
            ):
                candidate_ids_df = (
                    standings_table.read()
                    .select(athlete_keys)
                    .union(tallies_df.select(athlete_keys))
                )
                candidate_filter = build_key_filter(candidate_ids_df, athlete_keys)
            standings_table.replace(
                select_top_k_athletes(totals_table.read(candidate_filter), k),
                f"{batch_id}.top{k}",
            )

    run_batches(medals_df, process_batch, output, interval)
    release(entries_df)
    return standings_table.read()
