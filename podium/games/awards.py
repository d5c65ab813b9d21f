"""Awards and the aggregates shared by all medal rankings.

An *award* is an entry joined to a medal on athlete, sport, event and year. Duplicates on either
side fan out. Totals reproduce that fan-out without materializing the pairs: they pre-aggregate and
multiply the counts, so the cost stays linear in the input even for heavily duplicated keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    count,
    lit,
    sort_array,
)

from podium.functions.scoring import medal_flags, medal_score
from podium.games.data import Games
from podium.operators.joins import ORIGIN_COL, PairJoin, skew_join
from podium.operators.slices import Descending, Order
from podium.rules import MEDALS

RESULT_KEY = ("id", "sport", "event", "year")
COMPETITOR_KEY = ("id", "name", "sport")
COACH_KEY = ("coach_id", "sport")
COACH_RANKING_KEY = ("country", "coach_id", "coach_name")
TOTAL_COLUMNS = ("total_score", "gold", "silver", "bronze")


def sum_columns(columns: Sequence[str] = TOTAL_COLUMNS) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def medal_order(*tie_breakers: str) -> Order:
    """Order by score, gold, silver and bronze descending, then by `tie_breakers`, nulls first."""
    return [*map(Descending, TOTAL_COLUMNS), *tie_breakers]


def filter_eligible_medals(games: Games) -> DataFrame:
    """Filter medals to the years being scored."""
    return games.medals.filter(col("year").isin(games.years))


def score_medals(games: Games) -> DataFrame:
    """Add 0/1 flags and a `score` to eligible medals. Unknown medal labels are kept and score 0."""
    flagged = filter_eligible_medals(games).withColumns(medal_flags())
    return flagged.withColumn("score", medal_score(games.points))


def get_podium_results(games: Games) -> DataFrame:
    """Return the distinct results that won gold, silver or bronze, with `won` = 1."""
    podium_medals = filter_eligible_medals(games).filter(col("medal").isin(*MEDALS))
    return podium_medals.select(*RESULT_KEY).distinct().withColumn("won", lit(1))


def compute_medal_tallies(games: Games) -> DataFrame:
    """Aggregate medals by result key into `awards` (count per entry), totals and `best_score`."""
    return (
        score_medals(games)
        .withColumnRenamed("score", "total_score")
        .groupBy(*RESULT_KEY)
        .agg(
            count("*").alias("awards"),
            F.max("total_score").alias("best_score"),
            *sum_columns(),
        )
    )


def filter_entries_by_country(
    games: Games, countries: Sequence[str] | None = None
) -> DataFrame:
    """Filter entries to `countries` by exact match, or return all entries if it is None."""
    entries = games.entries
    return (
        entries
        if countries is None
        else entries.filter(col("country").isin(*countries))
    )


def _select_entries(games: Games, countries: Sequence[str] | None = None) -> DataFrame:
    entries = filter_entries_by_country(games.traced, countries)
    return entries.select(*RESULT_KEY, "name", "country", "coach_id", ORIGIN_COL)


def get_awarded_entries(
    games: Games, countries: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per entry that has awards, with its award count and totals."""
    return skew_join(
        _select_entries(games, countries), compute_medal_tallies(games), RESULT_KEY
    ).drop(ORIGIN_COL)


def compute_competitor_totals(awarded_entries: DataFrame) -> DataFrame:
    """Sum awarded entries per competitor. Each name variant counts as a separate competitor."""
    return awarded_entries.groupBy(*COMPETITOR_KEY).agg(*sum_columns())


def compute_athlete_totals(games: Games) -> DataFrame:
    """Compute score and medal totals for each competitor in `games`."""
    return compute_competitor_totals(get_awarded_entries(games))


def attribute_awards_to_coaches(
    awarded_entries: DataFrame, coaches: DataFrame
) -> DataFrame:
    """Sum awarded entries per country, coach, sport and coach name variant.

    Entries count once per matching coach row. `country` is the athlete's, never the coach's.
    """
    coach_names = coaches.groupBy(*COACH_KEY, "coach_name").agg(
        count("*").alias("copies")
    )
    totals = (
        awarded_entries.filter("country IS NOT NULL")
        .groupBy("country", *COACH_KEY)
        .agg(*sum_columns())
    )
    weighted_totals = [f"{column} * copies AS {column}" for column in TOTAL_COLUMNS]
    return skew_join(coach_names, totals, COACH_KEY).selectExpr(
        *COACH_RANKING_KEY, "sport", *weighted_totals
    )


def compute_coach_totals(awarded_entries: DataFrame, coaches: DataFrame) -> DataFrame:
    """Sum each coach's totals across sports, grouped by athlete country."""
    return (
        attribute_awards_to_coaches(awarded_entries, coaches)
        .groupBy(*COACH_RANKING_KEY)
        .agg(*sum_columns())
    )


def count_coached_athletes(awarded_entries: DataFrame, coaches: DataFrame) -> DataFrame:
    """Count the distinct `athletes` contributing to each row of the coach totals.

    Athletes are pre-aggregated by their set of sports to avoid joining each athlete to every
    variant of the coach's name.
    """
    sports = sort_array(collect_set("sport"))
    coach_sports = coaches.groupBy("coach_id", "coach_name").agg(
        sports.alias("coached")
    )
    athlete_counts = (
        awarded_entries.filter("country IS NOT NULL")
        .groupBy("country", "coach_id", "id")
        .agg(sports.alias("won_in"))
        .groupBy("country", "coach_id", "won_in")
        .count()
    )
    return (
        skew_join(coach_sports, athlete_counts, ["coach_id"])
        .filter(arrays_overlap("coached", "won_in"))
        .groupBy(*COACH_RANKING_KEY)
        .agg(F.sum("count").alias("athletes"))
    )


def build_award_tables(games: Games) -> dict[str, DataFrame]:
    """Build `awards` and `awarded_entries`, sharing a single hot key detection pass."""
    entries = _select_entries(games)
    medals = score_medals(games.traced)
    joiner = PairJoin(entries, medals, RESULT_KEY)
    awards = joiner.join(entries, medals).select(
        *COMPETITOR_KEY,
        "event",
        "year",
        "country",
        "host",
        "medal",
        "score",
        *TOTAL_COLUMNS[1:],
        "coach_id",
    )
    tallies = compute_medal_tallies(games).withColumn(ORIGIN_COL, lit(0))
    return {"awards": awards, "awarded_entries": joiner.join(entries, tallies)}


def build_awards(games: Games) -> DataFrame:
    """Build one row per award, with the entry's name, country and coach and the medal's score."""
    return build_award_tables(games)["awards"]


def build_awards_with_coach(games: Games) -> DataFrame:
    """Build awards with a `coach_name`: the variant that sorts first, or null if unmatched."""
    coach_names = games.coaches.groupBy(*COACH_KEY).agg(
        F.min("coach_name").alias("coach_name")
    )
    awards = build_awards(games)
    enriched = skew_join(awards, coach_names, COACH_KEY, "left", like=games.entries)
    return enriched.select(*awards.columns, "coach_name")
