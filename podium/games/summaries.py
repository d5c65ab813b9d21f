"""Summary tables and SQL views: subtotals, medallists, athlete progress and coach conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    sort_array,
)

from podium.functions.scoring import medal_flags
from podium.games.awards import (
    COACH_KEY,
    RESULT_KEY,
    TOTAL_COLUMNS,
    build_award_tables,
    get_awarded_entries,
    filter_eligible_medals,
    compute_medal_tallies,
    get_podium_results,
    sum_columns,
)
from podium.games.data import Games
from podium.operators.joins import skew_join
from podium.operators.nesting import concatenate
from podium.rules import MEDALS
from podium.sources.scratch import materialize

SPORT_SUMMARY_SQL = """
WITH fields AS (
    SELECT sport, year, count(*) AS entries,
           count(DISTINCT id) AS athletes, count(DISTINCT event) AS events
    FROM athletes
    WHERE sport IS NOT NULL
    GROUP BY sport, year
), staff AS (
    SELECT sport, year, count(*) AS coaches
    FROM (SELECT DISTINCT sport, year, coach_id FROM athletes) AS hired
    JOIN (SELECT DISTINCT sport, id AS coach_id FROM coaches) AS known USING (sport, coach_id)
    GROUP BY sport, year
), results AS (
    SELECT sport, year, sum(awards) AS awards, sum(total_score) AS total_score
    FROM awarded_entries
    GROUP BY sport, year
)
SELECT sport, year, entries, athletes, events, coalesce(coaches, 0) AS coaches,
       coalesce(awards, 0) AS awards, coalesce(total_score, 0) AS total_score
FROM fields
LEFT JOIN staff USING (sport, year)
LEFT JOIN results USING (sport, year)
"""


def register_views(games: Games) -> None:
    """Register `athletes`, `coaches`, `medals` and `awards` as temporary views.

    The `awarded_entries` view has the same totals as `awards` in one row per entry, and is cheaper
    to aggregate when there are duplicate rows.
    """
    views = {
        "athletes": games.entries,
        "coaches": games.coaches.withColumnsRenamed(
            {"coach_id": "id", "coach_name": "name"}
        ),
        "medals": games.medals.withColumnRenamed("host", "country"),
        **build_award_tables(games),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_sql(games: Games, statement: str = SPORT_SUMMARY_SQL) -> DataFrame:
    """Run a SQL statement against the views; by default, summarise each sport and year."""
    register_views(games)
    return games.entries.sparkSession.sql(statement)


def build_medal_points_cube(games: Games) -> DataFrame:
    """Build a cube of totals by country, sport and Games; `all` marks a subtotal.

    The markers `all` and `unknown` are lower case, so no upper-cased label can collide with them.
    """
    dimensions = ("country", "sport", "games")
    measures = ("awards", *TOTAL_COLUMNS)
    return (
        get_awarded_entries(games)
        .fillna({"country": "unknown"})
        .withColumn("games", col("year").cast("string"))
        .cube(*dimensions)
        .agg(*sum_columns(measures), count_distinct("id").alias("athletes"))
        .fillna("all", list(dimensions))
    )


def list_event_medallists(games: Games) -> DataFrame:
    """List each event's medallists, ordered by medal and name, and check the medal counts.

    `regular` is true if there are as many silvers as golds, and as many or twice as many bronzes.
    """
    event_key = ["sport", "event", "year"]
    names = games.entries.groupBy(*RESULT_KEY).agg(
        coalesce(F.min("name"), "id").alias("names")
    )
    medals = filter_eligible_medals(games).filter(col("medal").isin(*MEDALS))
    medallists = (
        medals.select(*RESULT_KEY, "medal")
        .distinct()
        .join(names, list(RESULT_KEY))
        .withColumns(medal_flags())
        .withColumn("place", array_position(lit(list(MEDALS)), col("medal")))
    )
    podiums = concatenate(
        medallists, event_key, ["place", "names"], "names", " | ", TOTAL_COLUMNS[1:]
    )
    return podiums.withColumn(
        "regular", expr("silver = gold AND bronze IN (gold, 2 * gold)")
    )


def athlete_progress(games: Games) -> DataFrame:
    """Compute each athlete's score progression per sport across Games and flag coach changes."""
    career_key = ["id", "sport"]
    entries = games.entries.dropna(subset=career_key)
    scores = (
        skew_join(
            entries.select(*RESULT_KEY),
            compute_medal_tallies(games),
            RESULT_KEY,
            "left",
        )
        .groupBy(*career_key, "year")
        .agg(coalesce(F.sum("total_score"), lit(0)).alias("score"))
    )
    # The collected set stays small: even with many coaches, there are few distinct sets of years.
    tenures = (
        entries.dropna(subset=["coach_id"])
        .groupBy(*career_key, "coach_id")
        .agg(sort_array(collect_set("year")).alias("years"))
        .groupBy(*career_key)
        .agg(collect_set("years").alias("tenures"))
    )
    coach_changed = """CASE WHEN previous_year IS NOT NULL THEN
        tenures IS NOT NULL
        AND array_contains(flatten(tenures), year)
        AND array_contains(flatten(tenures), previous_year)
        AND NOT exists(tenures, t -> array_contains(t, year) AND array_contains(t, previous_year))
    END"""
    career_window = Window.partitionBy(*career_key).orderBy("year")
    return (
        scores.join(tenures, career_key, "left")
        .withColumns(
            {
                "career_score": F.sum("score").over(career_window),
                "previous_year": lag("year").over(career_window),
                "score_change": col("score") - lag("score").over(career_window),
            }
        )
        .withColumn("coach_changed", expr(coach_changed))
        .drop("tenures")
    )


def compute_coach_conversion_rates(games: Games) -> DataFrame:
    """Compute the fraction of each coach's starts that win a medal, and the sport-wide rate."""
    starts = games.entries.select(*RESULT_KEY, "coach_id").dropna().distinct()
    coach_rates = materialize(
        skew_join(
            starts, get_podium_results(games), RESULT_KEY, "left", like=games.entries
        )
        .groupBy(*COACH_KEY)
        .agg(
            count("*").alias("starts"),
            count("won").alias("won"),
            count_distinct("id").alias("athletes"),
        )
        .join(games.coaches.select(*COACH_KEY).distinct(), list(COACH_KEY))
        .withColumn("win_rate", expr("won / starts"))
    )
    sport_rates = coach_rates.groupBy("sport").agg(
        expr("sum(won) / sum(starts)").alias("sport_rate")
    )
    return skew_join(coach_rates, sport_rates, ["sport"]).select(
        *coach_rates.columns, "sport_rate"
    )
