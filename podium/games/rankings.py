"""Rankings of athletes per sport, coaches per country and countries per Games."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    expr,
    inline,
    lit,
    rank,
    row_number,
    struct,
    when,
)

from podium.functions.scoring import medal_score
from podium.games.awards import (
    COACH_KEY,
    COMPETITOR_KEY,
    COACH_RANKING_KEY,
    TOTAL_COLUMNS,
    compute_athlete_totals,
    get_awarded_entries,
    compute_coach_totals,
    count_coached_athletes,
    compute_competitor_totals,
    attribute_awards_to_coaches,
    medal_order,
    sum_columns,
)
from podium.games.data import Games
from podium.operators.ranking import number_rows, top_k
from podium.operators.slices import sort_keys
from podium.rules import REPORTED_COUNTRIES, MedalPoints
from podium.sources.scratch import materialize

BASELINE_SCENARIO = "by_year"


def select_top_k_athletes(totals: DataFrame, k: int) -> DataFrame:
    """Select the top k competitors per sport from athlete totals."""
    top_athletes = top_k(totals, ["sport"], medal_order("name", "id"), k)
    return top_athletes.select("sport", "rank", "id", "name", *TOTAL_COLUMNS)


def select_top_k_coaches(totals: DataFrame, k: int) -> DataFrame:
    """Select the top k coaches per country from coach totals."""
    top_coaches = top_k(totals, ["country"], medal_order("coach_name", "coach_id"), k)
    return top_coaches.select(
        "country", "rank", "coach_id", "coach_name", *TOTAL_COLUMNS
    )


def find_best_athletes(awarded_entries: DataFrame) -> DataFrame:
    """Return the top competitor per sport from awarded entries; `position` numbers the sports."""
    winners = select_top_k_athletes(compute_competitor_totals(awarded_entries), 1)
    position = row_number().over(Window.orderBy("sport"))
    return winners.select(
        "sport", position.alias("position"), "id", "name", *TOTAL_COLUMNS
    )


def find_best_athlete_per_sport(games: Games) -> DataFrame:
    """Return the top competitor per sport; `position` is the row number ordered by sport."""
    return find_best_athletes(get_awarded_entries(games))


def find_top_coaches(
    awarded_entries: DataFrame,
    coaches: DataFrame,
    countries: Sequence[str] = REPORTED_COUNTRIES,
    k: int = 5,
) -> DataFrame:
    """Return the top k coaches per country from awarded entries, numbered by `position`.

    `countries` must be upper case.
    """
    totals = compute_coach_totals(
        awarded_entries.filter(col("country").isin(*countries)), coaches
    )
    position_window = Window.orderBy(
        array_position(lit(list(countries)), col("country")), "rank"
    )
    position = row_number().over(position_window).alias("position")
    top_coaches = select_top_k_coaches(totals, k)
    return top_coaches.select(
        "country", "rank", position, "coach_id", "coach_name", *TOTAL_COLUMNS
    )


def find_top_coaches_per_country(
    games: Games, countries: Sequence[str] = REPORTED_COUNTRIES, k: int = 5
) -> DataFrame:
    """Return the top k coaches per athlete country; `position` numbers rows across countries."""
    countries = [country.upper() for country in countries]
    return find_top_coaches(
        get_awarded_entries(games, countries), games.coaches, countries, k
    )


def rank_within_sport(totals: DataFrame) -> DataFrame:
    """Add `sport_rank` to athlete totals."""
    return number_rows(totals, ["sport"], medal_order("name", "id"), "sport_rank")


def rank_overall(totals: DataFrame) -> DataFrame:
    """Add `position`, the rank across all sports, to athlete totals."""
    return number_rows(totals, [], medal_order("name", "id", "sport"))


def athlete_rankings(games: Games) -> DataFrame:
    """Rank all competitors overall and within their sport."""
    ranked = rank_overall(rank_within_sport(compute_athlete_totals(games)))
    return ranked.select(
        "position", "sport", "sport_rank", "id", "name", *TOTAL_COLUMNS
    )


def coach_rankings(games: Games) -> DataFrame:
    """Rank all coaches within each country for which their athletes won awards."""
    awarded_entries = materialize(
        get_awarded_entries(games).select("country", *COACH_KEY, "id", *TOTAL_COLUMNS)
    )
    # Union and aggregate, since a join would drop coaches with a null name.
    totals = (
        attribute_awards_to_coaches(awarded_entries, games.coaches)
        .unionByName(
            count_coached_athletes(awarded_entries, games.coaches),
            allowMissingColumns=True,
        )
        .groupBy(*COACH_RANKING_KEY)
        .agg(*sum_columns([*TOTAL_COLUMNS, "athletes"]))
    )
    ranked = number_rows(
        totals, ["country"], medal_order("coach_name", "coach_id"), "rank"
    )
    return ranked.select(
        "country", "rank", "coach_id", "coach_name", *TOTAL_COLUMNS, "athletes"
    )


def build_country_medal_table(games: Games) -> DataFrame:
    """Build the medal table of each Games by athlete country; exact ties share a rank."""
    medallist_id = expr("CASE WHEN gold + silver + bronze > 0 THEN id END")
    rank_window = Window.partitionBy("year").orderBy(*sort_keys(medal_order()))
    return (
        get_awarded_entries(games)
        .dropna(subset=["country"])
        .groupBy("year", "country")
        .agg(*sum_columns(), count_distinct(medallist_id).alias("medallists"))
        .withColumn("rank", rank().over(rank_window))
    )


def build_uniform_scenarios(points: MedalPoints) -> dict[str, MedalPoints]:
    """Build one `as_<year>` scenario per Games that applies its medal weights to every year."""
    return {
        f"as_{year}": dict.fromkeys(points, weights) for year, weights in points.items()
    }


def compare_medal_weight_scenarios(
    games: Games, scenarios: Mapping[str, MedalPoints] | None = None
) -> DataFrame:
    """Compare each sport's winner under alternative medal weights with the baseline winner.

    All scenarios share one join: medals are counted per year before they are weighted.
    """
    if scenarios is None:
        scenarios = build_uniform_scenarios(games.points)
    scores = [
        struct(
            lit(name).alias("scenario"), F.sum(medal_score(points)).alias("total_score")
        )
        for name, points in {**scenarios, BASELINE_SCENARIO: games.points}.items()
    ]
    totals = (
        get_awarded_entries(games)
        .groupBy(*COMPETITOR_KEY)
        .agg(array(*scores).alias("scores"), *sum_columns(TOTAL_COLUMNS[1:]))
        .select(*COMPETITOR_KEY, *TOTAL_COLUMNS[1:], inline("scores"))
    )
    winners = top_k(totals, ["scenario", "sport"], medal_order("name", "id"), 1)
    winner = struct("id", "name")
    baseline_winner = F.max(when(col("scenario") == BASELINE_SCENARIO, winner))
    same_winner = winner.eqNullSafe(
        baseline_winner.over(Window.partitionBy("sport"))
    ).alias("same_winner")
    return winners.select("scenario", "sport", "id", "name", "total_score", same_winner)
