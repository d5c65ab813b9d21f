"""Test scoring rules against hand-computed results. All people and submissions are synthetic."""

import pytest

from podium.coding.contests import compute_competition_totals
from podium.coding.data import Archive
from podium.coding.ratings import compute_user_ratings
from podium.games import rankings, summaries
from podium.games.data import Games
from podium.plans import coding, games
from podium.rules import ContestRules, RatingRules, Weights
from tests import made_up
from tests.helpers import assert_same_rows, collect_rows


def results(*medal_specs: tuple, **athlete_fields) -> dict[str, list[dict]]:
    """Build athlete and medal rows: `count` events per (sport, id, name, year, medal, count)."""
    rows_by_table = {
        name: []
        for name in ("athletes_2012", "athletes_2016", "athletes_2020", "medals")
    }
    for sport, athlete_id, name, year, medal, count in medal_specs:
        for event in range(count):
            join_key = {"id": athlete_id, "sport": sport, "event": f"{medal} {event}"}
            rows_by_table[f"athletes_{year}"].append(
                {**join_key, "name": name, **athlete_fields}
            )
            rows_by_table["medals"].append({**join_key, "year": year, "medal": medal})
    return rows_by_table


def test_ties_are_broken_by_golds_silvers_bronzes_name_then_id(spark, tables):
    rows_by_table = results(
        ("golds", "1", "Zed", 2020, "gold", 1),
        ("golds", "2", "Abe", 2012, "silver", 1),
        ("silvers", "1", "Zed", 2016, "silver", 3),
        ("silvers", "2", "Abe", 2016, "bronze", 4),
        ("bronzes", "1", "Zed", 2016, "bronze", 5),
        ("bronzes", "2", "Abe", 2012, "bronze", 3),
        ("names", "1", "Abe", 2012, "diploma", 1),
        ("names", "2", None, 2012, "diploma", 1),
        ("ids", "9", "Weiß", 2012, "gold", 1),
        ("ids", "10", "weiss", 2012, "gold", 1),
    )
    assert_same_rows(
        games.best_athlete_per_sport(spark, tables(**rows_by_table)),
        [
            ("BRONZES", 1, "1", "ZED", 30, 0, 0, 5),
            ("GOLDS", 2, "1", "ZED", 15, 1, 0, 0),
            ("IDS", 3, "10", "WEISS", 20, 1, 0, 0),
            ("NAMES", 4, "2", None, 0, 0, 0, 0),
            ("SILVERS", 5, "1", "ZED", 24, 0, 3, 0),
        ],
    )


def test_duplicates_multiply_scores_without_join_explosion(spark, tables, as_if_large):
    copies = 100_000
    rows_by_table = results(
        ("judo", "1", "Abe", 2012, "gold", 1), country="uSa", coach_id="c"
    )
    rows_by_table["coaches"] = [
        {"id": "C", "name": "Coach", "sport": "Judo", "country": "India"}
    ]
    data_dir = tables(**{name: rows * copies for name, rows in rows_by_table.items()})
    assert collect_rows(games.top_coaches_per_country(spark, data_dir)) == [
        ("USA", 1, 1, "C", "COACH", 20 * copies**3, copies**3, 0, 0)
    ]


@pytest.mark.parametrize("country, coached_sport", [("usa ", "judo"), ("usa", "polo")])
def test_padded_country_or_mismatched_sport_excludes_coach(
    spark, tables, country, coached_sport
):
    rows_by_table = results(
        ("judo", "1", "Abe", 2012, "gold", 1), country=country, coach_id="c"
    )
    data_dir = tables(
        **rows_by_table, coaches=[{"id": "c", "name": "Coach", "sport": coached_sport}]
    )
    assert games.top_coaches_per_country(spark, data_dir).isEmpty()


def test_multi_sport_athlete_counts_once_per_coach_name_variant(spark, tables):
    medal_specs = [(sport, "1", "Abe", 2012, "gold", 1) for sport in ("judo", "polo")]
    coach_variants = [(None, "judo"), (None, "polo"), ("Kim", "polo")]
    data_dir = tables(
        **results(*medal_specs, country="Quelle", coach_id="c"),
        coaches=[
            {"id": "c", "name": name, "sport": sport} for name, sport in coach_variants
        ],
    )
    assert_same_rows(
        games.coach_rankings(spark, data_dir),
        [
            ("QUELLE", 1, "C", None, 40, 2, 0, 0, 1),
            ("QUELLE", 2, "C", "KIM", 20, 1, 0, 0, 1),
        ],
    )


def test_top_coaches_preserve_requested_country_order(spark, awkward_dir):
    coaches_df = rankings.find_top_coaches_per_country(
        Games.load(spark, awkward_dir), ["usa", "China"], k=2
    )
    assert sorted(collect_rows(coaches_df.select("position", "country", "rank"))) == [
        (1, "USA", 1),
        (2, "USA", 2),
        (3, "CHINA", 1),
        (4, "CHINA", 2),
    ]


def test_new_games_year_requires_only_athlete_table_and_weights(spark, tmp_path):
    result = {"id": "1", "sport": "judo", "event": "final"}
    made_up.write_tables(tmp_path, medals=[{**result, "year": 2024, "medal": "silver"}])
    made_up.write_rows(tmp_path / "athletes_2024.parquet", "athletes_2024", [result])
    games_2024 = Games.load(spark, str(tmp_path), {2024: (5, 3, 1)})
    scenarios_df = rankings.compare_medal_weight_scenarios(
        games_2024, {"golds_only": {2024: (1, 0, 0)}}
    )
    assert dict(collect_rows(scenarios_df.select("scenario", "total_score"))) == {
        "by_year": 3,
        "golds_only": 0,
    }
    assert collect_rows(
        summaries.run_sql(games_2024, "SELECT year, score FROM awards")
    ) == [(2024, 3)]


def make_submission(
    user_id: str, status: str, difficulty: str, runtime: int, time_taken: int = 0
) -> dict:
    fields = {"status": status, "difficulty": difficulty, "runtime": runtime}
    return {
        "competition_id": "c",
        "user_id": user_id,
        "time_taken": time_taken,
        **fields,
    }


def test_points_are_summed_as_doubles_then_floored(spark, tables):
    rows = [
        *[make_submission("summed first", "Passed", "Easy", 6000)] * 2,
        make_submission("just below 1975", "TLE", "Hard", 240, 39),
        make_submission("bonus at least 1", "TLE", "easy", 5000, 60),
        make_submission("labels match exactly", "passed", "Easy", 100),
        make_submission("cannot score", "Passed", "Easy", 0),
    ]
    leaderboard_df = coding.competition_leaderboard(
        spark, tables(contest_submissions=rows)
    )
    assert dict(collect_rows(leaderboard_df.select("user_id", "points"))) == {
        "summed first": 533,
        "just below 1975": 1974,
        "bonus at least 1": 60,
        "labels match exactly": 0,
    }


def test_ratings_round_towards_negative_infinity(spark, tables):
    rows = [
        make_submission("plain", "Passed", "Medium", 500),
        make_submission("fast failure gains", "Failed", "Hard", 100),
        make_submission("negative", "Failed", "Hard", -1),
    ]
    data_dir = tables(practice_submissions=rows, solution_posts=[{"user_id": "poster"}])
    ratings_df = coding.user_elo_rating(spark, data_dir).select("user_id", "rating")
    assert dict(collect_rows(ratings_df)) == {
        "plain": 1242,
        "fast failure gains": 1290,
        "negative": -8810,
    }


def test_scoring_rules_are_configurable(spark, tables):
    archive = Archive.load(
        spark, tables(contest_submissions=[make_submission("u", "OK", "Easy", 10)])
    )
    status_weights = Weights({"OK": 2}, otherwise=0)
    totals_df = compute_competition_totals(
        archive.contests, ContestRules(status_weights, runtime_reward=20)
    )
    rating_rules = RatingRules(status_weights, runtime_reward=0, k=5, initial=0)
    ratings_df = compute_user_ratings(archive.submissions, rating_rules)
    assert (totals_df.first().points, ratings_df.first().rating) == (6, 3)


def test_top_results_include_all_ties(spark, tables):
    def make_attempts(category: str, passed: int, failed: int) -> list[dict]:
        return [
            {"category": category, "status": s}
            for s in ["Passed"] * passed + ["TLE"] * failed
        ]

    data_dir = tables(
        practice_submissions=[
            *make_attempts("b", 1, 2),
            *make_attempts("B", 2, 4),
            *make_attempts("a", 1, 1),
            *({"language": language} for language in ("Go", "C", "Go", "C", "go")),
        ],
        solution_posts=[
            {"user_id": user_id, "upvotes": upvotes}
            for user_id, upvotes in [
                ("u_9", 7),
                ("u_10", 9),
                ("u_10", -2),
                ("u_8", 6),
                (None, 99),
            ]
        ],
    )
    assert_same_rows(
        coding.most_used_language(spark, data_dir), [("C", 2, 1), ("Go", 2, 2)]
    )
    assert_same_rows(
        coding.best_contributor(spark, data_dir), [("u_10", 7, 1), ("u_9", 7, 2)]
    )
    assert_same_rows(
        coding.most_difficult_category(spark, data_dir),
        [("B", 2, 6, 1 / 3, 1), ("b", 1, 3, 1 / 3, 2)],
    )
