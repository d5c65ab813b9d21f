"""Test audit, standings and streaming queries against hand-computed results on synthetic data."""

from datetime import date, datetime, timedelta

import pytest

from podium.plans import catalog
from tests import made_up
from tests.helpers import assert_same_rows, checked_together
from tests.made_up import START

QUERIES = catalog()
HOUR = timedelta(hours=1)
MAX_LONG = 2**63 - 1


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    return [
        {**common_fields, **dict(zip(columns.split(), row, strict=True))}
        for row in values
    ]


# With these fields, a passed submission scores 200 points with a rating change of +10.6;
# a failed submission scores 0 points with a rating change of -1.88.
EASY_SUBMISSION_FIELDS = {"difficulty": "Easy", "runtime": 10_000, "time_taken": 0}
PASSED_SUBMISSION_FIELDS = {
    "competition_id": "c",
    "status": "Passed",
    **EASY_SUBMISSION_FIELDS,
}
JUDO = {"sport": "judo", "event": "e"}
RESULT_COLUMNS = "id sport event"
OVERFLOW_POSTS = rows(
    "user_id upvotes", ("u", MAX_LONG), ("u", 5), ("u", -10), submission_id="s"
)

# Maps each query name to (input tables, expected rows).
CASES = {
    "athlete_progress": (
        {
            "athletes_2012": rows(RESULT_COLUMNS, ("a", "judo", "e"), coach_id="c1"),
            "athletes_2020": rows(
                RESULT_COLUMNS, ("A", "Judo", "e"), ("a", "polo", "e"), coach_id="c2"
            ),
            "medals": rows(
                "year medal", (2012, "gold"), (2020, "bronze"), id="a", **JUDO
            ),
        },
        [
            ("A", "JUDO", 2012, 20, 20, None, None, None),
            ("A", "JUDO", 2020, 7, 27, 2012, -13, True),
            ("A", "POLO", 2020, 0, 0, None, None, None),
        ],
    ),
    "unmatched_medals": (
        {
            "athletes_2012": rows(RESULT_COLUMNS, ("a", "judo", "e")),
            "medals": rows(
                f"{RESULT_COLUMNS} year",
                ("A", "JUDO", "E", 2012),
                ("a", None, "e", 2008),
                ("a", "judo", "e", 2008),
                ("a", "judo", "e", 2016),
                ("a", "polo", "e", 2012),
                ("a", "judo", "e ", 2012),
            ),
        },
        [
            ("A", None, "E", 2008, None, "null_key"),
            ("A", "JUDO", "E", 2008, None, "other_year"),
            ("A", "JUDO", "E", 2016, None, "unknown_athlete"),
            ("A", "POLO", "E", 2012, None, "other_sport"),
            ("A", "JUDO", "E ", 2012, None, "other_event"),
        ],
    ),
    "coach_link_audit": (
        {
            "athletes_2016": rows(
                "id coach_id",
                *zip("abbcde", [None, "ghost", "ghost", "rider", "twice", "fine"]),
                sport="judo",
            ),
            "coaches": rows(
                "id sport",
                ("rider", "polo"),
                ("fine", "judo"),
                *[("twice", "judo")] * 2,
            ),
        },
        [
            (None, "JUDO", 1, 1, 0, "no_coach"),
            ("GHOST", "JUDO", 2, 1, 0, "unknown_coach"),
            ("RIDER", "JUDO", 1, 1, 0, "other_sport"),
            ("TWICE", "JUDO", 1, 1, 2, "repeated_coach"),
        ],
    ),
    "resolve_athletes_job": (
        {
            "athletes_2012": rows(
                "id name sport",
                ("3", "Ana Bell", "judo"),
                (" 2", "Anna Bel", "judo "),
                ("2", "anna bel ", "judo"),
                ("1", "Hanna Be", "judo"),
                ("4", "Ana Bell", "polo"),
                ("5", None, "judo"),
                dob=date(1990, 1, 1),
                event="e",
            ),
            "medals": rows(
                "id medal",
                ("2", "bronze"),
                ("2 ", " gold"),
                ("3", "silver"),
                year=2012,
                **JUDO,
            ),
        },
        [
            ("1", "1", "ANNA BEL", 0, 35),
            ("2", "1", "ANNA BEL", 20, 35),
            ("3", "1", "ANNA BEL", 15, 35),
            ("4", "4", "ANA BELL", 0, 0),
            ("5", "5", None, 0, 0),
        ],
    ),
    "first_solvers": (
        {
            "contest_submissions": rows(
                "problem_id user_id status time_taken",
                ("p", "a", "Passed", 9),
                ("p", "a", "Passed", 5),
                ("p", "b", "Passed", 5),
                ("p", "c", "Passed", 12),
                ("p", "d", "Failed", 1),
                ("q", "c", "Passed", 30),
                competition_id="c",
            )
        },
        [
            ("c", "p", "a", 5, 3, 7),
            ("c", "p", "b", 5, 3, 7),
            ("c", "q", "c", 30, 1, None),
        ],
    ),
    "competition_standings": (
        {
            "contest_submissions": rows(
                "user_id", *"aaa", *"bcdefghijk" * 2, "z", **PASSED_SUBMISSION_FIELDS
            )
        },
        [
            ("c", "a", 600, 1, 0, 12),
            *(("c", user, 400, 2, 200, 12) for user in "bcdefghijk"),
        ],
    ),
    "rating_at_contest_entry": (
        {
            "practice_submissions": rows(
                "sent_at",
                (START,),
                (START - HOUR,),
                user_id="a",
                status="Passed",
                **EASY_SUBMISSION_FIELDS,
            ),
            "contest_submissions": rows(
                "user_id sent_at",
                ("a", START + HOUR),
                ("a", START),
                ("b", START),
                **PASSED_SUBMISSION_FIELDS,
            ),
        },
        [("c", "a", START, 1, 1210.6, 1205.3), ("c", "b", START, 0, 1200.0, 1205.3)],
    ),
    "problem_difficulty_stats": (
        {
            "practice_submissions": rows(
                "user_id status difficulty sent_at",
                ("a", "Passed", "Hard", START + HOUR),
                ("a", "Failed", "Easy", START),
                ("b", "Passed", "Hard", START),
                ("b", "Failed", "Easy", START),
                ("c", "TLE", None, START),
                problem_id="p",
            )
        },
        [("p", "Easy", 5, 0.4, 3, 2, 1, 1.5)],
    ),
    "user_retention_cohorts": (
        {
            "practice_submissions": rows(
                "user_id sent_at",
                ("a", datetime(2024, 1, 7, 23, 59)),
                ("b", datetime(2024, 1, 1)),
            ),
            "solution_posts": rows(
                "user_id", *"aac", (None,), sent_at=datetime(2024, 1, 15)
            ),
        },
        [
            (date(2024, 1, 1), 0, 2, 2, 1.0),
            (date(2024, 1, 1), 2, 2, 1, 0.5),
            (date(2024, 1, 15), 0, 1, 1, 1.0),
        ],
    ),
    "fair_play_standings": (
        {
            "season_events": rows(
                "user_id", *"aaabbccd", kind="competition", **PASSED_SUBMISSION_FIELDS
            ),
            "account_reviews": rows(
                "review_id user_id outcome",
                (1, "a", "Gaming"),
                (2, "b", "gaming"),
                (3, "a", "inconclusive"),
                (4, "b", "cleared"),
            ),
        },
        [
            ("c", "a", 600, 1, True, None),
            ("c", "b", 400, 2, False, 1),
            ("c", "c", 400, 2, False, 1),
            ("c", "d", 200, 4, False, 3),
        ],
    ),
    "stream_rejudged_leaderboard": (
        {
            "contest_submissions": rows(
                "submission_id status sent_at",
                ("overturned", "Failed", START + HOUR),
                ("overturned", "Passed", START),
                ("same time", "Failed", START),
                ("same time", "TLE", START),
                competition_id="c",
                user_id="u",
                **EASY_SUBMISSION_FIELDS,
            )
        },
        [("c", "u", 2, 40.0, 40)],
    ),
    "stream_deduplicated_ratings": (
        {
            "practice_submissions": rows(
                "status",
                *[("Passed",)] * 5,
                *[(None,)] * 4,
                user_id="u",
                submission_id="s",
                **EASY_SUBMISSION_FIELDS,
            ),
            "contest_submissions": rows(
                "user_id submission_id", ("u", "s"), **PASSED_SUBMISSION_FIELDS
            ),
        },
        [("u", 3, 1219.32, 1219)],
    ),
    "best_contributor": ({"solution_posts": OVERFLOW_POSTS}, [("u", MAX_LONG - 5, 1)]),
    "contributor_rankings": (
        {
            "solution_posts": OVERFLOW_POSTS
            + rows("upvotes", (MAX_LONG,), (1,), user_id="beyond")
        },
        [
            ("beyond", 2, None, 1, MAX_LONG, None),
            ("u", 3, MAX_LONG - 5, 2, MAX_LONG, None),
        ],
    ),
    "user_profiles": (
        {"solution_posts": OVERFLOW_POSTS},
        [("u", 0, 0, 3, 0, 0, MAX_LONG - 5, None, None)],
    ),
    "stream_user_stats": (
        {"solution_posts": OVERFLOW_POSTS[:1] * 4},
        [("u", 0, 4, None, None, None)],
    ),
    "stream_verified_upvotes": (
        {
            "practice_submissions": rows(
                "user_id submission_id status", ("u", "s", "Passed")
            ),
            "solution_posts": OVERFLOW_POSTS[:1] * 2,
        },
        [("u", 2, None)],
    ),
}


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")

    def check_query(query_name: str) -> None:
        tables, expected = CASES[query_name]
        data_dir = made_up.write_tables(root / query_name, **tables)
        assert_same_rows(QUERIES[query_name](spark, data_dir), expected)

    with checked_together(request, check_query) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(worked, name):
    worked[name].result()
