"""DuckDB reference queries for the intermediate tables of the main jobs."""

from podium.plans.feeds_sql import BACKFILL_REPORTS
from podium.plans.shared_sql import (
    ARCHIVE,
    ATHLETE_ORDER,
    BONUS,
    COACH_ORDER,
    GAMES,
    LOG,
    MEDAL_SUMS,
    MESSAGES,
    PASS_COUNT,
    ROUTES,
)

CSV_SCAN = """
SELECT nullif(COLUMNS('id|sport|event'), ''), year, nullif(COLUMNS('country|medal'), '')
FROM medals"""

UPPER_STRINGS = """
SELECT upper(id) AS coach_id, upper(name) AS coach_name, age, years_of_experience,
    upper(COLUMNS('sport|country|contract_id|certification_committee'))
FROM coaches"""

UNION_EDITIONS = f"WITH {GAMES} FROM editions"

FILTER_EDITIONS = f"WITH {GAMES} FROM prizes WHERE year IN (2012, 2016, 2020)"

FILTER_COUNTRIES = (
    f"WITH {GAMES} FROM entries WHERE country IN ('CHINA', 'INDIA', 'USA')"
)

MEDAL_POINTS = f"WITH {GAMES} SELECT * EXCLUDE (score), score FROM scored_prizes"

ATHLETE_AWARDS = f"WITH {GAMES} FROM awards"

COACH_AWARDS = f"""
WITH {GAMES}
SELECT country, coach_id, coach_name, sport, {MEDAL_SUMS}
FROM awards JOIN staff USING (coach_id, sport) WHERE country IS NOT NULL GROUP BY ALL"""

ATHLETE_TOTALS = f"WITH {GAMES} FROM athlete_totals"

COACH_TOTALS = f"WITH {GAMES} SELECT * EXCLUDE (athletes) FROM coach_totals"

RANK_IN_GROUP = f"""
WITH {GAMES}
SELECT *, row_number() OVER (PARTITION BY sport ORDER BY {ATHLETE_ORDER}) AS sport_rank
FROM athlete_totals"""

MEDAL_ORDER = f"""
WITH {GAMES}
SELECT *, row_number() OVER (ORDER BY {ATHLETE_ORDER}, sport) AS position FROM athlete_totals"""

TOP_ONE_PER_GROUP = f"""
WITH {GAMES}
SELECT country, row_number() OVER (PARTITION BY country ORDER BY {COACH_ORDER}) AS rank,
    * EXCLUDE (country, athletes)
FROM coach_totals QUALIFY rank = 1"""

TOP_K_PER_GROUP = f"""
WITH {GAMES}
SELECT sport, row_number() OVER (PARTITION BY sport ORDER BY {ATHLETE_ORDER}) AS rank,
    * EXCLUDE (sport)
FROM athlete_totals QUALIFY rank <= 5"""

ORDERED_LIST = f"""
SELECT sport, to_json(list(name ORDER BY rank))::VARCHAR AS names
FROM ({TOP_K_PER_GROUP}) GROUP BY ALL"""

RANKING_REPORT = f"""
WITH {GAMES}
SELECT to_json(ARRAY(
    SELECT name FROM athlete_totals
    QUALIFY row_number() OVER (PARTITION BY sport ORDER BY {ATHLETE_ORDER}) = 1
    ORDER BY sport
))::VARCHAR AS athletes, to_json(ARRAY(
    SELECT coach_name FROM coach_totals WHERE country IN ('CHINA', 'INDIA', 'USA')
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY {COACH_ORDER}) <= 5
    ORDER BY country, {COACH_ORDER}
))::VARCHAR AS coaches"""

LOG_SCAN = (
    "SELECT row_number() OVER (ORDER BY log.seq) AS seq, line FROM platform_log log"
)

UNTIL_EOF = (
    f"WITH {LOG} SELECT seq, line FROM records WHERE end_seq IS NULL OR seq < end_seq"
)

TOKENIZE_LINES = f"WITH {LOG} SELECT seq, tag, n_tokens, record_text FROM records"

ROUTE_EVENTS = f"""
WITH {LOG} SELECT seq, {ROUTES} AS topic, to_json(t)::VARCHAR AS payload FROM records"""

DECODE_MESSAGES = f"""
WITH {MESSAGES} SELECT seq, topic, sent_at, tag, n_tokens, record_text FROM records"""

PROBLEM_EVENTS = f"""
WITH {LOG}
SELECT seq, user_id, problem_id, category, difficulty, submission_id, status, language, runtime
FROM records WHERE tag = 'problem' AND n_tokens >= needed"""

COMPETITION_EVENTS = f"""
WITH {LOG}
SELECT seq, competition_id, user_id, problem_id, category, difficulty, submission_id, status,
    language, runtime, time_taken
FROM records WHERE tag = 'competition' AND n_tokens >= needed"""

SOLUTION_EVENTS = f"""
WITH {LOG}
SELECT seq, user_id, problem_id, submission_id, upvotes
FROM records WHERE tag = 'solution' AND n_tokens >= needed"""

JSON_REPORT = f"""
WITH results AS ({BACKFILL_REPORTS})
SELECT json_object(
    'most_used_language',
    ARRAY(SELECT name FROM results WHERE section = 'most_used_language' ORDER BY name),
    'most_difficult_category',
    ARRAY(SELECT name FROM results WHERE section = 'most_difficult_category' ORDER BY name)
)::VARCHAR AS document"""

NESTED_MAP = f"""
SELECT json_object(
    competition_id, map_from_entries(list((name, amount::BIGINT) ORDER BY name))
)::VARCHAR AS document
FROM (
    SELECT *, (row_number() OVER (PARTITION BY competition_id ORDER BY name) - 1) // 100000 AS page
    FROM ({BACKFILL_REPORTS}) WHERE section = 'leaderboard'
)
GROUP BY competition_id, page"""

UNION_SUBMISSIONS = f"WITH {ARCHIVE} FROM submissions"

SPEED_BONUS = (
    f"SELECT seq, runtime, time_taken, {BONUS} AS bonus FROM contest_submissions"
)

RATING_DELTA = f"WITH {ARCHIVE} SELECT kind, seq, user_id, delta FROM rated"

LANGUAGE_COUNTS = f"""
SELECT language, count(*) AS submissions, {PASS_COUNT} AS passed
FROM practice_submissions WHERE language IS NOT NULL GROUP BY ALL"""

COMPETITION_TOTALS = f"WITH {ARCHIVE} FROM participants"

UPVOTE_TOTALS = f"WITH {ARCHIVE} FROM contributors"

MAX_WITH_TIES = f"""
WITH {ARCHIVE} SELECT user_id, rating FROM ratings QUALIFY rank() OVER (ORDER BY rating DESC) = 1"""

MIN_WITH_TIES = (
    f"WITH {ARCHIVE} FROM contributors QUALIFY rank() OVER (ORDER BY upvotes) = 1"
)
