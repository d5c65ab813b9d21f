"""DuckDB reference SQL for the log and topic jobs."""

from podium.plans.shared_sql import (
    RATING_DELTA,
    LOG,
    MESSAGES,
    PASS_COUNT,
    POINTS,
    ROUTES,
)

ROUTE_LOG_JOB = f"""
WITH {LOG}
SELECT {ROUTES} AS topic, seq, tag, n_tokens, to_json(t)::VARCHAR AS payload, record_text
FROM records"""

# Shared subqueries for the three reports. Each expects a `feed` CTE of complete records.
_PRACTICE = f"""
WITH counts AS (
    SELECT section, name, count(*) AS submissions, {PASS_COUNT} AS passed
    FROM (
        SELECT unnest(['most_used_language', 'most_difficult_category']) AS section,
            unnest([language, category]) AS name, status
        FROM feed WHERE tag = 'problem'
    )
    GROUP BY ALL
), leaders AS (
    FROM counts QUALIFY rank() OVER (
        PARTITION BY section
        ORDER BY if(section = 'most_used_language', -submissions, passed / submissions)
    ) = 1
)
SELECT section, name, row_number() OVER (PARTITION BY section ORDER BY name) AS position,
    submissions, passed
FROM leaders"""

_COMPETITIONS = f"""
SELECT competition_id, user_id, count(*) AS submissions, sum({POINTS}) AS total,
    floor(total)::BIGINT AS points
FROM feed WHERE tag = 'competition' AND runtime != 0 AND time_taken IS NOT NULL
GROUP BY competition_id, user_id"""

_USERS = f"""
SELECT 'user_elo_rating' AS section, user_id, 1200 + sum({RATING_DELTA}) AS total, floor(total) AS score
FROM feed WHERE runtime != 0 GROUP BY user_id
UNION ALL
SELECT 'best_contributor', user_id, sum(upvotes), sum(upvotes)
FROM feed WHERE upvotes IS NOT NULL GROUP BY user_id
QUALIFY rank() OVER (ORDER BY sum(upvotes) DESC) = 1"""

PRACTICE_REPORT_JOB = f"""
WITH {MESSAGES}, feed AS (FROM counted WHERE topic = 'problems') FROM ({_PRACTICE})"""

COMPETITION_REPORT_JOB = f"""
WITH {MESSAGES}, feed AS (FROM counted WHERE topic = 'competitions') {_COMPETITIONS}"""

USER_REPORT_JOB = f"""
WITH {MESSAGES}, feed AS (FROM counted WHERE topic = 'users') {_USERS}"""

LOG_TO_REPORTS_JOB = f"""
WITH {LOG}, feed AS (FROM counted)
SELECT section, '' AS competition_id, name,
    if(section = 'most_used_language', submissions, passed / submissions) AS amount
FROM ({_PRACTICE})
UNION ALL SELECT 'leaderboard', competition_id, user_id, points FROM ({_COMPETITIONS})
UNION ALL SELECT section, '', user_id, score FROM ({_USERS})"""

BACKFILL_REPORTS = LOG_TO_REPORTS_JOB

PARSE_LOG_EVENTS = f"""
WITH {LOG}
SELECT seq, tag AS kind, competition_id, user_id, problem_id, category, difficulty, submission_id,
    status, language, runtime, time_taken, upvotes
FROM counted"""

QUARANTINE_LOG_LINES = f"""
WITH {LOG}
SELECT seq, CASE
    WHEN seq = end_seq THEN NULL
    WHEN seq > end_seq THEN 'after_eof'
    WHEN t = [''] THEN 'blank'
    WHEN needed IS NULL THEN 'unknown_tag'
    WHEN n_tokens < needed THEN 'short'
    WHEN tag != 'solution' AND runtime IS NULL THEN 'bad_runtime'
    WHEN runtime = 0 THEN 'zero_runtime'
    WHEN tag = 'competition' AND time_taken IS NULL THEN 'bad_time_taken'
    WHEN tag = 'solution' AND upvotes IS NULL THEN 'bad_upvotes' END AS reason, n_tokens, line
FROM records WHERE reason IS NOT NULL"""

DECODE_TOPIC_MESSAGES = f"""
WITH {MESSAGES}
SELECT seq, topic, CASE
    WHEN t IS NULL THEN 'unreadable'
    WHEN tag = 'EOF' THEN 'eof'
    WHEN needed IS NULL THEN 'unknown_tag'
    WHEN n_tokens < needed THEN 'short'
    WHEN topic = 'users' OR (tag != 'solution' AND topic = tag || 's') THEN 'ok'
    ELSE 'wrong_topic' END AS state, tag, n_tokens, record_text
FROM records"""

TOPIC_DELIVERY_AUDIT = f"""
WITH {MESSAGES}
SELECT tag AS kind, submission_id, count(*) FILTER (topic = tag || 's') AS own_copies,
    count(*) FILTER (topic = 'users') AS user_copies,
    count(*) - own_copies - user_copies AS stray_copies
FROM records WHERE tag IN ('problem', 'competition') AND n_tokens >= needed
GROUP BY tag, submission_id
HAVING own_copies != user_copies OR stray_copies > 0"""
