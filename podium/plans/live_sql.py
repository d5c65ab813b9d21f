"""DuckDB reference SQL for the streaming jobs' final tables, computed over the full input."""

from podium.plans.shared_sql import ARCHIVE, ATHLETE_ORDER, GAMES, PASS_COUNT

STREAM_PRACTICE_STATS = f"""
SELECT language, category, count(*) AS submissions, {PASS_COUNT} AS passed,
    passed / submissions AS pass_rate
FROM practice_submissions GROUP BY language, category"""

STREAM_HOURLY_VERDICTS = f"""
WITH {ARCHIVE}
SELECT kind, date_trunc('hour', sent_at) AS hour_start, count(*) AS submissions, {PASS_COUNT} AS passed,
    count(*) FILTER (status = 'TLE') AS timed_out, avg(runtime) FILTER (runtime > 0) AS mean_runtime
FROM submissions GROUP BY ALL"""

STREAM_LIVE_LEADERBOARD = f"""
WITH {ARCHIVE}
SELECT competition_id, user_id, count(*) AS submissions, sum(earned) AS total,
    floor(sum(earned)) AS points, max(seq) AS last_seq
FROM scored GROUP BY ALL"""

STREAM_REJUDGED_LEADERBOARD = f"""
WITH {ARCHIVE}
SELECT competition_id, user_id, count(*) AS submissions, sum(earned) AS total,
    floor(sum(earned)) AS points
FROM (
    FROM scored WHERE submission_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY competition_id, user_id, submission_id ORDER BY sent_at DESC, seq DESC
    ) = 1
)
GROUP BY ALL"""

STREAM_MEDAL_STANDINGS = f"""
WITH {GAMES}
SELECT sport, row_number() OVER (PARTITION BY sport ORDER BY {ATHLETE_ORDER}) AS rank,
    * EXCLUDE (sport)
FROM athlete_totals QUALIFY rank <= 3"""

STREAM_USER_STATS = f"""
WITH {ARCHIVE}
SELECT user_id, coalesce(submissions, 0) AS submissions, coalesce(n, 0) AS posts, upvotes,
    total, rating
FROM ratings FULL JOIN (
    SELECT user_id, count(*) AS n, sum(upvotes) AS upvotes FROM posts GROUP BY ALL
) USING (user_id)"""

STREAM_DEDUPLICATED_RATINGS = f"""
WITH {ARCHIVE}
SELECT user_id, count(*) AS submissions, 1200 + sum(delta) AS total,
    floor(1200 + sum(delta)) AS rating
FROM (
    SELECT DISTINCT kind, user_id, submission_id, sent_at, status, difficulty, runtime, delta
    FROM rated WHERE submission_id IS NOT NULL
)
GROUP BY ALL"""

STREAM_VERIFIED_UPVOTES = """
SELECT user_id, count(*) AS verified_posts, coalesce(sum(upvotes), 0) AS verified_upvotes
FROM solution_posts s
WHERE EXISTS (
    FROM practice_submissions p
    WHERE status = 'Passed' AND p.submission_id = s.submission_id AND p.user_id = s.user_id
        AND p.sent_at BETWEEN s.sent_at - INTERVAL 24 HOURS AND s.sent_at
)
GROUP BY ALL"""

STREAM_PRACTICE_SESSIONS = f"""
WITH marked AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY user_id ORDER BY sent_at) AS pause
    FROM practice_submissions WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY user_id ORDER BY sent_at) AS sitting
    FROM marked
)
SELECT user_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS submissions,
    {PASS_COUNT} AS passed
FROM numbered GROUP BY user_id, sitting"""
