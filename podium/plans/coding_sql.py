"""DuckDB reference SQL for the exact queries over the submission archive."""

from podium.plans.shared_sql import (
    ARCHIVE,
    BONUS,
    DIFFICULTY_WEIGHT,
    PASS_COUNT,
    POINTS,
    STATUS_WEIGHT,
)

MOST_USED_LANGUAGE = """
WITH counts AS (
    SELECT language, count(*) AS submissions
    FROM practice_submissions WHERE language IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY language) AS position
FROM counts WHERE submissions = (SELECT max(submissions) FROM counts)"""

MOST_DIFFICULT_CATEGORY = f"""
WITH rates AS (
    SELECT category, {PASS_COUNT} AS passed, count(*) AS total, passed / total AS pass_rate
    FROM practice_submissions WHERE category IS NOT NULL GROUP BY category
)
SELECT *, row_number() OVER (ORDER BY category) AS position
FROM rates WHERE pass_rate = (SELECT min(pass_rate) FROM rates)"""

LANGUAGE_USAGE = f"""
WITH {ARCHIVE}
SELECT kind, language, count(*) AS submissions, {PASS_COUNT} AS passed,
    count(DISTINCT user_id) AS users, count(*) / sum(count(*)) OVER (PARTITION BY kind) AS share,
    rank() OVER (PARTITION BY kind ORDER BY count(*) DESC) AS rank
FROM submissions WHERE language IS NOT NULL GROUP BY kind, language"""

CATEGORY_PASS_RATES = """
SELECT category, count(*) AS total, sum(pass) AS passed,
    count(*) FILTER (status = 'TLE') AS timed_out, sum(pass) / count(*) AS pass_rate,
    avg(pass) FILTER (difficulty = 'Easy') AS easy_rate,
    avg(pass) FILTER (difficulty = 'Medium') AS medium_rate,
    avg(pass) FILTER (coalesce(difficulty, '') NOT IN ('Easy', 'Medium')) AS hard_rate,
    rank() OVER (ORDER BY sum(pass) / count(*)) AS rank
FROM (SELECT *, if(status = 'Passed', 1, 0) AS pass FROM practice_submissions)
WHERE category IS NOT NULL GROUP BY category"""

PROBLEM_DIFFICULTY_STATS = f"""
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY problem_id, user_id ORDER BY sent_at, seq) AS attempt
    FROM practice_submissions WHERE problem_id IS NOT NULL AND user_id IS NOT NULL
), pairs AS (
    SELECT problem_id, user_id, count(*) AS n, {PASS_COUNT} AS passed,
        min(attempt) FILTER (status = 'Passed') AS needed
    FROM attempts GROUP BY ALL
)
SELECT problem_id, (
        SELECT difficulty FROM attempts a
        WHERE a.problem_id = pairs.problem_id AND difficulty IS NOT NULL
        GROUP BY difficulty ORDER BY count(*) DESC, difficulty LIMIT 1
    ) AS difficulty,
    sum(n) AS submissions, sum(passed) / sum(n) AS pass_rate, count(*) AS users,
    count(needed) AS solvers, count(*) FILTER (needed = 1) AS first_try,
    avg(needed) AS mean_attempts
FROM pairs GROUP BY problem_id"""

RUNTIME_STANDING = """
SELECT seq, problem_id, language, runtime, count(*) OVER alike AS peers,
    min(runtime) OVER alike AS best_runtime,
    (rank() OVER (alike ORDER BY runtime DESC) - 1) / peers AS beats
FROM practice_submissions
WHERE status = 'Passed' AND runtime > 0 AND problem_id IS NOT NULL AND language IS NOT NULL
WINDOW alike AS (PARTITION BY problem_id, language)"""

COMPETITION_LEADERBOARD = f"""
WITH {ARCHIVE}
SELECT * EXCLUDE (submissions),
    row_number() OVER (PARTITION BY competition_id ORDER BY user_id) AS position
FROM participants"""

CONTEST_SUBMISSION_POINTS = f"""
SELECT seq, competition_id, user_id, {STATUS_WEIGHT} AS status_weight,
    {DIFFICULTY_WEIGHT} AS difficulty_weight, {BONUS} AS bonus, {POINTS} AS points
FROM contest_submissions"""

COMPETITION_STANDINGS = f"""
WITH {ARCHIVE}
SELECT competition_id, user_id, points, rank() OVER (field ORDER BY points DESC) AS rank,
    max(points) OVER field - points AS behind, count(*) OVER field AS participants
FROM participants
WINDOW field AS (PARTITION BY competition_id)
QUALIFY rank <= 10"""

BEST_ATTEMPT_LEADERBOARD = f"""
WITH {ARCHIVE}, best AS (
    SELECT competition_id, user_id, count(*) AS problems, floor(sum(earned)) AS best_points
    FROM (
        SELECT competition_id, user_id, problem_id, max(earned) AS earned FROM scored GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT competition_id, user_id, problems, points, best_points,
    rank() OVER (PARTITION BY competition_id ORDER BY points DESC) AS rank,
    rank() OVER (PARTITION BY competition_id ORDER BY best_points DESC) AS best_rank
FROM participants JOIN best USING (competition_id, user_id)"""

FIRST_SOLVERS = """
WITH times AS (
    SELECT competition_id, problem_id, user_id, min(time_taken) AS time_taken,
        min(min(time_taken)) OVER (PARTITION BY competition_id, problem_id) AS fastest
    FROM contest_submissions
    WHERE status = 'Passed' AND competition_id || problem_id || user_id || time_taken IS NOT NULL
    GROUP BY competition_id, problem_id, user_id
)
SELECT * EXCLUDE (fastest), count(*) OVER problem AS solvers,
    min(time_taken) FILTER (time_taken > fastest) OVER problem - fastest AS margin
FROM times
WINDOW problem AS (PARTITION BY competition_id, problem_id)
QUALIFY time_taken = fastest"""

COMPETITION_JSON_REPORTS = f"""
WITH {ARCHIVE}
SELECT competition_id, count(*) AS participants,
    to_json(map_from_entries(list((user_id, points) ORDER BY user_id)))::VARCHAR AS scores
FROM participants GROUP BY ALL"""

USER_ELO_RATING = f"WITH {ARCHIVE} FROM ratings"

RATING_HISTORY = f"""
WITH {ARCHIVE}
SELECT *, max(total_after) OVER (PARTITION BY user_id ORDER BY step) AS peak
FROM (
    SELECT kind, seq, user_id, row_number() OVER history AS step, delta,
        1200 + sum(delta) OVER history AS total_after
    FROM rated
    WINDOW history AS (PARTITION BY user_id ORDER BY sent_at, kind, seq)
)"""

GLOBAL_RATING_RANKS = f"""
WITH {ARCHIVE}
SELECT user_id, rating, rank() OVER (ORDER BY rating DESC) AS rank,
    row_number() OVER (ORDER BY rating DESC, user_id) AS position,
    (rank() OVER (ORDER BY rating) - 1) / count(*) OVER () AS share_below
FROM ratings"""

RATING_AT_CONTEST_ENTRY = f"""
WITH {ARCHIVE}, entered AS (
    SELECT competition_id, user_id, min(sent_at) AS entered_at
    FROM rated WHERE competition_id IS NOT NULL GROUP BY ALL
)
SELECT *, avg(entry_total) OVER (PARTITION BY competition_id) AS field_mean
FROM (
    SELECT e.*, count(delta) AS prior_submissions, 1200 + coalesce(sum(delta), 0) AS entry_total
    FROM entered e LEFT JOIN rated r ON r.user_id = e.user_id AND r.sent_at < e.entered_at
    GROUP BY ALL
)"""

CATEGORY_EXPERTS = f"""
WITH {ARCHIVE}
SELECT category, row_number() OVER (PARTITION BY category ORDER BY rating DESC, user_id) AS rank,
    * EXCLUDE (category)
FROM (
    SELECT category, user_id, count(*) AS submissions, floor(1200 + sum(delta)) AS rating
    FROM rated WHERE category IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 5"""

BEST_CONTRIBUTOR = f"""
WITH {ARCHIVE}
SELECT *, row_number() OVER (ORDER BY user_id) AS position
FROM contributors WHERE upvotes = (SELECT max(upvotes) FROM contributors)"""

CONTRIBUTOR_RANKINGS = f"""
WITH {ARCHIVE}
SELECT user_id, count(*) AS posts, sum(p.upvotes) AS upvotes,
    rank() OVER (ORDER BY sum(p.upvotes) DESC) AS rank, max(p.upvotes) AS best_upvotes,
    first(problem_id ORDER BY p.upvotes DESC, seq) AS best_problem_id
FROM posts p GROUP BY user_id"""

USER_PROFILES = f"""
WITH {ARCHIVE}, activity AS (
    FROM submissions UNION ALL BY NAME SELECT *, 'solution' AS kind FROM solution_posts
)
SELECT user_id, count(*) FILTER (kind = 'problem') AS practice_count,
    count(*) FILTER (kind = 'competition') AS contest_count,
    count(*) FILTER (kind = 'solution') AS post_count,
    count(DISTINCT problem_id) FILTER (kind = 'problem' AND status = 'Passed') AS solved,
    count(DISTINCT competition_id) AS competitions, sum(upvotes) AS upvotes, (
        SELECT language FROM submissions s WHERE s.user_id = a.user_id AND language IS NOT NULL
        GROUP BY language ORDER BY count(*) DESC, language LIMIT 1
    ) AS main_language,
    (SELECT rating FROM ratings r WHERE r.user_id = a.user_id) AS rating
FROM activity a WHERE user_id IS NOT NULL GROUP BY user_id"""

SIMILAR_SOLVERS = """
WITH solved AS (
    SELECT user_id, problem_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM practice_submissions
    WHERE status = 'Passed' AND user_id IS NOT NULL AND problem_id IS NOT NULL
    GROUP BY user_id, problem_id
    QUALIFY size >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM solved a JOIN solved b ON a.problem_id = b.problem_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.6e0"""

SOLUTION_LINK_AUDIT = """
SELECT s.seq, s.user_id, s.submission_id, s.upvotes,
    ['unknown_submission', 'other_author', 'other_problem', 'not_passed', 'ok'][max(CASE
        WHEN p.user_id = s.user_id AND p.problem_id = s.problem_id AND status = 'Passed' THEN 5
        WHEN p.user_id = s.user_id AND p.problem_id = s.problem_id THEN 4
        WHEN p.user_id = s.user_id THEN 3
        WHEN p.seq IS NOT NULL THEN 2
        ELSE 1 END)] AS finding
FROM solution_posts s LEFT JOIN practice_submissions p USING (submission_id)
GROUP BY ALL"""

MERGE_MONTHLY_RATINGS = f"""
WITH {ARCHIVE}
FROM ratings JOIN (
    SELECT user_id, count(DISTINCT strftime(sent_at, '%Y-%m')) AS months,
        max(strftime(sent_at, '%Y-%m')) AS last_month
    FROM rated GROUP BY ALL
) USING (user_id)"""

UPSERT_LATEST_VERDICTS = """
SELECT submission_id, seq, sent_at, user_id, problem_id, status, runtime,
    count(*) OVER copies AS deliveries, count(DISTINCT status) OVER copies > 1 AS rejudged
FROM practice_submissions WHERE submission_id IS NOT NULL
WINDOW copies AS (PARTITION BY submission_id)
QUALIFY row_number() OVER (copies ORDER BY sent_at DESC, seq DESC) = 1"""

USER_RETENTION_COHORTS = f"""
WITH {ARCHIVE}, weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', sent_at)::DATE AS week
    FROM (FROM submissions UNION ALL BY NAME FROM solution_posts) WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_since, cohort_users,
    count(*) AS active_users, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, weeks_since, cohort_users"""

ACCOUNT_VERDICTS = """
WITH conclusive AS (
    SELECT user_id, lower(outcome) AS verdict, decided_at,
        count(DISTINCT lower(outcome)) OVER (PARTITION BY user_id) > 1 AS disputed
    FROM account_reviews WHERE lower(outcome) IN ('gaming', 'cleared')
    QUALIFY review_id = max(review_id) OVER (PARTITION BY user_id)
)
SELECT user_id, verdict, decided_at, reviews, coalesce(disputed, false) AS disputed
FROM (SELECT user_id, count(*) AS reviews FROM account_reviews GROUP BY user_id)
LEFT JOIN conclusive USING (user_id)
WHERE user_id IS NOT NULL"""

FAIR_PLAY_STANDINGS = f"""
WITH contest_submissions AS (
    SELECT * EXCLUDE (kind) FROM season_events WHERE kind = 'competition'
), {ARCHIVE}, judged AS (
    SELECT competition_id, user_id, points, coalesce(verdict = 'gaming', false) AS disqualified
    FROM participants LEFT JOIN ({ACCOUNT_VERDICTS}) USING (user_id)
)
SELECT competition_id, user_id, points,
    rank() OVER (PARTITION BY competition_id ORDER BY points DESC) AS rank, disqualified,
    if(disqualified, NULL,
        rank() OVER (PARTITION BY competition_id, disqualified ORDER BY points DESC)) AS fair_rank
FROM judged"""
