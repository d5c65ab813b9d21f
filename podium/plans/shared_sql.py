"""Common table expressions for the DuckDB reference queries.

The reference queries define the expected results as simply as possible. They are not optimized for
scale and share no code with the Spark jobs.
"""

GAMES = """
editions AS (
    SELECT *, 2012 AS year FROM athletes_2012
    UNION ALL SELECT *, 2016 FROM athletes_2016
    UNION ALL SELECT *, 2020 FROM athletes_2020
), entries AS (
    SELECT * REPLACE (upper(id) AS id, upper(name) AS name, upper(sport) AS sport,
        upper(country) AS country, upper(event) AS event, upper(coach_id) AS coach_id)
    FROM editions
), staff AS (
    SELECT upper(id) AS coach_id, upper(name) AS coach_name, upper(sport) AS sport FROM coaches
), prizes AS (
    SELECT upper(id) AS id, upper(sport) AS sport, upper(event) AS event, year,
        upper(country) AS host, upper(medal) AS medal
    FROM medals
), weights(year, medal, score) AS (
    VALUES (2012, 'GOLD', 20), (2012, 'SILVER', 15), (2012, 'BRONZE', 10),
        (2016, 'GOLD', 12), (2016, 'SILVER', 8), (2016, 'BRONZE', 6),
        (2020, 'GOLD', 15), (2020, 'SILVER', 12), (2020, 'BRONZE', 7)
), scored_prizes AS (
    SELECT p.*, coalesce(score, 0) AS score, if(p.medal = 'GOLD', 1, 0) AS gold,
        if(p.medal = 'SILVER', 1, 0) AS silver, if(p.medal = 'BRONZE', 1, 0) AS bronze
    FROM prizes p LEFT JOIN weights USING (year, medal)
    WHERE p.year IN (2012, 2016, 2020)
), awards AS (
    SELECT id, name, sport, event, year, country, host, medal, score, gold, silver, bronze, coach_id
    FROM entries JOIN scored_prizes USING (id, sport, event, year)
), athlete_totals AS (
    SELECT id, name, sport, sum(score) AS total_score,
        sum(gold) AS gold, sum(silver) AS silver, sum(bronze) AS bronze
    FROM awards GROUP BY ALL
), coach_totals AS (
    SELECT country, coach_id, coach_name, sum(score) AS total_score, sum(gold) AS gold,
        sum(silver) AS silver, sum(bronze) AS bronze, count(DISTINCT id) AS athletes
    FROM awards JOIN staff USING (coach_id, sport)
    WHERE country IS NOT NULL GROUP BY ALL
)"""

MEDAL_SUMS = "sum(score) AS total_score, sum(gold) AS gold, sum(silver) AS silver, sum(bronze) AS bronze"
MEDAL_ORDER = "total_score DESC, gold DESC, silver DESC, bronze DESC"
ATHLETE_ORDER = f"{MEDAL_ORDER}, name NULLS FIRST, id"
COACH_ORDER = f"{MEDAL_ORDER}, coach_name NULLS FIRST, coach_id"

PASS_COUNT = "count(*) FILTER (status = 'Passed')"
STATUS_WEIGHT = "CASE status WHEN 'Passed' THEN 100 WHEN 'TLE' THEN 20 ELSE 0 END"
DIFFICULTY_WEIGHT = "CASE difficulty WHEN 'Easy' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END"
BONUS = """CASE WHEN runtime != 0 AND time_taken IS NOT NULL
    THEN greatest(1e0, (1 + 1e4 / runtime) - 0.25e0 * time_taken) END"""
POINTS = f"(({STATUS_WEIGHT}) * ({DIFFICULTY_WEIGHT})) * ({BONUS})"
RATING_DELTA = """32 * (CASE status WHEN 'Passed' THEN 1e0 WHEN 'TLE' THEN 0.2e0 ELSE -0.3e0 END
    * CASE difficulty WHEN 'Easy' THEN 0.3e0 WHEN 'Medium' THEN 0.7e0 ELSE 1e0 END)
    + 1e4 / nullif(runtime, 0)"""

ARCHIVE = f"""
submissions AS (
    SELECT *, 'problem' AS kind FROM practice_submissions
    UNION ALL BY NAME SELECT *, 'competition' AS kind FROM contest_submissions
), rated AS (
    SELECT *, {RATING_DELTA} AS delta FROM submissions WHERE user_id IS NOT NULL AND runtime != 0
), ratings AS (
    SELECT user_id, count(*) AS submissions, 1200 + sum(delta) AS total,
        floor(1200 + sum(delta)) AS rating
    FROM rated GROUP BY ALL
), scored AS (
    SELECT *, {POINTS} AS earned FROM contest_submissions
    WHERE competition_id IS NOT NULL AND user_id IS NOT NULL
        AND runtime != 0 AND time_taken IS NOT NULL
), participants AS (
    SELECT competition_id, user_id, count(*) AS submissions, sum(earned) AS total,
        floor(sum(earned))::BIGINT AS points
    FROM scored GROUP BY ALL
), posts AS (
    FROM solution_posts WHERE user_id IS NOT NULL AND upvotes IS NOT NULL
), contributors AS (
    SELECT user_id, sum(upvotes) AS upvotes FROM posts GROUP BY ALL
)"""

# Parses the `tokenized` CTE into typed records.
_RECORDS = """
fields AS (
    SELECT *, t[1] AS tag, len(t) AS n_tokens, array_to_string(t, ' ') AS record_text,
        CASE tag WHEN 'problem' THEN 9 WHEN 'competition' THEN 11 WHEN 'solution' THEN 5 END
            AS needed,
        CASE tag WHEN 'competition' THEN t[2] END AS competition_id,
        CASE tag WHEN 'competition' THEN t[3] ELSE t[2] END AS user_id,
        CASE tag WHEN 'competition' THEN t[4] ELSE t[3] END AS problem_id,
        CASE tag WHEN 'problem' THEN t[4] WHEN 'competition' THEN t[5] END AS category,
        CASE tag WHEN 'problem' THEN t[5] WHEN 'competition' THEN t[6] END AS difficulty,
        CASE tag WHEN 'problem' THEN t[6] WHEN 'competition' THEN t[7] ELSE t[4] END
            AS submission_id,
        CASE tag WHEN 'problem' THEN t[7] WHEN 'competition' THEN t[8] END AS status,
        CASE tag WHEN 'problem' THEN t[8] WHEN 'competition' THEN t[9] END AS language,
        [if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS BIGINT), NULL) FOR x IN t] AS n
    FROM tokenized
), records AS (
    SELECT *, CASE tag WHEN 'problem' THEN n[9] WHEN 'competition' THEN n[10] END AS runtime,
        CASE tag WHEN 'competition' THEN n[11] END AS time_taken,
        CASE tag WHEN 'solution' THEN n[5] END AS upvotes,
        min(seq) FILTER (tag = 'EOF') OVER (PARTITION BY feed) AS end_seq
    FROM fields
), counted AS (
    FROM records WHERE n_tokens >= needed AND (end_seq IS NULL OR seq < end_seq)
)"""

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]+"

LOG = f"""
tokenized AS (
    SELECT *, 'log' AS feed,
        string_split(regexp_replace(line, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), ' ') AS t
    FROM platform_log
), {_RECORDS}"""

MESSAGES = f"""
documents AS (
    SELECT *, try(decode(payload)::JSON) AS document FROM topic_messages
), tokenized AS (
    SELECT seq, topic, sent_at, topic AS feed,
        CASE WHEN json_type(document) = 'ARRAY' AND json_array_length(document) > 0
            AND list_bool_and([kind = 'VARCHAR' FOR kind IN json_type(document, '$[*]')])
        THEN document ->> '$[*]' END AS t
    FROM documents
), {_RECORDS}"""

ROUTES = """unnest(CASE tag
    WHEN 'problem' THEN ['problems', 'users'] WHEN 'competition' THEN ['competitions', 'users']
    WHEN 'solution' THEN ['users'] ELSE ['problems', 'competitions', 'users'] END)"""
