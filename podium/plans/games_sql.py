"""DuckDB reference SQL for the Games queries."""

from podium.plans.shared_sql import (
    ATHLETE_ORDER,
    MEDAL_ORDER,
    COACH_ORDER,
    GAMES,
    MEDAL_SUMS,
)

BEST_ATHLETE_PER_SPORT = f"""
WITH {GAMES}
SELECT sport, row_number() OVER (ORDER BY sport) AS position, * EXCLUDE (sport)
FROM (
    FROM athlete_totals
    QUALIFY row_number() OVER (PARTITION BY sport ORDER BY {ATHLETE_ORDER}) = 1
)"""

TOP_COACHES_PER_COUNTRY = f"""
WITH {GAMES}
SELECT country, rank, row_number() OVER (ORDER BY country, rank) AS position,
    * EXCLUDE (country, rank, athletes)
FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY {COACH_ORDER}) AS rank
    FROM coach_totals WHERE country IN ('CHINA', 'INDIA', 'USA')
)
WHERE rank <= 5"""

_FILES = ("athletes_2012", "athletes_2016", "athletes_2020", "coaches", "medals")

# Simulate a CSV round trip for the five tables, which converts empty strings to null.
_VIA_CSV = ", ".join(
    f"{name} AS (SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM main.{name})"
    for name in _FILES
)

MEDAL_RANKINGS_JOB = f"""
WITH {_VIA_CSV}
SELECT 'athletes' AS list_name, position, sport AS scope, name, total_score
FROM ({BEST_ATHLETE_PER_SPORT})
UNION ALL
SELECT 'coaches', position, country, coach_name, total_score FROM ({TOP_COACHES_PER_COUNTRY})"""

LOAD_ATHLETE_EDITIONS = f"WITH {_VIA_CSV}, {GAMES} FROM entries"

_CELLS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, column_name, nullif(text, '') AS text, 1 AS one
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {name})
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))""" for name in _FILES
)

_DIGITS = "regexp_full_match(text, '[+-]?[0-9]+')"
_NARROWEST_TYPE = f"""CASE count(text)
    WHEN 0 THEN 'string'
    WHEN count(try_cast(text AS INT)) FILTER ({_DIGITS}) THEN 'int'
    WHEN count(try_cast(text AS BIGINT)) FILTER ({_DIGITS}) THEN 'bigint'
    WHEN count(try_cast(text AS DOUBLE)) THEN 'double'
    WHEN count(try_strptime(text, '%Y-%m-%d')) THEN 'date'
    ELSE 'string' END"""

LOAD_INFERRED_CSV_JOB = f"""
WITH files AS (
    SELECT table_name AS file, column_name, text, one
    FROM information_schema.columns LEFT JOIN ({_CELLS}) USING (table_name, column_name)
    WHERE table_name IN {_FILES}
), cells AS (
    SELECT split_part(file, '_', 1) AS table_name, column_name, text, one FROM files
    UNION ALL
    SELECT 'athletes', 'year', if(one = 1, file[-4:], NULL), one
    FROM files WHERE file LIKE 'athletes%' AND column_name = 'id'
), types AS (
    SELECT table_name, column_name,
        if((table_name, column_name) = ('athletes', 'year'), 'int', {_NARROWEST_TYPE})
            AS stored_type
    FROM cells GROUP BY table_name, column_name
), stored AS (
    SELECT *, if(stored_type = 'string', upper(text), NULL) AS words,
        if(stored_type = 'date', try_cast(text AS DATE), NULL) AS day,
        if(stored_type LIKE '%int', try_cast(text AS BIGINT), NULL) AS whole,
        if(stored_type IN ('string', 'date'), NULL, try_cast(text AS DOUBLE)) AS number
    FROM cells JOIN types USING (table_name, column_name)
)
SELECT table_name, column_name, stored_type, count(one) AS n_rows, n_rows - count(text) AS n_null,
    count(DISTINCT (words, day, whole, number)) FILTER (text IS NOT NULL) AS n_distinct,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number,
    min(day) AS min_date, max(day) AS max_date, min(words) AS min_text, max(words) AS max_text
FROM stored
GROUP BY table_name, column_name, stored_type"""

INFER_CSV_SCHEMAS = f"""
WITH cells AS ({_CELLS})
SELECT table_name, column_name, ordinal_position AS position, count(one) AS n_rows,
    count(one) - count(text) AS n_empty, {_NARROWEST_TYPE} AS inferred_type
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN {_FILES}
GROUP BY ALL"""

MEDAL_SQL_VIEWS = f"""
WITH {GAMES}
SELECT sport, year, entries, athletes, events, coaches,
    coalesce(awards, 0) AS awards, coalesce(total_score, 0) AS total_score
FROM (
    SELECT e.sport, year, count(*) AS entries, count(DISTINCT id) AS athletes,
        count(DISTINCT event) AS events, count(DISTINCT s.coach_id) AS coaches
    FROM entries e LEFT JOIN (SELECT DISTINCT coach_id, sport FROM staff) s
        ON s.coach_id = e.coach_id AND s.sport = e.sport
    WHERE e.sport IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT sport, year, count(*) AS awards, sum(score) AS total_score FROM awards GROUP BY ALL
) USING (sport, year)"""

SCORED_AWARDS = f"""
WITH {GAMES}
SELECT *, (
    SELECT min(coach_name) FROM staff s WHERE s.coach_id = a.coach_id AND s.sport = a.sport
) AS coach_name
FROM awards a"""

MERGE_NEW_GAMES = f"""
WITH {GAMES}
SELECT id, name, sport, {MEDAL_SUMS}, sum(score) FILTER (year < 2020) AS previous_score,
    CASE WHEN min(year) = 2020 THEN 'inserted' WHEN max(year) = 2020 THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM awards GROUP BY ALL"""

ATHLETE_RANKINGS = f"""
WITH {GAMES}
SELECT row_number() OVER (ORDER BY {ATHLETE_ORDER}, sport) AS position, sport,
    row_number() OVER (PARTITION BY sport ORDER BY {ATHLETE_ORDER}) AS sport_rank, * EXCLUDE (sport)
FROM athlete_totals"""

COACH_RANKINGS = f"""
WITH {GAMES}
SELECT country, row_number() OVER (PARTITION BY country ORDER BY {COACH_ORDER}) AS rank,
    * EXCLUDE (country)
FROM coach_totals"""

COUNTRY_MEDAL_TABLE = f"""
WITH {GAMES}
SELECT *, rank() OVER (PARTITION BY year ORDER BY {MEDAL_ORDER}) AS rank
FROM (
    SELECT year, country, {MEDAL_SUMS},
        count(DISTINCT id) FILTER (medal IN ('GOLD', 'SILVER', 'BRONZE')) AS medallists
    FROM awards WHERE country IS NOT NULL GROUP BY ALL
)"""

MEDAL_WEIGHT_SCENARIOS = f"""
WITH {GAMES}, scenarios(scenario, as_year) AS (
    VALUES ('by_year', NULL), ('as_2012', 2012), ('as_2016', 2016), ('as_2020', 2020)
), totals AS (
    SELECT scenario, sport, id, name, coalesce(sum(w.score), 0) AS total_score,
        sum(gold) AS gold, sum(silver) AS silver, sum(bronze) AS bronze
    FROM (FROM awards, scenarios) a
    LEFT JOIN weights w ON w.year = coalesce(as_year, a.year) AND w.medal = a.medal
    GROUP BY ALL
), winners AS (
    FROM totals
    QUALIFY row_number() OVER (PARTITION BY scenario, sport ORDER BY {ATHLETE_ORDER}) = 1
)
SELECT w.scenario, w.sport, w.id, w.name, w.total_score,
    w.id = usual.id AND w.name IS NOT DISTINCT FROM usual.name AS same_winner
FROM winners w JOIN winners usual ON usual.sport = w.sport AND usual.scenario = 'by_year'"""

MEDAL_POINTS_CUBE = f"""
WITH {GAMES}
SELECT coalesce(land, 'all') AS country, coalesce(sport, 'all') AS sport,
    coalesce(year::VARCHAR, 'all') AS games, count(*) AS awards, {MEDAL_SUMS},
    count(DISTINCT id) AS athletes
FROM (SELECT *, coalesce(country, 'unknown') AS land FROM awards)
GROUP BY CUBE (land, sport, year)
HAVING count(*) > 0"""

EVENT_MEDALLISTS = f"""
WITH {GAMES}, medallists AS (
    SELECT sport, event, year, id, gold, silver, bronze, coalesce(min(name), id) AS name
    FROM awards WHERE gold + silver + bronze = 1
    GROUP BY sport, event, year, id, gold, silver, bronze
)
SELECT *, silver = gold AND bronze IN (gold, 2 * gold) AS regular
FROM (
    SELECT sport, event, year, sum(gold) AS gold, sum(silver) AS silver, sum(bronze) AS bronze,
        string_agg(name, ' | ' ORDER BY m.gold DESC, m.silver DESC, name) AS names
    FROM medallists m GROUP BY ALL
)"""

ATHLETE_PROGRESS = f"""
WITH {GAMES}, appearances AS (
    SELECT id, sport, year, list_distinct(list(coach_id)) AS coaches, (
        SELECT coalesce(sum(score), 0) FROM awards a
        WHERE a.id = e.id AND a.sport = e.sport AND a.year = e.year
    ) AS score
    FROM entries e WHERE id IS NOT NULL AND sport IS NOT NULL GROUP BY id, sport, year
)
SELECT id, sport, year, score, sum(score) OVER career AS career_score,
    lag(year) OVER career AS previous_year, score - lag(score) OVER career AS score_change,
    CASE WHEN previous_year IS NOT NULL THEN len(coaches) > 0 AND len(lag(coaches) OVER career) > 0
        AND NOT list_has_any(coaches, lag(coaches) OVER career) END AS coach_changed
FROM appearances
WINDOW career AS (PARTITION BY id, sport ORDER BY year)"""

COACH_CONVERSION_RATES = f"""
WITH {GAMES}, starts AS (
    SELECT DISTINCT id, sport, event, year, coach_id, EXISTS (
        FROM prizes p
        WHERE p.id = e.id AND p.sport = e.sport AND p.event = e.event AND p.year = e.year
            AND medal IN ('GOLD', 'SILVER', 'BRONZE')
    )::INT AS win
    FROM entries e SEMI JOIN staff USING (coach_id, sport)
    WHERE id IS NOT NULL AND event IS NOT NULL
)
SELECT coach_id, sport, count(*) AS starts, sum(win) AS won, count(DISTINCT id) AS athletes,
    avg(win) AS win_rate, sum(sum(win)) OVER field / sum(count(*)) OVER field AS sport_rate
FROM starts GROUP BY coach_id, sport
WINDOW field AS (PARTITION BY sport)"""

UNMATCHED_MEDALS = f"""
WITH {GAMES}
SELECT id, sport, event, year, medal, CASE
    WHEN id || sport || event || year IS NULL THEN 'null_key'
    WHEN year NOT IN (2012, 2016, 2020) THEN 'other_year'
    WHEN NOT EXISTS (FROM entries e WHERE e.id = p.id AND e.year = p.year) THEN 'unknown_athlete'
    WHEN NOT EXISTS (FROM entries e WHERE e.id = p.id AND e.year = p.year AND e.sport = p.sport)
        THEN 'other_sport'
    ELSE 'other_event' END AS reason
FROM prizes p ANTI JOIN entries USING (id, sport, event, year)"""

COACH_LINK_AUDIT = f"""
WITH {GAMES}, links AS (
    SELECT coach_id, sport, count(*) AS entries, count(DISTINCT id) AS athletes, (
        SELECT count(*) FROM staff s WHERE s.coach_id = e.coach_id AND s.sport = e.sport
    ) AS coach_rows
    FROM entries e GROUP BY coach_id, sport
)
SELECT *, CASE
    WHEN coach_id IS NULL THEN 'no_coach'
    WHEN NOT EXISTS (FROM staff s WHERE s.coach_id = links.coach_id) THEN 'unknown_coach'
    WHEN coach_rows = 0 THEN 'other_sport'
    ELSE 'repeated_coach' END AS reason
FROM links WHERE coach_rows != 1"""

DUPLICATE_AWARD_AUDIT = f"""
WITH {GAMES}, copies AS (
    SELECT id, sport, event, year, count(*) AS entry_rows FROM entries GROUP BY ALL
)
SELECT id, sport, event, year, entry_rows, count(*) // entry_rows AS medal_rows,
    sum(score) AS counted_score, max(score) AS single_score, sum(score) - max(score) AS excess_score
FROM awards JOIN copies USING (id, sport, event, year)
GROUP BY id, sport, event, year, entry_rows HAVING count(*) > 1"""

ATHLETE_NAME_CONFLICTS = f"""
WITH {GAMES}, spellings AS (
    SELECT id, name, count(*) AS entries, min(year) AS first_year, max(year) AS last_year
    FROM entries WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY entries DESC, last_year DESC, name) = 1 AS preferred
FROM spellings QUALIFY count(*) OVER (PARTITION BY id) > 1"""

# DuckDB's levenshtein is byte-based, so first map each character in a name pair to a single byte.
_PAIRS = """pairs AS (
    SELECT a.id AS id_a, b.id AS id_b,
        array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(a.name, letters, bytes), translate(b.name, letters, bytes)) AS edits
    FROM people a JOIN people b ON a.dob = b.dob AND a.sport = b.sport AND a.id < b.id
)"""

ATHLETE_DUPLICATE_CANDIDATES = f"""
WITH {GAMES}, people AS (
    SELECT DISTINCT id, dob, sport, trim(name, ' ') AS name FROM entries WHERE name IS NOT NULL
), {_PAIRS}
SELECT id_a, id_b, min(edits) AS distance FROM pairs WHERE edits <= 2 GROUP BY ALL"""

PADDED_LABEL_AUDIT = f"""
WITH {GAMES}, cells(source, column_name, label) AS (
    SELECT 'athletes', unnest(['sport', 'country', 'event']), unnest([sport, country, event])
    FROM entries
    UNION ALL SELECT 'coaches', 'sport', sport FROM staff
    UNION ALL SELECT 'medals', unnest(['sport', 'event', 'medal']), unnest([sport, event, medal])
    FROM prizes
), labels AS (
    SELECT *, count(*) AS n_rows, trim(label, ' ') AS trimmed FROM cells GROUP BY ALL
)
SELECT p.*, coalesce(c.n_rows, 0) AS clean_rows
FROM labels p LEFT JOIN labels c
    ON c.source = p.source AND c.column_name = p.column_name AND c.label = p.trimmed
WHERE p.label != p.trimmed"""

TRAINING_GROUPS = f"""
WITH RECURSIVE {GAMES}, links AS (
    SELECT DISTINCT unnest(['a' || id, 'c' || coach_id]) AS node,
        unnest(['c' || coach_id, 'a' || id]) AS other
    FROM entries WHERE id IS NOT NULL AND coach_id IS NOT NULL
), lowest(node, label) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM links
    UNION ALL
    SELECT links.other, min(changed.label)
    FROM lowest changed JOIN links USING (node)
    JOIN recurring.lowest known ON known.node = links.other AND changed.label < known.label
    GROUP BY ALL
)
SELECT if(node[1] = 'a', 'athlete', 'coach') AS member_type, node[2:] AS member_id,
    label[2:] AS group_id, count(*) FILTER (node[1] = 'a') OVER (PARTITION BY label) AS athletes,
    count(*) FILTER (node[1] = 'c') OVER (PARTITION BY label) AS coaches
FROM lowest"""

_TRIMMED = (
    "trim(id, ' ') AS id, trim(sport, ' ') AS sport, trim(event, ' ') AS event, year"
)

RESOLVE_ATHLETES_JOB = f"""
WITH RECURSIVE {GAMES}, clean AS (
    SELECT {_TRIMMED}, dob, trim(name, ' ') AS name FROM entries WHERE id IS NOT NULL
), people AS (
    SELECT DISTINCT id, dob, sport, name FROM clean WHERE name IS NOT NULL
), {_PAIRS}, links AS (
    SELECT DISTINCT unnest([id_a, id_b]) AS id, unnest([id_b, id_a]) AS other
    FROM pairs WHERE edits <= 2
), reachable(id, other) AS (
    SELECT id, id FROM clean
    UNION SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other
), persons AS (
    SELECT id, min(other) AS person_id FROM reachable GROUP BY id
), names AS (
    SELECT person_id, name FROM clean JOIN persons USING (id) WHERE name IS NOT NULL
    GROUP BY person_id, name
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, name) = 1
), results AS (
    SELECT id, max(score) AS score
    FROM (SELECT {_TRIMMED}, trim(medal, ' ') AS medal FROM prizes)
    JOIN weights USING (year, medal) JOIN clean USING (id, sport, event, year)
    GROUP BY id, sport, event, year
), scores AS (
    SELECT id, person_id, coalesce(sum(score), 0) AS id_score
    FROM persons LEFT JOIN results USING (id) GROUP BY id, person_id
)
SELECT id, person_id, name AS person_name, id_score,
    sum(id_score) OVER (PARTITION BY person_id) AS person_score
FROM scores LEFT JOIN names USING (person_id)"""
