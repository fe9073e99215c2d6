-- Each staff code with its manager's and director's codes, or why its place is unclear.
WITH keyed AS (
    SELECT trim(code, ' ') AS code, started_at, name AS raw_name, title AS raw_title, channel AS raw_channel, phone AS raw_phone, status AS raw_status,
           nullif(trim(replace(strip_accents(lower(name)), 'đ', 'd'), ' '), '') AS name_key,
           nullif(trim(replace(strip_accents(lower(title)), 'đ', 'd'), ' '), '') AS title_key,
           nullif(trim(replace(strip_accents(lower(channel)), 'đ', 'd'), ' '), '') AS channel_key,
           nullif(trim(replace(strip_accents(lower(phone)), 'đ', 'd'), ' '), '') AS phone_key,
           nullif(trim(replace(strip_accents(lower(status)), 'đ', 'd'), ' '), '') AS status_key,
           nullif(trim(replace(strip_accents(lower(manager)), 'đ', 'd'), ' '), '') AS manager_key,
           nullif(trim(replace(strip_accents(lower(director)), 'đ', 'd'), ' '), '') AS director_key
    FROM staff
),
states AS (
    SELECT code, count(*) AS n FROM (
        SELECT DISTINCT code, started_at, name_key, title_key, channel_key, phone_key, status_key, manager_key, director_key FROM keyed)
    GROUP BY code
),
people AS (
    SELECT k.*, s.n > 1 AS conflict,
           row_number() OVER (PARTITION BY k.code ORDER BY raw_name NULLS FIRST, raw_title NULLS FIRST, raw_channel NULLS FIRST, raw_phone NULLS FIRST, raw_status NULLS FIRST, started_at NULLS FIRST) AS place
    FROM keyed k JOIN states s ON s.code IS NOT DISTINCT FROM k.code
),
placed AS (
    SELECT p.*, (SELECT count(DISTINCT code) FROM keyed m WHERE m.title_key LIKE '%bdm%' AND m.name_key = p.manager_key) AS managers,
           (SELECT min(code) FROM keyed m WHERE m.title_key LIKE '%bdm%' AND m.name_key = p.manager_key) AS manager,
           (SELECT count(DISTINCT code) FROM keyed m WHERE m.title_key LIKE '%bdd%' AND m.name_key = p.director_key) AS directors,
           (SELECT min(code) FROM keyed m WHERE m.title_key LIKE '%bdd%' AND m.name_key = p.director_key) AS director
    FROM people p WHERE place = 1
)
SELECT code, raw_name AS name, raw_title AS title, raw_channel AS channel, raw_phone AS phone, raw_status AS status, started_at,
       CASE WHEN NOT conflict AND managers = 1 THEN manager END AS manager_code,
       CASE WHEN NOT conflict AND directors = 1 THEN director END AS director_code,
       CASE WHEN conflict THEN 'conflicting_rows'
            WHEN manager_key IS NULL AND title_key IN ('dsa', 'agency') THEN 'no_manager'
            WHEN manager_key IS NOT NULL AND managers = 0 THEN 'unknown_manager'
            WHEN managers > 1 THEN 'several_managers'
            WHEN directors <> 1 AND (title_key IS NULL OR title_key NOT LIKE '%bdd%') THEN 'no_director' END AS reason
FROM placed
