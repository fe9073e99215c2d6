-- Counted agents and new hires (hire window = month of the latest payment
-- day) per manager that somebody names exactly.
WITH params AS (
    SELECT CAST(date_trunc('month', max(CAST(paid_at AS DATE))) AS DATE) AS m0 FROM payments
),
managers AS (
    SELECT DISTINCT code, name FROM staff WHERE upper(title) LIKE '%BDM%'
)
SELECT m.code, m.name,
       count(DISTINCT CASE WHEN replace(strip_accents(lower(s.status)), 'đ', 'd') IN ('a', 'p')
                            AND replace(strip_accents(lower(s.title)), 'đ', 'd') IN ('dsa', 'agency')
                           THEN s.code END) AS headcount,
       count(DISTINCT CASE WHEN replace(strip_accents(lower(s.status)), 'đ', 'd') IN ('a', 'p')
                            AND replace(strip_accents(lower(s.title)), 'đ', 'd') IN ('dsa', 'agency')
                            AND CAST(s.started_at AS DATE) >= params.m0
                            AND CAST(s.started_at AS DATE) < params.m0 + INTERVAL 1 MONTH
                           THEN s.code END) AS new_hires
FROM managers m
JOIN staff s ON s.manager = m.name
CROSS JOIN params
GROUP BY m.code, m.name
