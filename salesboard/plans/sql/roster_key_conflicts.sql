-- Trimmed codes and phones on more than one roster row.
WITH keyed AS (
    SELECT 'code' AS kind, trim(code) AS value, * FROM staff WHERE code IS NOT NULL
    UNION ALL
    SELECT 'phone' AS kind, phone AS value, * FROM staff WHERE phone IS NOT NULL
)
SELECT kind, value, count(*) AS rows,
       count(DISTINCT row(trim(code), name, title, channel, phone, status, started_at, manager, director)) = 1
           AS identical,
       count(DISTINCT name) AS names
FROM keyed
GROUP BY kind, value
HAVING count(*) >= 2
