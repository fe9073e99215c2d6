-- Failing roster rows per validation rule; all eight rules present.
WITH phones AS (SELECT phone, count(*) AS n FROM staff WHERE phone IS NOT NULL GROUP BY phone),
codes AS (SELECT trim(code) AS c, count(*) AS n FROM staff GROUP BY 1),
flags AS (
    SELECT count(*) FILTER (WHERE phone IS NULL) AS null_phone,
           (SELECT coalesce(sum(n), 0) FROM phones WHERE n > 1) AS shared_phone,
           (SELECT coalesce(sum(n), 0) FROM codes WHERE n > 1) AS repeated_code,
           count(*) FILTER (WHERE code <> trim(code) OR name <> trim(name) OR manager <> trim(manager)) AS padded_text,
           count(*) FILTER (WHERE started_at IS NULL) AS null_started_at,
           count(*) FILTER (WHERE director = '0') AS zero_director,
           count(*) FILTER (WHERE director IS NULL) AS null_director,
           count(*) FILTER (WHERE manager IS NOT NULL AND manager NOT IN (
               SELECT name FROM staff WHERE upper(title) LIKE '%BDM%' AND name IS NOT NULL)) AS unknown_manager
    FROM staff
)
SELECT "check", CAST(failing_rows AS BIGINT) AS failing_rows
FROM flags
UNPIVOT (failing_rows FOR "check" IN (null_phone, shared_phone, repeated_code, padded_text, null_started_at,
                                      zero_director, null_director, unknown_manager))
