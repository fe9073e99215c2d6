-- Names and manager values that fold (NFC, lower case, accents removed,
-- trimmed) to one key but are written in more than one way.
WITH vals AS (
    SELECT name AS value FROM staff WHERE name IS NOT NULL
    UNION ALL
    SELECT manager FROM staff WHERE manager IS NOT NULL
),
keys AS (
    SELECT trim(replace(strip_accents(lower(nfc_normalize(value))), 'đ', 'd')) AS name_key,
           count(DISTINCT value) AS spellings, min(value) AS first_spelling
    FROM vals GROUP BY 1 HAVING count(DISTINCT value) >= 2
),
row_keys AS (
    SELECT trim(replace(strip_accents(lower(nfc_normalize(name))), 'đ', 'd')) AS nk,
           trim(replace(strip_accents(lower(nfc_normalize(manager))), 'đ', 'd')) AS mk
    FROM staff
)
SELECT k.name_key, k.spellings,
       (SELECT count(*) FROM row_keys r WHERE r.nk = k.name_key OR r.mk = k.name_key) AS rows,
       (SELECT count(*) FROM staff s WHERE s.manager = k.first_spelling) AS exact_manager_rows
FROM keys k
