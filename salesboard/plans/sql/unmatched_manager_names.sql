-- Manager values naming no manager exactly, with rows carrying them and
-- whether a manager matches after folding and trimming.
WITH names AS (SELECT name FROM staff WHERE upper(title) LIKE '%BDM%' AND name IS NOT NULL),
vals AS (SELECT manager, count(*) AS agents FROM staff WHERE manager IS NOT NULL GROUP BY manager)
SELECT v.manager, v.agents,
       EXISTS (SELECT 1 FROM names n
               WHERE trim(replace(strip_accents(lower(nfc_normalize(n.name))), 'đ', 'd'))
                   = trim(replace(strip_accents(lower(nfc_normalize(v.manager))), 'đ', 'd'))) AS loose_match
FROM vals v
WHERE v.manager NOT IN (SELECT name FROM names)
