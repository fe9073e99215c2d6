-- Roster rows with title DSA, Agency or BDM_DV (folded).
SELECT code, name, title, channel, phone, status, started_at, manager, director
FROM staff
WHERE replace(strip_accents(lower(title)), 'đ', 'd') IN ('dsa', 'agency', 'bdm_dv')
