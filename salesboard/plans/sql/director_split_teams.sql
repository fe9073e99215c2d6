-- Agents whose folded director differs from the director of the manager they
-- name exactly (NULL counts as a value).
SELECT a.code, a.director AS agent_director, m.name AS manager_name, m.director AS manager_director
FROM staff a
JOIN staff m ON m.name = a.manager AND upper(m.title) LIKE '%BDM%'
WHERE a.manager IS NOT NULL
  AND replace(strip_accents(lower(a.director)), 'đ', 'd')
      IS DISTINCT FROM replace(strip_accents(lower(m.director)), 'đ', 'd')
