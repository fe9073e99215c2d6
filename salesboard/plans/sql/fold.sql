-- Every manager value on the roster with its folded key.
SELECT manager, replace(strip_accents(lower(manager)), 'đ', 'd') AS manager_key
FROM (SELECT DISTINCT manager FROM staff)
