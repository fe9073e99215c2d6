-- Folded insurer and product pairs with more than one rates row.
SELECT replace(strip_accents(lower(provider)), 'đ', 'd') AS provider_key,
       replace(strip_accents(lower(product)), 'đ', 'd') AS product_key,
       count(*) AS rows, count(DISTINCT bonus_rate) AS distinct_bonus,
       count(DISTINCT conversion_rate) AS distinct_conversion
FROM rates
GROUP BY 1, 2
HAVING count(*) >= 2
