-- Unrated products with the longest rated name that they contain as whole words.
WITH sold AS (
    SELECT replace(strip_accents(lower(provider)), 'đ', 'd') AS provider_key, replace(strip_accents(lower(product)), 'đ', 'd') AS product_key,
           count(*) AS payment_rows, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
    FROM payments WHERE provider IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2
),
rated AS (
    SELECT replace(strip_accents(lower(provider)), 'đ', 'd') AS provider_key, replace(strip_accents(lower(product)), 'đ', 'd') AS product_key,
           trim(regexp_replace(provider_key, '[^\p{L}\p{N}]+', ' ', 'g')) AS insurer,
           trim(regexp_replace(product_key, '[^\p{L}\p{N}]+', ' ', 'g')) AS name, bonus_rate, conversion_rate
    FROM rates
),
unrated AS (
    SELECT *, trim(regexp_replace(provider_key, '[^\p{L}\p{N}]+', ' ', 'g')) AS insurer,
           (SELECT name FROM (SELECT DISTINCT name FROM rated WHERE name <> '') r
            WHERE contains(' ' || trim(regexp_replace(s.product_key, '[^\p{L}\p{N}]+', ' ', 'g')) || ' ', ' ' || r.name || ' ')
            ORDER BY length(name) DESC, name LIMIT 1) AS named_product
    FROM sold s WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.provider_key = s.provider_key AND r.product_key = s.product_key)
)
SELECT u.provider_key, u.product_key, payment_rows, amount, named_product,
       CASE WHEN count(*) = count(r.bonus_rate) AND count(DISTINCT r.bonus_rate) = 1 THEN min(r.bonus_rate) END AS bonus_rate,
       CASE WHEN count(*) = count(r.conversion_rate) AND count(DISTINCT r.conversion_rate) = 1 THEN min(r.conversion_rate) END AS conversion_rate
FROM unrated u LEFT JOIN rated r ON r.insurer = u.insurer AND r.name = u.named_product
GROUP BY u.provider_key, u.product_key, payment_rows, amount, named_product
