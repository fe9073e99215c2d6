-- Payment versions whose amount is 100 times the median of their product or more, or that much smaller.
WITH versions AS (
    SELECT DISTINCT payment_id, loaded_at, paid_at, seller_phone, product, amount, abs(amount) AS size,
           replace(strip_accents(lower(product)), 'đ', 'd') AS product_key
    FROM payments WHERE amount <> 0
),
typical AS (SELECT product_key, quantile_disc(size, 0.5) AS typical_amount FROM versions GROUP BY product_key)
SELECT payment_id, loaded_at, paid_at, seller_phone, product, amount, CAST(typical_amount AS DECIMAL(20,2)) AS typical_amount,
       CAST(size AS DOUBLE) / CAST(typical_amount AS DOUBLE) AS ratio
FROM versions v JOIN typical t ON t.product_key IS NOT DISTINCT FROM v.product_key
WHERE size >= CAST(typical_amount AS DECIMAL(30,2)) * 100 OR CAST(size AS DECIMAL(30,2)) * 100 <= typical_amount
