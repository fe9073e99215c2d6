-- From reported to real sales per month, by removing one cause after another
-- from the payment lines.  DuckDB dialect.
WITH numbered AS (
    SELECT paid_at, seller_phone, coalesce(amount, 0) AS amount,
           row_number() OVER (PARTITION BY payment_id, loaded_at) AS copy,
           loaded_at = max(loaded_at) OVER (PARTITION BY payment_id) AS latest
    FROM payments
),
lines AS (
    SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, amount, copy, latest,
           (SELECT count(*) FROM staff WHERE phone = seller_phone) AS matches
    FROM numbered
    WHERE paid_at IS NOT NULL
),
sums AS (
    SELECT month, sum(amount * matches) AS reported,
           coalesce(sum(amount * matches) FILTER (copy = 1), 0) AS single,
           coalesce(sum(amount * matches) FILTER (copy = 1 AND latest), 0) AS current,
           coalesce(sum(amount) FILTER (copy = 1 AND latest), 0) AS real_amount
    FROM lines
    WHERE matches > 0
    GROUP BY month
)
SELECT month, CAST(reported AS DECIMAL(38,2)) AS reported_amount,
       CAST(reported - single AS DECIMAL(38,2)) AS repeated_deliveries,
       CAST(single - current AS DECIMAL(38,2)) AS superseded_versions,
       CAST(current - real_amount AS DECIMAL(38,2)) AS repeated_matches,
       CAST(real_amount AS DECIMAL(38,2)) AS real_amount
FROM sums
