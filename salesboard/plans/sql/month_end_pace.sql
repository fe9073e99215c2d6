-- Month-to-date raw amount per folded director against the same period of
-- last month, every channel, as of the latest payment day.
WITH params AS (
    SELECT max(CAST(paid_at AS DATE)) AS as_of,
           CAST(date_trunc('month', max(CAST(paid_at AS DATE))) AS DATE) AS m0
    FROM payments
),
rows AS (
    SELECT replace(strip_accents(lower(s.director)), 'đ', 'd') AS director_key,
           CASE WHEN CAST(p.paid_at AS DATE) BETWEEN params.m0 AND params.as_of THEN p.amount END AS mtd,
           CASE WHEN CAST(p.paid_at AS DATE) >= params.m0 - INTERVAL 1 MONTH
                 AND CAST(p.paid_at AS DATE) <= params.as_of - INTERVAL 1 MONTH THEN p.amount END AS same_period,
           (CAST(p.paid_at AS DATE) BETWEEN params.m0 AND params.as_of) AS in_mtd,
           (CAST(p.paid_at AS DATE) >= params.m0 - INTERVAL 1 MONTH
                 AND CAST(p.paid_at AS DATE) <= params.as_of - INTERVAL 1 MONTH) AS in_same
    FROM payments p
    JOIN staff s ON s.phone = p.seller_phone
    CROSS JOIN params
    WHERE s.director IS NOT NULL
),
sums AS (
    SELECT director_key, CAST(sum(mtd) AS DECIMAL(30,2)) AS mtd_amount,
           CAST(sum(same_period) AS DECIMAL(30,2)) AS same_period_amount
    FROM rows
    WHERE in_mtd OR in_same
    GROUP BY director_key
)
SELECT director_key, mtd_amount, same_period_amount,
       CAST(mtd_amount AS DOUBLE) / NULLIF(CAST(same_period_amount AS DOUBLE), 0) - 1.0 AS growth
FROM sums
