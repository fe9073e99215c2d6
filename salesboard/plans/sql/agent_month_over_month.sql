-- Raw amount per trimmed seller code this month, last month and in the same
-- period of last month, every channel, as of the latest payment day.
WITH params AS (
    SELECT max(CAST(paid_at AS DATE)) AS as_of,
           CAST(date_trunc('month', max(CAST(paid_at AS DATE))) AS DATE) AS m0
    FROM payments
),
rows AS (
    SELECT trim(s.code) AS code, CAST(p.paid_at AS DATE) AS d, p.amount, params.*
    FROM payments p
    JOIN staff s ON s.phone = p.seller_phone
    CROSS JOIN params
    WHERE CAST(p.paid_at AS DATE) >= params.m0 - INTERVAL 1 MONTH
      AND CAST(p.paid_at AS DATE) < params.m0 + INTERVAL 1 MONTH
),
sums AS (
    SELECT code,
           CAST(sum(CASE WHEN d >= m0 THEN amount END) AS DECIMAL(30,2)) AS this_month,
           CAST(sum(CASE WHEN d < m0 THEN amount END) AS DECIMAL(30,2)) AS prev_month,
           CAST(sum(CASE WHEN d < m0 AND d <= as_of - INTERVAL 1 MONTH THEN amount END) AS DECIMAL(30,2)) AS same_period
    FROM rows
    GROUP BY code
)
SELECT code, this_month, prev_month, same_period, CAST(this_month - prev_month AS DECIMAL(31,2)) AS change
FROM sums
