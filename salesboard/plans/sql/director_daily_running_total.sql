-- Daily and month-to-date whole amount per folded director for every day of
-- the month of the latest payment day, Core Agency.
WITH params AS (
    SELECT CAST(date_trunc('month', max(CAST(paid_at AS DATE))) AS DATE) AS m0 FROM payments
),
daily AS (
    SELECT replace(strip_accents(lower(s.director)), 'đ', 'd') AS director_key, CAST(p.paid_at AS DATE) AS day,
           sum(CAST(round(p.amount, 0) AS DECIMAL(18,0))) AS day_amount
    FROM payments p
    JOIN staff s ON s.phone = p.seller_phone
    CROSS JOIN params
    WHERE replace(strip_accents(lower(s.channel)), 'đ', 'd') = 'core agency'
      AND CAST(p.paid_at AS DATE) >= params.m0
      AND CAST(p.paid_at AS DATE) < params.m0 + INTERVAL 1 MONTH
      AND p.amount IS NOT NULL
    GROUP BY 1, 2
),
days AS (
    SELECT k.director_key, CAST(d.day AS DATE) AS day
    FROM (SELECT DISTINCT director_key FROM daily) k
    CROSS JOIN params
    CROSS JOIN generate_series(params.m0, params.m0 + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY) AS d(day)
),
filled AS (
    SELECT days.director_key, days.day, CAST(coalesce(daily.day_amount, 0) AS DECIMAL(28,0)) AS day_amount
    FROM days
    LEFT JOIN daily ON daily.director_key IS NOT DISTINCT FROM days.director_key AND daily.day = days.day
)
SELECT director_key, day, day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY director_key ORDER BY day) AS DECIMAL(38,0)) AS mtd_amount
FROM filled
