-- The reporting calendar: latest payment day, its month, last month and the same-period cut.
WITH params AS (SELECT max(CAST(paid_at AS DATE)) AS as_of, count(*) AS payments FROM payments)
SELECT as_of, CAST(date_trunc('month', as_of) AS DATE) AS month_start,
       CAST(date_trunc('month', as_of) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end,
       CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) AS prev_month_start,
       CAST(as_of - INTERVAL 1 MONTH AS DATE) AS same_period_end, payments
FROM params
