-- This month's money per folded director of the sellers, director tax preset.
WITH params AS (
    SELECT max(CAST(paid_at AS DATE)) AS as_of,
           CAST(date_trunc('month', max(CAST(paid_at AS DATE))) AS DATE) AS m0
    FROM payments
),
lines AS (
    SELECT s.code, s.name, s.title, s.channel, s.started_at, s.manager, s.director,
           CAST(round(p.amount, 0) AS DECIMAL(18,0)) AS amount,
           replace(strip_accents(lower(p.product)), 'đ', 'd') AS product_key,
           replace(strip_accents(lower(p.provider)), 'đ', 'd') AS provider_key
    FROM payments p
    JOIN staff s ON s.phone = p.seller_phone
    CROSS JOIN params
    WHERE replace(strip_accents(lower(s.channel)), 'đ', 'd') = 'core agency'
      AND CAST(p.paid_at AS DATE) >= params.m0
      AND CAST(p.paid_at AS DATE) < params.m0 + INTERVAL 1 MONTH
),
priced AS (
    SELECT *, CAST(CASE
        WHEN product_key LIKE '%trach nhiem dan su%' OR product_key LIKE '%bhvcoto' THEN round(amount / 1.1, 0)
        WHEN product_key = 'trach nhiem san pham' THEN round(amount / 1.05, 0)
        ELSE amount END AS DECIMAL(18,0)) AS net_revenue
    FROM lines
),
totals AS (
    SELECT l.code, l.name, l.title, l.channel, l.started_at, l.manager, l.director,
           sum(l.amount) AS amount,
           sum(r.conversion_rate * l.net_revenue) AS converted_sales,
           sum(l.net_revenue) AS net_revenue,
           sum(r.bonus_rate * l.net_revenue) AS est_bonus
    FROM priced l
    LEFT JOIN rates r
      ON replace(strip_accents(lower(r.provider)), 'đ', 'd') = l.provider_key
     AND replace(strip_accents(lower(r.product)), 'đ', 'd') = l.product_key
    GROUP BY ALL
),
sales AS (
    SELECT replace(strip_accents(lower(director)), 'đ', 'd') AS director_key, min(director) AS director,
           sum(amount) AS amount, sum(converted_sales) AS converted_sales,
           sum(net_revenue) AS net_revenue, sum(est_bonus) AS est_bonus
    FROM totals
    WHERE director IS NOT NULL AND director <> '0'
    GROUP BY 1
)
SELECT director_key, director, CAST(amount AS DECIMAL(38,0)) AS amount,
       CAST(converted_sales AS DECIMAL(38,6)) AS converted_sales, CAST(net_revenue AS DECIMAL(38,0)) AS net_revenue,
       CAST(est_bonus AS DECIMAL(38,6)) AS est_bonus
FROM sales
