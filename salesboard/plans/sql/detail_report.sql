-- This month's priced sales of the Core Agency channel, reported as of the
-- latest payment day of the feed.  DuckDB dialect; fold(x) is written as
-- replace(strip_accents(lower(x)), 'đ', 'd').
WITH params AS (
    SELECT max(CAST(paid_at AS DATE)) AS as_of FROM payments
),
lines AS (
    SELECT s.code, s.name, s.title, s.channel, CAST(p.paid_at AS DATE) AS paid_date, p.product, p.provider,
           s.manager, s.director, upper(p.sales_channel) AS sales_channel, s.started_at, p.insurance_type,
           CAST(round(p.amount, 0) AS DECIMAL(18,0)) AS amount,
           replace(strip_accents(lower(p.product)), 'đ', 'd') AS product_key,
           replace(strip_accents(lower(p.provider)), 'đ', 'd') AS provider_key
    FROM payments p
    JOIN staff s ON s.phone = p.seller_phone
    CROSS JOIN params
    WHERE replace(strip_accents(lower(s.channel)), 'đ', 'd') = 'core agency'
      AND CAST(p.paid_at AS DATE) >= date_trunc('month', params.as_of)
      AND CAST(p.paid_at AS DATE) < date_trunc('month', params.as_of) + INTERVAL 1 MONTH
),
priced AS (
    SELECT *, CAST(CASE
        WHEN product_key LIKE '%trach nhiem dan su%' OR product_key LIKE '%vat chat xe o to' THEN round(amount / 1.1, 0)
        WHEN product_key = 'trach nhiem san pham' THEN round(amount / 1.05, 0)
        ELSE amount END AS DECIMAL(18,0)) AS net_revenue
    FROM lines
)
SELECT l.code, l.name, l.title, l.channel, l.paid_date, l.product, l.provider, l.manager, l.director,
       l.sales_channel, l.started_at, l.insurance_type, l.amount, l.net_revenue,
       CAST(r.conversion_rate * l.net_revenue AS DECIMAL(28,6)) AS converted_sales,
       CAST(r.bonus_rate * l.net_revenue AS DECIMAL(28,6)) AS est_bonus
FROM priced l
LEFT JOIN rates r
  ON replace(strip_accents(lower(r.provider)), 'đ', 'd') = l.provider_key
 AND replace(strip_accents(lower(r.product)), 'đ', 'd') = l.product_key
