-- Core Agency sales by whole months between the seller's start month and the
-- paid month, agent tax preset: selling agents, converted sales, amount.
WITH lines AS (
    SELECT CAST(date_trunc('month', CAST(p.paid_at AS DATE)) AS DATE) AS month, s.code, s.started_at,
           CAST(round(p.amount, 0) AS DECIMAL(18,0)) AS amount,
           replace(strip_accents(lower(p.product)), 'đ', 'd') AS product_key,
           replace(strip_accents(lower(p.provider)), 'đ', 'd') AS provider_key
    FROM payments p
    JOIN staff s ON s.phone = p.seller_phone
    WHERE replace(strip_accents(lower(s.channel)), 'đ', 'd') = 'core agency' AND p.paid_at IS NOT NULL
      AND s.started_at IS NOT NULL
),
priced AS (
    SELECT l.*, r.conversion_rate, CAST(CASE
        WHEN product_key LIKE '%trach nhiem dan su%' OR product_key LIKE '%vat chat xe o to' THEN round(amount / 1.1, 0)
        WHEN product_key = 'trach nhiem san pham' THEN round(amount / 1.05, 0)
        ELSE amount END AS DECIMAL(18,0)) AS net_revenue
    FROM lines l
    LEFT JOIN rates r
      ON replace(strip_accents(lower(r.provider)), 'đ', 'd') = l.provider_key
     AND replace(strip_accents(lower(r.product)), 'đ', 'd') = l.product_key
),
tenure AS (
    SELECT *, CAST(date_diff('month', CAST(date_trunc('month', CAST(started_at AS DATE)) AS DATE), month) AS INTEGER)
               AS tenure_months
    FROM priced
)
SELECT tenure_months, count(DISTINCT trim(code)) AS agents,
       CAST(sum(conversion_rate * net_revenue) AS DECIMAL(38,6)) AS converted_sales,
       CAST(sum(amount) AS DECIMAL(38,0)) AS amount,
       CAST(sum(conversion_rate * net_revenue) AS DOUBLE) / CAST(count(DISTINCT trim(code)) AS DOUBLE)
           AS converted_per_agent
FROM tenure
GROUP BY tenure_months
