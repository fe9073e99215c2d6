-- This month's Core Agency lines with their rates.
WITH params AS (
    SELECT max(CAST(paid_at AS DATE)) AS as_of,
           CAST(date_trunc('month', max(CAST(paid_at AS DATE))) AS DATE) AS m0
    FROM payments
),
lines AS (
    SELECT p.payment_id, s.code, CAST(p.paid_at AS DATE) AS paid_date, p.product, p.provider, params.as_of,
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
        WHEN product_key LIKE '%trach nhiem dan su%' OR product_key LIKE '%vat chat xe o to' THEN round(amount / 1.1, 0)
        WHEN product_key = 'trach nhiem san pham' THEN round(amount / 1.05, 0)
        ELSE amount END AS DECIMAL(18,0)) AS net_revenue
    FROM lines
),
rated AS (
    SELECT l.payment_id, l.code, l.paid_date, l.product, l.provider, l.amount, l.net_revenue,
           CASE WHEN l.paid_date = l.as_of THEN l.amount END AS today_amount,
           r.bonus_rate, r.conversion_rate,
           CAST(r.bonus_rate * l.net_revenue AS DECIMAL(28,6)) AS est_bonus,
           CAST(r.conversion_rate * l.net_revenue AS DECIMAL(28,6)) AS converted_sales
    FROM priced l
    LEFT JOIN rates r
      ON replace(strip_accents(lower(r.provider)), 'đ', 'd') = l.provider_key
     AND replace(strip_accents(lower(r.product)), 'đ', 'd') = l.product_key
)
SELECT payment_id, code, paid_date, product, provider, amount, bonus_rate, conversion_rate
FROM rated
