-- Insurer and product combinations of this month's Core Agency lines that no
-- rates row prices.
WITH params AS (
    SELECT CAST(date_trunc('month', max(CAST(paid_at AS DATE))) AS DATE) AS m0 FROM payments
),
lines AS (
    SELECT p.provider, p.product, CAST(round(p.amount, 0) AS DECIMAL(18,0)) AS amount
    FROM payments p
    JOIN staff s ON s.phone = p.seller_phone
    CROSS JOIN params
    WHERE replace(strip_accents(lower(s.channel)), 'đ', 'd') = 'core agency'
      AND CAST(p.paid_at AS DATE) >= params.m0
      AND CAST(p.paid_at AS DATE) < params.m0 + INTERVAL 1 MONTH
)
SELECT provider, product, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,0)) AS amount
FROM lines l
WHERE NOT EXISTS (
    SELECT 1 FROM rates r
    WHERE replace(strip_accents(lower(r.provider)), 'đ', 'd') = replace(strip_accents(lower(l.provider)), 'đ', 'd')
      AND replace(strip_accents(lower(r.product)), 'đ', 'd') = replace(strip_accents(lower(l.product)), 'đ', 'd')
)
GROUP BY provider, product
