-- Estimated commission per trimmed seller code for the month of the latest
-- payment day, Core Agency, agent tax preset.
WITH params AS (
    SELECT CAST(date_trunc('month', max(CAST(paid_at AS DATE))) AS DATE) AS m0 FROM payments
),
lines AS (
    SELECT trim(s.code) AS code, CAST(round(p.amount, 0) AS DECIMAL(18,0)) AS amount,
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
    SELECT l.code, r.bonus_rate, CAST(CASE
        WHEN product_key LIKE '%trach nhiem dan su%' OR product_key LIKE '%vat chat xe o to' THEN round(amount / 1.1, 0)
        WHEN product_key = 'trach nhiem san pham' THEN round(amount / 1.05, 0)
        ELSE amount END AS DECIMAL(18,0)) AS net_revenue
    FROM lines l
    LEFT JOIN rates r
      ON replace(strip_accents(lower(r.provider)), 'đ', 'd') = l.provider_key
     AND replace(strip_accents(lower(r.product)), 'đ', 'd') = l.product_key
)
SELECT code, count(*) AS lines, CAST(sum(net_revenue) AS DECIMAL(28,0)) AS net_revenue,
       CAST(sum(bonus_rate * net_revenue) AS DECIMAL(38,6)) AS est_bonus,
       CAST(coalesce(sum(CASE WHEN bonus_rate IS NULL THEN net_revenue END), 0) AS DECIMAL(28,0))
           AS unrated_net_revenue
FROM priced
GROUP BY code
