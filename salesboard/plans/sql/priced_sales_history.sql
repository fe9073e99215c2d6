-- Every attributed payment with a payment day, priced under the agent preset.
WITH lines AS (
    SELECT p.payment_id, s.code, s.channel, s.manager, s.director, CAST(p.paid_at AS DATE) AS paid_date,
           p.product, p.provider, CAST(round(p.amount, 0) AS DECIMAL(18,0)) AS amount,
           replace(strip_accents(lower(p.product)), 'đ', 'd') AS product_key,
           replace(strip_accents(lower(p.provider)), 'đ', 'd') AS provider_key
    FROM payments p
    JOIN staff s ON s.phone = p.seller_phone
    WHERE p.paid_at IS NOT NULL
),
priced AS (
    SELECT *, CAST(CASE
        WHEN product_key LIKE '%trach nhiem dan su%' OR product_key LIKE '%vat chat xe o to' THEN round(amount / 1.1, 0)
        WHEN product_key = 'trach nhiem san pham' THEN round(amount / 1.05, 0)
        ELSE amount END AS DECIMAL(18,0)) AS net_revenue
    FROM lines
)
SELECT l.payment_id, l.code, l.channel, l.manager, l.director, l.paid_date, l.product, l.provider, l.amount,
       l.net_revenue,
       CAST(r.bonus_rate * l.net_revenue AS DECIMAL(28,6)) AS est_bonus,
       CAST(r.conversion_rate * l.net_revenue AS DECIMAL(28,6)) AS converted_sales
FROM priced l
LEFT JOIN rates r
  ON replace(strip_accents(lower(r.provider)), 'đ', 'd') = l.provider_key
 AND replace(strip_accents(lower(r.product)), 'đ', 'd') = l.product_key
