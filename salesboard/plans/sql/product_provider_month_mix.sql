-- Monthly Core Agency sales mix per folded insurer and product, agent tax
-- preset.
WITH lines AS (
    SELECT CAST(date_trunc('month', CAST(p.paid_at AS DATE)) AS DATE) AS month,
           CAST(round(p.amount, 0) AS DECIMAL(18,0)) AS amount,
           replace(strip_accents(lower(p.product)), 'đ', 'd') AS product_key,
           replace(strip_accents(lower(p.provider)), 'đ', 'd') AS provider_key
    FROM payments p
    JOIN staff s ON s.phone = p.seller_phone
    WHERE replace(strip_accents(lower(s.channel)), 'đ', 'd') = 'core agency' AND p.paid_at IS NOT NULL
),
priced AS (
    SELECT l.*, r.conversion_rate, r.bonus_rate, CAST(CASE
        WHEN product_key LIKE '%trach nhiem dan su%' OR product_key LIKE '%vat chat xe o to' THEN round(amount / 1.1, 0)
        WHEN product_key = 'trach nhiem san pham' THEN round(amount / 1.05, 0)
        ELSE amount END AS DECIMAL(18,0)) AS net_revenue
    FROM lines l
    LEFT JOIN rates r
      ON replace(strip_accents(lower(r.provider)), 'đ', 'd') = l.provider_key
     AND replace(strip_accents(lower(r.product)), 'đ', 'd') = l.product_key
)
SELECT month, provider_key, product_key, count(*) AS lines, count(conversion_rate) AS rated_lines,
       CAST(sum(amount) AS DECIMAL(28,0)) AS amount, CAST(sum(net_revenue) AS DECIMAL(28,0)) AS net_revenue,
       CAST(sum(bonus_rate * net_revenue) AS DECIMAL(38,6)) AS est_bonus,
       CAST(sum(conversion_rate * net_revenue) AS DECIMAL(38,6)) AS converted_sales
FROM priced
GROUP BY 1, 2, 3
