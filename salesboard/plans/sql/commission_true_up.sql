-- Commission per agent and month in two states of the feed: as of the month's end, and now.
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', paid_at) AS DATE) AS month FROM payments WHERE paid_at IS NOT NULL
),
states AS (
    SELECT month, 'closed' AS state, p.*
    FROM months JOIN payments p ON p.loaded_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, payment_id ORDER BY loaded_at DESC) = 1
    UNION ALL
    SELECT month, 'now', p.*
    FROM months JOIN (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1) p
      ON date_trunc('month', p.paid_at) = month
),
lines AS (
    SELECT s.month, s.state, s.payment_id, s.loaded_at, trim(f.code, ' ') AS code, round(s.amount, 0) AS amount,
           replace(strip_accents(lower(s.product)), 'đ', 'd') AS product_key,
           replace(strip_accents(lower(s.provider)), 'đ', 'd') AS provider_key
    FROM states s JOIN staff f ON f.phone = s.seller_phone
    WHERE date_trunc('month', s.paid_at) = s.month AND replace(strip_accents(lower(f.channel)), 'đ', 'd') = 'core agency'
),
priced AS (
    SELECT l.*, r.bonus_rate * CAST(round(l.amount / CASE
               WHEN l.product_key LIKE '%trach nhiem dan su%' OR l.product_key LIKE '%vat chat xe o to' THEN 1.1
               WHEN l.product_key = 'trach nhiem san pham' THEN 1.05 ELSE 1 END, 0) AS DECIMAL(18,0)) AS bonus
    FROM lines l LEFT JOIN rates r
      ON replace(strip_accents(lower(r.provider)), 'đ', 'd') = l.provider_key
     AND replace(strip_accents(lower(r.product)), 'đ', 'd') = l.product_key
),
changed AS (
    SELECT month, code, count(DISTINCT payment_id) AS changed_payments
    FROM (SELECT month, code, payment_id FROM lines GROUP BY month, code, payment_id, loaded_at HAVING count(DISTINCT state) = 1)
    GROUP BY month, code
),
sums AS (
    SELECT month, code, CAST(coalesce(sum(bonus) FILTER (state = 'closed'), 0) AS DECIMAL(38,6)) AS closed_bonus,
           CAST(coalesce(sum(bonus) FILTER (state = 'now'), 0) AS DECIMAL(38,6)) AS due_bonus
    FROM priced GROUP BY month, code
)
SELECT month, code, closed_bonus, due_bonus, CAST(due_bonus - closed_bonus AS DECIMAL(38,6)) AS adjustment,
       coalesce(changed_payments, 0) AS changed_payments
FROM sums LEFT JOIN changed USING (month, code)
