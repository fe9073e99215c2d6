-- Distinct selling agents of Core Agency this month per folded manager name.
WITH params AS (
    SELECT CAST(date_trunc('month', max(CAST(paid_at AS DATE))) AS DATE) AS m0 FROM payments
),
sellers AS (
    SELECT DISTINCT s.code, s.name, s.title, s.channel, s.started_at, s.manager, s.director
    FROM payments p
    JOIN staff s ON s.phone = p.seller_phone
    CROSS JOIN params
    WHERE replace(strip_accents(lower(s.channel)), 'đ', 'd') = 'core agency'
      AND CAST(p.paid_at AS DATE) >= params.m0
      AND CAST(p.paid_at AS DATE) < params.m0 + INTERVAL 1 MONTH
)
SELECT replace(strip_accents(lower(manager)), 'đ', 'd') AS manager_key, min(manager) AS manager,
       count(DISTINCT code) AS active_agents
FROM sellers
WHERE title IS NOT NULL AND upper(title) NOT LIKE '%BDM%' AND manager IS NOT NULL
GROUP BY 1
