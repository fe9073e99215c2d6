-- Core Agency sales paid on the latest payment day per (director, manager).
WITH params AS (SELECT max(CAST(paid_at AS DATE)) AS as_of FROM payments)
SELECT s.director, s.manager, count(DISTINCT s.code) AS sellers, count(*) AS payments,
       CAST(sum(CAST(round(p.amount, 0) AS DECIMAL(18,0))) AS DECIMAL(28,0)) AS today_amount
FROM payments p
JOIN staff s ON s.phone = p.seller_phone
CROSS JOIN params
WHERE replace(strip_accents(lower(s.channel)), 'đ', 'd') = 'core agency'
  AND CAST(p.paid_at AS DATE) = params.as_of
GROUP BY s.director, s.manager
