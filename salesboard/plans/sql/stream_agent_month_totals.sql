-- Lines and whole amount per paid month and the seller's code, manager and
-- director, over the whole feed.
SELECT CAST(date_trunc('month', CAST(p.paid_at AS DATE)) AS DATE) AS month, s.code, s.manager, s.director,
       count(*) AS lines, CAST(sum(CAST(round(p.amount, 0) AS DECIMAL(18,0))) AS DECIMAL(28,0)) AS amount
FROM payments p
JOIN staff s ON s.phone = p.seller_phone
WHERE p.paid_at IS NOT NULL
GROUP BY 1, 2, 3, 4
