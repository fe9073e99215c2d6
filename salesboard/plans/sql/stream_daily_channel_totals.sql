-- Daily lines, distinct sellers and raw amount per folded staff channel.
SELECT CAST(p.paid_at AS DATE) AS paid_date, replace(strip_accents(lower(s.channel)), 'đ', 'd') AS channel_key,
       count(*) AS lines, count(DISTINCT s.code) AS sellers, CAST(sum(p.amount) AS DECIMAL(30,2)) AS amount
FROM payments p
JOIN staff s ON s.phone = p.seller_phone
WHERE p.paid_at IS NOT NULL
GROUP BY 1, 2
