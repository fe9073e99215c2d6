-- Monthly lines, sellers and raw amount per folded staff channel and sale
-- channel over the whole feed.
SELECT CAST(date_trunc('month', CAST(p.paid_at AS DATE)) AS DATE) AS month,
       replace(strip_accents(lower(s.channel)), 'đ', 'd') AS staff_channel,
       upper(p.sales_channel) AS sale_channel,
       count(*) AS lines, count(DISTINCT s.code) AS sellers, CAST(sum(p.amount) AS DECIMAL(30,2)) AS amount
FROM payments p
JOIN staff s ON s.phone = p.seller_phone
WHERE p.paid_at IS NOT NULL
GROUP BY 1, 2, 3
