-- Attributed payments (every channel) of the month of the latest payment day.
WITH params AS (
    SELECT max(CAST(paid_at AS DATE)) AS as_of,
           CAST(date_trunc('month', max(CAST(paid_at AS DATE))) AS DATE) AS m0
    FROM payments
)
SELECT p.payment_id, s.code, s.name, s.title, s.channel, s.manager, s.director, s.started_at,
       CAST(p.paid_at AS DATE) AS paid_date, p.product, p.provider, p.amount,
       upper(p.sales_channel) AS sales_channel, p.insurance_type
FROM payments p
JOIN staff s ON s.phone = p.seller_phone
CROSS JOIN params
WHERE CAST(p.paid_at AS DATE) >= params.m0 AND CAST(p.paid_at AS DATE) < params.m0 + INTERVAL 1 MONTH
