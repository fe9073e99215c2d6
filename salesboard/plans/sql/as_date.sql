-- Each payment's day.
SELECT payment_id, paid_at, CAST(paid_at AS DATE) AS paid_date
FROM payments
