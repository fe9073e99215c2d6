-- Year, month and day number of each payment.
SELECT payment_id, paid_at, CAST(year(paid_at) AS INTEGER) AS year, CAST(month(paid_at) AS INTEGER) AS month,
       CAST(day(paid_at) AS INTEGER) AS day
FROM payments
