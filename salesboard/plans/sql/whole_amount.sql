-- Each payment's amount rounded to whole units, half away from zero.
SELECT payment_id, amount, CAST(round(amount, 0) AS DECIMAL(18,0)) AS whole_amount
FROM payments
