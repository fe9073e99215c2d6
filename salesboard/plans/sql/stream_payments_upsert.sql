-- The current version of every payment: the row with the greatest load time.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn FROM payments
)
SELECT payment_id, paid_at, seller_phone, product, provider, amount, sales_channel, insurance_type, policy_no,
       loaded_at
FROM ranked WHERE rn = 1
