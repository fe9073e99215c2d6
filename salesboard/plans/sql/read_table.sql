-- The payments table with its declared column types.
SELECT payment_id, paid_at, seller_phone, product, provider, amount, sales_channel, insurance_type, policy_no,
       loaded_at
FROM payments
