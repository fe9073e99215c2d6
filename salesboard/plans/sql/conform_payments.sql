-- The payments feed with its declared types and the payment day.
SELECT payment_id, paid_at, CAST(paid_at AS DATE) AS paid_date, seller_phone, product, provider, amount,
       sales_channel, insurance_type, policy_no, loaded_at
FROM payments
