-- Every payment row whose seller phone is NULL or on no roster row.
SELECT payment_id, seller_phone, paid_at, amount, loaded_at,
       CASE WHEN seller_phone IS NULL THEN 'null_phone' ELSE 'unknown_phone' END AS reason
FROM payments
WHERE seller_phone IS NULL OR seller_phone NOT IN (SELECT phone FROM staff WHERE phone IS NOT NULL)
