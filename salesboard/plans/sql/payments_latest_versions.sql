-- One row per payment id: the version with the greatest load time, and the
-- number of distinct load times seen.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn FROM payments
),
counts AS (SELECT payment_id, count(DISTINCT loaded_at) AS versions FROM payments GROUP BY payment_id)
SELECT r.payment_id, r.paid_at, r.seller_phone, r.product, r.provider, r.amount, r.sales_channel,
       r.insurance_type, r.policy_no, r.loaded_at, c.versions
FROM ranked r JOIN counts c USING (payment_id)
WHERE r.rn = 1
