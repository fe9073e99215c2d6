-- Every payment once: its only seller, or the reason why it is quarantined.
WITH payment AS (
    SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
),
digits AS (
    SELECT DISTINCT phone, regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^84', '0') AS d
    FROM (SELECT phone FROM staff UNION SELECT seller_phone FROM payments)
    WHERE regexp_matches(phone, '[0-9]')
),
norms AS (SELECT phone, CASE WHEN d LIKE '0%' THEN d ELSE '0' || d END AS norm FROM digits),
people AS (SELECT DISTINCT phone, norm, trim(code, ' ') AS code FROM staff JOIN norms USING (phone)),
pairs AS (
    SELECT n.phone, p.code, p.phone = n.phone AS exact
    FROM norms n JOIN people p ON p.norm = n.norm
),
sellers AS (
    SELECT phone, count(DISTINCT code) AS sellers, min(code) AS code
    FROM (SELECT *, bool_or(exact) OVER (PARTITION BY phone) AS known FROM pairs)
    WHERE exact OR NOT known
    GROUP BY phone
)
SELECT p.payment_id, CASE WHEN s.sellers = 1 THEN s.code END AS code, CAST(p.paid_at AS DATE) AS paid_date, p.product,
       p.provider, p.amount, p.loaded_at,
       CASE WHEN p.paid_at IS NULL OR p.paid_at < TIMESTAMP '2000-01-01' THEN 'no_date'
            WHEN p.amount IS NULL THEN 'no_amount'
            WHEN s.sellers IS NULL THEN 'no_seller'
            WHEN s.sellers > 1 THEN 'several_sellers' END AS reason
FROM payment p LEFT JOIN sellers s ON s.phone = p.seller_phone
