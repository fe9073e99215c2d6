-- Seller phones unknown as written that match exactly one staff code after
-- normalising (digits only, 84 prefix read as 0, leading 0 added).
WITH unknown AS (
    SELECT seller_phone, count(*) AS payment_rows
    FROM payments
    WHERE seller_phone IS NOT NULL
      AND seller_phone NOT IN (SELECT phone FROM staff WHERE phone IS NOT NULL)
    GROUP BY seller_phone
),
normed AS (
    SELECT *, CASE WHEN starts_with(d84, '0') THEN d84 ELSE '0' || d84 END AS norm
    FROM (SELECT *, CASE WHEN starts_with(d, '84') THEN '0' || substr(d, 3) ELSE d END AS d84
          FROM (SELECT *, regexp_replace(seller_phone, '[^0-9]', '', 'g') AS d FROM unknown))
),
people AS (
    SELECT norm, count(DISTINCT code) AS codes, min(phone) AS matched_phone, min(code) AS code
    FROM (SELECT *, CASE WHEN starts_with(d84, '0') THEN d84 ELSE '0' || d84 END AS norm
          FROM (SELECT *, CASE WHEN starts_with(d, '84') THEN '0' || substr(d, 3) ELSE d END AS d84
                FROM (SELECT code, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS d
                      FROM staff WHERE phone IS NOT NULL)))
    GROUP BY norm
    HAVING count(DISTINCT code) = 1
)
SELECT u.seller_phone, p.matched_phone, p.code, u.payment_rows
FROM normed u JOIN people p ON p.norm = u.norm
