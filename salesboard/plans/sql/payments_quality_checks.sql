-- Failing payment rows per validation rule; all ten rules present.
WITH flags AS (
    SELECT count(*) FILTER (WHERE paid_at IS NULL) AS null_paid_at,
           count(*) FILTER (WHERE year(paid_at) < 2000) AS paid_before_2000,
           count(*) FILTER (WHERE amount IS NULL) AS null_amount,
           count(*) FILTER (WHERE amount < 0) AS negative_amount,
           count(*) FILTER (WHERE amount = 0) AS zero_amount,
           count(*) FILTER (WHERE amount <> floor(amount)) AS fractional_amount,
           count(*) FILTER (WHERE seller_phone IS NULL) AS null_seller_phone,
           count(*) FILTER (WHERE seller_phone IS NOT NULL
                              AND seller_phone NOT IN (SELECT phone FROM staff WHERE phone IS NOT NULL))
               AS unknown_seller_phone,
           count(*) FILTER (WHERE product IS NULL) AS null_product,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS repeated_row
    FROM payments
)
SELECT "check", CAST(failing_rows AS BIGINT) AS failing_rows
FROM flags
UNPIVOT (failing_rows FOR "check" IN (null_paid_at, paid_before_2000, null_amount, negative_amount, zero_amount,
                                      fractional_amount, null_seller_phone, unknown_seller_phone, null_product,
                                      repeated_row))
