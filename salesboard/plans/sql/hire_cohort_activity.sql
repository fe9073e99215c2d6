-- For each hiring month, counted hires that sold (any channel) in each month
-- from the hiring month on.
WITH hires AS (
    SELECT DISTINCT trim(code) AS hire, CAST(date_trunc('month', CAST(started_at AS DATE)) AS DATE) AS cohort
    FROM staff
    WHERE started_at IS NOT NULL
      AND replace(strip_accents(lower(status)), 'đ', 'd') IN ('a', 'p')
      AND replace(strip_accents(lower(title)), 'đ', 'd') IN ('dsa', 'agency')
),
sizes AS (SELECT cohort, count(*) AS hires FROM hires GROUP BY cohort),
sold AS (
    SELECT DISTINCT trim(s.code) AS seller, CAST(date_trunc('month', CAST(p.paid_at AS DATE)) AS DATE) AS month
    FROM payments p JOIN staff s ON s.phone = p.seller_phone
    WHERE p.paid_at IS NOT NULL
)
SELECT h.cohort, sold.month, sizes.hires, count(DISTINCT h.hire) AS active
FROM hires h
JOIN sold ON sold.seller = h.hire AND sold.month >= h.cohort
JOIN sizes ON sizes.cohort = h.cohort
GROUP BY h.cohort, sold.month, sizes.hires
