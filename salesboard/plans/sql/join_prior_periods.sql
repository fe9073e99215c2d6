-- Distinct manager rows with last month's and same-period amounts by folded name.
WITH managers AS (
    SELECT DISTINCT code, name, title, CAST(started_at AS DATE) AS start_date, director
    FROM staff WHERE upper(title) LIKE '%BDM%'
),
prior AS (
    WITH params AS (
        SELECT max(CAST(paid_at AS DATE)) AS as_of,
               CAST(date_trunc('month', max(CAST(paid_at AS DATE))) AS DATE) AS m0
        FROM payments
    )
    SELECT replace(strip_accents(lower(s.manager)), 'đ', 'd') AS key, min(s.manager) AS name,
           CAST(sum(p.amount) AS DECIMAL(30,2)) AS prev_month_amount,
           CAST(sum(CASE WHEN CAST(p.paid_at AS DATE) <= params.as_of - INTERVAL 1 MONTH THEN p.amount END)
                AS DECIMAL(30,2)) AS same_period_amount
    FROM payments p
    JOIN staff s ON s.phone = p.seller_phone
    CROSS JOIN params
    WHERE CAST(p.paid_at AS DATE) >= params.m0 - INTERVAL 1 MONTH
      AND CAST(p.paid_at AS DATE) < params.m0
      AND s.manager IS NOT NULL
    GROUP BY 1
)
SELECT m.code, m.name, m.title, m.start_date, m.director, p.prev_month_amount, p.same_period_amount
FROM managers m
LEFT JOIN prior p ON p.key = replace(strip_accents(lower(m.name)), 'đ', 'd')
