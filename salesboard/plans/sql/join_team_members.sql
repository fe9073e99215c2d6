-- Distinct manager rows somebody names exactly, with headcount and new hires.
WITH params AS (
    SELECT max(CAST(paid_at AS DATE)) AS as_of,
           CAST(date_trunc('month', max(CAST(paid_at AS DATE))) AS DATE) AS m0
    FROM payments
),
lines AS (
    SELECT s.code, s.name, s.title, s.channel, s.started_at, s.manager, s.director,
           CAST(round(p.amount, 0) AS DECIMAL(18,0)) AS amount,
           replace(strip_accents(lower(p.product)), 'đ', 'd') AS product_key,
           replace(strip_accents(lower(p.provider)), 'đ', 'd') AS provider_key
    FROM payments p
    JOIN staff s ON s.phone = p.seller_phone
    CROSS JOIN params
    WHERE replace(strip_accents(lower(s.channel)), 'đ', 'd') = 'core agency'
      AND CAST(p.paid_at AS DATE) >= params.m0
      AND CAST(p.paid_at AS DATE) < params.m0 + INTERVAL 1 MONTH
),
priced AS (
    SELECT *, CAST(CASE
        WHEN product_key LIKE '%trach nhiem dan su%' OR product_key LIKE '%bhvcoto' THEN round(amount / 1.1, 0)
        WHEN product_key = 'trach nhiem san pham' THEN round(amount / 1.05, 0)
        ELSE amount END AS DECIMAL(18,0)) AS net_revenue
    FROM lines
),
totals AS (
    SELECT l.code, l.name, l.title, l.channel, l.started_at, l.manager, l.director,
           sum(l.amount) AS amount,
           sum(r.conversion_rate * l.net_revenue) AS converted_sales,
           sum(l.net_revenue) AS net_revenue,
           sum(r.bonus_rate * l.net_revenue) AS est_bonus
    FROM priced l
    LEFT JOIN rates r
      ON replace(strip_accents(lower(r.provider)), 'đ', 'd') = l.provider_key
     AND replace(strip_accents(lower(r.product)), 'đ', 'd') = l.product_key
    GROUP BY ALL
),
managers AS (
    SELECT DISTINCT code, name, title, CAST(started_at AS DATE) AS start_date, director
    FROM staff WHERE upper(title) LIKE '%BDM%'
),
member_counts AS (
    SELECT m.code, m.name, m.title, m.start_date, m.director,
           count(DISTINCT CASE WHEN replace(strip_accents(lower(s.status)), 'đ', 'd') IN ('a', 'p')
                                AND replace(strip_accents(lower(s.title)), 'đ', 'd') IN ('dsa', 'agency')
                               THEN s.code END) AS headcount,
           count(DISTINCT CASE WHEN replace(strip_accents(lower(s.status)), 'đ', 'd') IN ('a', 'p')
                                AND replace(strip_accents(lower(s.title)), 'đ', 'd') IN ('dsa', 'agency')
                                AND CAST(s.started_at AS DATE) >= params.m0
                                AND CAST(s.started_at AS DATE) < params.m0 + INTERVAL 1 MONTH
                               THEN s.code END) AS new_hires
    FROM managers m
    CROSS JOIN params
    JOIN staff s ON s.manager = m.name
    GROUP BY 1, 2, 3, 4, 5
)
SELECT code, name, title, start_date, director, CAST(headcount AS BIGINT) AS headcount,
       CAST(new_hires AS BIGINT) AS new_hires
FROM member_counts
