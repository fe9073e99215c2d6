-- Monthly Core Agency net revenue under the agent, manager and director tax
-- presets; lines without an amount are skipped.
WITH lines AS (
    SELECT CAST(date_trunc('month', CAST(p.paid_at AS DATE)) AS DATE) AS month,
           CAST(round(p.amount, 0) AS DECIMAL(18,0)) AS amount,
           replace(strip_accents(lower(p.product)), 'đ', 'd') AS k
    FROM payments p
    JOIN staff s ON s.phone = p.seller_phone
    WHERE replace(strip_accents(lower(s.channel)), 'đ', 'd') = 'core agency'
      AND p.paid_at IS NOT NULL AND p.amount IS NOT NULL
)
SELECT month, count(*) AS lines,
       CAST(sum(CAST(CASE WHEN k LIKE '%trach nhiem dan su%' OR k LIKE '%vat chat xe o to' THEN round(amount / 1.1, 0)
                          WHEN k = 'trach nhiem san pham' THEN round(amount / 1.05, 0) ELSE amount END
                     AS DECIMAL(18,0))) AS DECIMAL(28,0)) AS net_agent,
       CAST(sum(CAST(CASE WHEN k LIKE '%trach nhiem dan su%' OR k LIKE '%bhvcoto%' THEN round(amount / 1.1, 0)
                          WHEN k = 'trach nhiem san pham' THEN round(amount / 1.05, 0) ELSE amount END
                     AS DECIMAL(18,0))) AS DECIMAL(28,0)) AS net_manager,
       CAST(sum(CAST(CASE WHEN k LIKE '%trach nhiem dan su%' OR k LIKE '%bhvcoto' THEN round(amount / 1.1, 0)
                          WHEN k = 'trach nhiem san pham' THEN round(amount / 1.05, 0) ELSE amount END
                     AS DECIMAL(18,0))) AS DECIMAL(28,0)) AS net_director
FROM lines
GROUP BY month
