-- Each product name sold with the tax divisor of the agent, manager and
-- director presets.
WITH products AS (
    SELECT product, replace(strip_accents(lower(product)), 'đ', 'd') AS k, count(*) AS rows
    FROM payments GROUP BY product
),
divisors AS (
    SELECT product, rows,
           CAST(CASE WHEN k LIKE '%trach nhiem dan su%' OR k LIKE '%vat chat xe o to' THEN 1.1
                     WHEN k = 'trach nhiem san pham' THEN 1.05 ELSE 1 END AS DECIMAL(3,2)) AS agent_divisor,
           CAST(CASE WHEN k LIKE '%trach nhiem dan su%' OR k LIKE '%bhvcoto%' THEN 1.1
                     WHEN k = 'trach nhiem san pham' THEN 1.05 ELSE 1 END AS DECIMAL(3,2)) AS manager_divisor,
           CAST(CASE WHEN k LIKE '%trach nhiem dan su%' OR k LIKE '%bhvcoto' THEN 1.1
                     WHEN k = 'trach nhiem san pham' THEN 1.05 ELSE 1 END AS DECIMAL(3,2)) AS director_divisor
    FROM products
)
SELECT product, agent_divisor, manager_divisor, director_divisor,
       NOT (agent_divisor = manager_divisor AND manager_divisor = director_divisor) AS differs, rows
FROM divisors
