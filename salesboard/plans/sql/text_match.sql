-- Each product sold with the raw text tests behind the tax rules.
SELECT product, contains(product, 'Trách nhiệm Dân sự') AS civil_liability,
       ends_with(product, 'vật chất xe Ô tô') AS motor_damage, contains(product, 'BHVCOTO') AS motor_code
FROM (SELECT DISTINCT product FROM payments)
