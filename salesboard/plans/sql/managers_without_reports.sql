-- Managers missing from the manager report and why.
WITH managers AS (SELECT DISTINCT code, name, director FROM staff WHERE upper(title) LIKE '%BDM%'),
named AS (SELECT DISTINCT manager FROM staff WHERE manager IS NOT NULL),
reasons AS (
    SELECT code, name, director,
           CASE WHEN NOT EXISTS (SELECT 1 FROM named WHERE named.manager = managers.name) THEN 'no_reports'
                WHEN director IS NULL OR director = '0' THEN 'no_director' END AS reason
    FROM managers
)
SELECT * FROM reasons WHERE reason IS NOT NULL
