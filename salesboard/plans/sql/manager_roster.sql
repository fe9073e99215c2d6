-- Roster rows whose upper-cased title contains BDM.
SELECT code, name, title, channel, phone, status, started_at, manager, director
FROM staff
WHERE upper(title) LIKE '%BDM%'
