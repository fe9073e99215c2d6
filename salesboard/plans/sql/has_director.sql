-- Manager rows whose director is neither NULL nor '0'.
SELECT code, name, title, channel, phone, status, started_at, manager, director
FROM staff
WHERE upper(title) LIKE '%BDM%' AND director IS NOT NULL AND director <> '0'
