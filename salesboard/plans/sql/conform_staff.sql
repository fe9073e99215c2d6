-- The roster with its declared column types, every row kept.
SELECT code, name, title, channel, phone, status, CAST(started_at AS TIMESTAMP) AS started_at, manager, director
FROM staff
