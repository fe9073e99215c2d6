-- Roster titles and channels upper-cased without surrounding spaces.
SELECT code, title, upper(trim(title)) AS title_key, channel, upper(trim(channel)) AS channel_key
FROM staff
