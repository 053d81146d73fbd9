-- Who mentions whom: per author and mentioned name, distinct messages and first and last publish times.
-- Each (topic, message_id) counts once, through its earliest delivery. Payloads that are not valid
-- UTF-8 are read in DuckDB's escaped form (\xNN); an escape starts with a backslash, which is not a
-- word character, so it neither creates nor extends an '@name' match.
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY topic, message_id ORDER BY received_at) AS n
  FROM bus_messages
  WHERE topic IN ('post', 'message')
), m AS (
  SELECT CASE WHEN topic = 'post' THEN attributes['user'] ELSE attributes['fromUser'] END AS author,
         publish_time,
         list_distinct(regexp_extract_all(coalesce(try(decode(data)), CAST(data AS VARCHAR)), '@([A-Za-z0-9_]+)', 1)) AS mentions
  FROM firsts
  WHERE n = 1
)
SELECT author, mentioned, count(*) AS messages, min(publish_time) AS first_time, max(publish_time) AS last_time
FROM (SELECT author, unnest(mentions) AS mentioned, publish_time FROM m)
GROUP BY author, mentioned
