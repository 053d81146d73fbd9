-- The ten most used lower-cased hashtags per topic and UTC publish day, each message counted once
-- through its earliest delivery; ties by tag. DuckDB lower-cases 'İ' differently from Java, so it is
-- mapped to 'i' + U+0307 first. Payloads that are not valid UTF-8 are read in the escaped form
-- (\xNN), whose backslash ends any '#tag' match just as U+FFFD does.
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY topic, message_id ORDER BY received_at) AS n
  FROM bus_messages
  WHERE topic IN ('post', 'message')
), tags AS (
  SELECT topic, CAST(timezone('UTC', publish_time) AS DATE) AS day,
         unnest(regexp_extract_all(lower(replace(coalesce(try(decode(data)), CAST(data AS VARCHAR)), 'İ', 'i' || chr(775))),
                                   '#[A-Za-z0-9_]+', 0)) AS tag
  FROM firsts
  WHERE n = 1
), counts AS (
  SELECT topic, day, tag, count(*) AS uses FROM tags GROUP BY topic, day, tag
)
SELECT topic, day, CAST(rank AS INT) AS rank, tag, uses
FROM (SELECT *, row_number() OVER (PARTITION BY topic, day ORDER BY uses DESC, tag) AS rank FROM counts)
WHERE rank <= 10
