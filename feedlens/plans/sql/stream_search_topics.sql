-- Occurrences of 'the' per topic and 2-second publish interval, every interval of the span present.
-- Payloads that are not valid UTF-8 are read in DuckDB's escaped form (\xNN); escapes can neither
-- create nor break an ASCII 'the'.
WITH rows AS (
  SELECT topic, epoch_us(publish_time) // 2000000 AS slot,
         coalesce(len(list_filter(string_split(lower(coalesce(try(decode(data)), CAST(data AS VARCHAR))), ' '),
                                  lambda x: contains(x, 'the'))), 0) AS occ
  FROM bus_messages
  WHERE topic IN ('post', 'message')
), span AS (
  SELECT unnest(range(min(slot), max(slot) + 1)) AS slot FROM rows
), counts AS (
  SELECT topic, slot, sum(occ) AS occ FROM rows GROUP BY topic, slot
)
SELECT t.topic, to_timestamp(s.slot * 2) AS interval_start, CAST(coalesce(c.occ, 0) AS BIGINT) AS occurrences
FROM (VALUES ('post'), ('message')) t(topic)
CROSS JOIN span s
LEFT JOIN counts c ON c.topic = t.topic AND c.slot = s.slot
