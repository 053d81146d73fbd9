-- Occurrences of 'the' in stored posts and messages, per topic and in total.
-- Payloads that are not valid UTF-8 are read in DuckDB's escaped form (\xNN);
-- escapes can neither create nor break an ASCII 'the', so the count equals the
-- count over the text decoded with U+FFFD replacements.
WITH counts AS (
  SELECT topic,
         coalesce(len(list_filter(string_split(lower(coalesce(try(decode(data)), CAST(data AS VARCHAR))), ' '),
                                  lambda x: contains(x, 'the'))), 0) AS occ
  FROM bus_messages
  WHERE topic IN ('post', 'message')
)
SELECT t.topic, CAST(coalesce(sum(c.occ), 0) AS BIGINT) AS occurrences
FROM (VALUES ('post'), ('message')) t(topic) LEFT JOIN counts c ON c.topic = t.topic
GROUP BY t.topic
UNION ALL
SELECT 'all', CAST(coalesce(sum(occ), 0) AS BIGINT) FROM counts
