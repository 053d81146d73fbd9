-- Occurrences of 'the' per topic and UTC publish day, every day of the span present.
WITH rows AS (
  SELECT topic, CAST(timezone('UTC', publish_time) AS DATE) AS day,
         coalesce(len(list_filter(string_split(lower(coalesce(try(decode(data)), CAST(data AS VARCHAR))), ' '),
                                  lambda x: contains(x, 'the'))), 0) AS occ
  FROM bus_messages
  WHERE topic IN ('post', 'message')
), span AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT min(day) AS lo, max(day) AS hi FROM rows), generate_series(lo, hi, INTERVAL 1 DAY) g(d)
)
SELECT t.topic, s.day, CAST(coalesce(sum(r.occ), 0) AS BIGINT) AS occurrences
FROM (VALUES ('post'), ('message')) t(topic)
CROSS JOIN span s
LEFT JOIN rows r ON r.topic = t.topic AND r.day = s.day
GROUP BY 1, 2
