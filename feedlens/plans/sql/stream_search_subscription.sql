-- Occurrences of 'the' per 2-second publish interval on the topic of subscription 'sub-get-post'.
-- (See stream_search_topics for the decoding note.)
WITH rows AS (
  SELECT epoch_us(publish_time) // 2000000 AS slot,
         coalesce(len(list_filter(string_split(lower(coalesce(try(decode(data)), CAST(data AS VARCHAR))), ' '),
                                  lambda x: contains(x, 'the'))), 0) AS occ
  FROM bus_messages
  WHERE topic = (SELECT topic FROM subscriptions WHERE subscription = 'sub-get-post')
), span AS (
  SELECT unnest(range(min(slot), max(slot) + 1)) AS slot FROM rows
), counts AS (
  SELECT slot, sum(occ) AS occ FROM rows GROUP BY slot
)
SELECT to_timestamp(s.slot * 2) AS interval_start, CAST(coalesce(c.occ, 0) AS BIGINT) AS occurrences
FROM span s
LEFT JOIN counts c ON c.slot = s.slot
