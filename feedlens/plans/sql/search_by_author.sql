-- Rows and occurrences of 'the' per topic and author (see search_word_count for the decoding note).
SELECT topic,
       CASE WHEN topic = 'post' THEN attributes['user'] ELSE attributes['fromUser'] END AS author,
       count(*) AS messages,
       CAST(sum(coalesce(len(list_filter(string_split(lower(coalesce(try(decode(data)), CAST(data AS VARCHAR))), ' '),
                                         lambda x: contains(x, 'the'))), 0)) AS BIGINT) AS occurrences
FROM bus_messages
WHERE topic IN ('post', 'message')
GROUP BY 1, 2
