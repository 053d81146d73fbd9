-- The classifier's tokens without exact stop-word matches.
-- DuckDB lower-cases 'İ' differently from Java, so it is mapped to 'i' + U+0307 first.
WITH t AS (SELECT tweet_id, lower(replace(text, 'İ', 'i' || chr(775))) AS s FROM labeled_tweets),
sw AS (SELECT list(word) AS words FROM stop_words)
SELECT tweet_id, list_filter(CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN [''] WHEN regexp_replace(s, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(s, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END, lambda x: NOT list_contains(words, x)) AS tokens FROM t, sw
