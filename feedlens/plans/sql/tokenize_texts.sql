-- The classifier's tokens: lower-case, split on single white-space characters.
-- DuckDB lower-cases 'İ' differently from Java, so it is mapped to 'i' + U+0307 first.
WITH t AS (SELECT tweet_id, lower(replace(text, 'İ', 'i' || chr(775))) AS s FROM labeled_tweets)
SELECT tweet_id, CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN [''] WHEN regexp_replace(s, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(s, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens FROM t
