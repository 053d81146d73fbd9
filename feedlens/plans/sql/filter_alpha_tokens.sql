-- The letter-only pieces of each normalized tweet's non-word split.
-- DuckDB lower-cases 'İ' differently from Java, so it is mapped to 'i' + U+0307 first.
WITH t AS (SELECT tweet_id, replace(lower(replace(text, 'İ', 'i' || chr(775))), chr(10), '') AS s FROM labeled_tweets)
SELECT tweet_id, list_filter(CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN [''] WHEN regexp_replace(s, '\W+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(s, '\W+$', ''), '\W+') END, lambda x: regexp_full_match(x, '[A-Za-z]+')) AS tokens FROM t
