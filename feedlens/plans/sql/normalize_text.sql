-- Each corpus tweet lower-cased with its line feeds deleted.
-- DuckDB lower-cases 'İ' differently from Java, so it is mapped to 'i' + U+0307 first.
SELECT tweet_id, replace(lower(replace(text, 'İ', 'i' || chr(775))), chr(10), '') AS text FROM labeled_tweets
