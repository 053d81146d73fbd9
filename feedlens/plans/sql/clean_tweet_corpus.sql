-- Every tweet cleaned into letter-only, stop-word-free tokens and their joined text.
-- DuckDB lower-cases 'İ' differently from Java, so it is mapped to 'i' + U+0307 first.
WITH t AS (SELECT tweet_id, label, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(lower(replace(text, 'İ', 'i' || chr(775))), chr(10), ''), 'rt[ \t\n\x0B\f\r]+', '', 'g'), '[ \t\n\x0B\f\r]+@\w+', '', 'g'), '@\w+', '', 'g'), '[ \t\n\x0B\f\r]+#\w+', '', 'g'), '#\w+', '', 'g'), 'htt(ps?)?://[\w/%.-]+', '', 'g'), 'htt(ps?)?://[\w/%.-]+[ \t\n\x0B\f\r]+', '', 'g'), 'htt(ps?)?//[\w/%.-]+[ \t\n\x0B\f\r]+', '', 'g'), 'htt(ps?)?//[\w/%.-]+', '', 'g') AS s FROM labeled_tweets),
sw AS (SELECT list(word) AS words FROM stop_words),
c AS (SELECT tweet_id, label, list_filter(list_filter(CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN [''] WHEN regexp_replace(s, '\W+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(s, '\W+$', ''), '\W+') END, lambda x: regexp_full_match(x, '[A-Za-z]+')), lambda x: NOT list_contains(words, x)) AS tokens FROM t, sw)
SELECT tweet_id, label, tokens, array_to_string(tokens, '') AS clean_text FROM c
