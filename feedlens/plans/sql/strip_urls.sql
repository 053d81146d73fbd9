-- Web addresses deleted from each normalized tweet.
-- DuckDB lower-cases 'İ' differently from Java, so it is mapped to 'i' + U+0307 first.
SELECT tweet_id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(lower(replace(text, 'İ', 'i' || chr(775))), chr(10), ''), 'htt(ps?)?://[\w/%.-]+', '', 'g'), 'htt(ps?)?://[\w/%.-]+[ \t\n\x0B\f\r]+', '', 'g'), 'htt(ps?)?//[\w/%.-]+[ \t\n\x0B\f\r]+', '', 'g'), 'htt(ps?)?//[\w/%.-]+', '', 'g') AS text FROM labeled_tweets
