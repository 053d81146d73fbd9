-- Per distinct non-empty token: occurrences and corpus rows holding it.
-- DuckDB lower-cases 'İ' differently from Java, so it is mapped to 'i' + U+0307 first.
WITH t AS (SELECT row_number() OVER () AS rid, lower(replace(text, 'İ', 'i' || chr(775))) AS s FROM labeled_tweets WHERE text IS NOT NULL),
k AS (SELECT rid, unnest(CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN [''] WHEN regexp_replace(s, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(s, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS token FROM t)
SELECT token, count(*) AS occurrences, count(DISTINCT rid) AS tweets FROM k WHERE token <> '' GROUP BY token
