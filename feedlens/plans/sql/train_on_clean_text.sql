-- The Naive Bayes parameters trained on cleaned tokens.
-- DuckDB lower-cases 'İ' differently from Java, so it is mapped to 'i' + U+0307 first.
-- Buckets are MurmurHash3 x86 32-bit (seed 42) of each distinct term's UTF-8 bytes, modulo 262144.
WITH sw AS (SELECT list(word) AS words FROM stop_words),
c0 AS (SELECT label, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(lower(replace(text, 'İ', 'i' || chr(775))), chr(10), ''), 'rt[ \t\n\x0B\f\r]+', '', 'g'), '[ \t\n\x0B\f\r]+@\w+', '', 'g'), '@\w+', '', 'g'), '[ \t\n\x0B\f\r]+#\w+', '', 'g'), '#\w+', '', 'g'), 'htt(ps?)?://[\w/%.-]+', '', 'g'), 'htt(ps?)?://[\w/%.-]+[ \t\n\x0B\f\r]+', '', 'g'), 'htt(ps?)?//[\w/%.-]+[ \t\n\x0B\f\r]+', '', 'g'), 'htt(ps?)?//[\w/%.-]+', '', 'g') AS s FROM labeled_tweets WHERE text IS NOT NULL AND label >= 0),
t AS (SELECT label, list_filter(list_filter(CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN [''] WHEN regexp_replace(s, '\W+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(s, '\W+$', ''), '\W+') END, lambda x: regexp_full_match(x, '[A-Za-z]+')), lambda x: NOT list_contains(words, x)) AS tokens FROM c0, sw),
docs AS (SELECT label, count(*) AS docs, CAST(sum(len(tokens)) AS BIGINT) AS tokens FROM t GROUP BY label),
k AS (SELECT label, unnest(tokens) AS term FROM t),
terms AS (SELECT DISTINCT term FROM k),
h AS (SELECT term, CAST(list_transform([list_transform(range(0, octet_length(encode(term))), lambda i: CAST((instr('0123456789ABCDEF', substr(hex(encode(term)), 2 * i + 1, 1)) - 1) * 16 + instr('0123456789ABCDEF', substr(hex(encode(term)), 2 * i + 2, 1)) - 1 AS UBIGINT))], lambda b: list_transform([list_reduce(list_transform(range(0, len(b) // 4), lambda k: b[4 * k + 1] | (b[4 * k + 2] << 8) | (b[4 * k + 3] << 16) | (b[4 * k + 4] << 24)), lambda h, w: (((((xor(h, list_transform([((w) * 3432918353) & 4294967295], lambda m1: (((((m1) << 15) | ((m1) >> 17)) & 4294967295) * 461845907) & 4294967295)[1])) << 13) | ((xor(h, list_transform([((w) * 3432918353) & 4294967295], lambda m1: (((((m1) << 15) | ((m1) >> 17)) & 4294967295) * 461845907) & 4294967295)[1])) >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295, CAST(42 AS UBIGINT))], lambda h0: list_transform([CASE WHEN len(b) % 4 = 0 THEN h0 ELSE xor(h0, list_transform([(((CASE WHEN len(b) % 4 >= 1 THEN b[4 * (len(b) // 4) + 1] ELSE 0 END | CASE WHEN len(b) % 4 >= 2 THEN b[4 * (len(b) // 4) + 2] << 8 ELSE 0 END | CASE WHEN len(b) % 4 >= 3 THEN b[4 * (len(b) // 4) + 3] << 16 ELSE 0 END)) * 3432918353) & 4294967295], lambda m1: (((((m1) << 15) | ((m1) >> 17)) & 4294967295) * 461845907) & 4294967295)[1]) END], lambda h1: list_transform([xor(h1, CAST(len(b) AS UBIGINT))], lambda f1: list_transform([xor(f1, f1 >> 16)], lambda f2: list_transform([(f2 * 2246822507) & 4294967295], lambda f3: list_transform([xor(f3, f3 >> 13)], lambda f4: list_transform([(f4 * 3266489909) & 4294967295], lambda f5: xor(f5, f5 >> 16) % 262144)[1])[1])[1])[1])[1])[1])[1])[1] AS INTEGER) AS bucket FROM terms),
cj AS (SELECT label, bucket, count(*) AS token_count FROM k JOIN h USING (term) GROUP BY label, bucket),
buckets AS (SELECT DISTINCT bucket FROM cj),
n AS (SELECT sum(docs) AS total, count(*) AS classes FROM docs),
model AS (
  SELECT d.label, b.bucket, d.docs, d.tokens, coalesce(cj.token_count, 0) AS token_count,
         ln((d.docs + 1) / (n.total + n.classes)) AS log_prior,
         ln((coalesce(cj.token_count, 0) + 1) / (d.tokens + 262144)) AS log_likelihood
  FROM docs d CROSS JOIN buckets b CROSS JOIN n
  LEFT JOIN cj ON cj.label = d.label AND cj.bucket = b.bucket)
SELECT CAST(label AS INT) AS label, bucket, docs, tokens, token_count, log_prior, log_likelihood FROM model
