-- Per tweet and bucket, the count of its classifier tokens hashed there.
-- DuckDB lower-cases 'İ' differently from Java, so it is mapped to 'i' + U+0307 first.
-- Buckets are MurmurHash3 x86 32-bit (seed 42) of each distinct term's UTF-8 bytes, modulo 262144.
WITH t AS (SELECT row_number() OVER () AS rid, tweet_id, CASE WHEN lower(replace(text, 'İ', 'i' || chr(775))) IS NULL THEN NULL WHEN lower(replace(text, 'İ', 'i' || chr(775))) = '' THEN [''] WHEN regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens FROM labeled_tweets WHERE text IS NOT NULL),
k AS (SELECT rid, tweet_id, unnest(tokens) AS term FROM t),
terms AS (SELECT DISTINCT term FROM k),
h AS (SELECT term, CAST(list_transform([list_transform(range(0, octet_length(encode(term))), lambda i: CAST((instr('0123456789ABCDEF', substr(hex(encode(term)), 2 * i + 1, 1)) - 1) * 16 + instr('0123456789ABCDEF', substr(hex(encode(term)), 2 * i + 2, 1)) - 1 AS UBIGINT))], lambda b: list_transform([list_reduce(list_transform(range(0, len(b) // 4), lambda k: b[4 * k + 1] | (b[4 * k + 2] << 8) | (b[4 * k + 3] << 16) | (b[4 * k + 4] << 24)), lambda h, w: (((((xor(h, list_transform([((w) * 3432918353) & 4294967295], lambda m1: (((((m1) << 15) | ((m1) >> 17)) & 4294967295) * 461845907) & 4294967295)[1])) << 13) | ((xor(h, list_transform([((w) * 3432918353) & 4294967295], lambda m1: (((((m1) << 15) | ((m1) >> 17)) & 4294967295) * 461845907) & 4294967295)[1])) >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295, CAST(42 AS UBIGINT))], lambda h0: list_transform([CASE WHEN len(b) % 4 = 0 THEN h0 ELSE xor(h0, list_transform([(((CASE WHEN len(b) % 4 >= 1 THEN b[4 * (len(b) // 4) + 1] ELSE 0 END | CASE WHEN len(b) % 4 >= 2 THEN b[4 * (len(b) // 4) + 2] << 8 ELSE 0 END | CASE WHEN len(b) % 4 >= 3 THEN b[4 * (len(b) // 4) + 3] << 16 ELSE 0 END)) * 3432918353) & 4294967295], lambda m1: (((((m1) << 15) | ((m1) >> 17)) & 4294967295) * 461845907) & 4294967295)[1]) END], lambda h1: list_transform([xor(h1, CAST(len(b) AS UBIGINT))], lambda f1: list_transform([xor(f1, f1 >> 16)], lambda f2: list_transform([(f2 * 2246822507) & 4294967295], lambda f3: list_transform([xor(f3, f3 >> 13)], lambda f4: list_transform([(f4 * 3266489909) & 4294967295], lambda f5: xor(f5, f5 >> 16) % 262144)[1])[1])[1])[1])[1])[1])[1])[1] AS INTEGER) AS bucket FROM terms)
SELECT tweet_id, bucket, CAST(count(*) AS DOUBLE) AS tf FROM k JOIN h USING (term) GROUP BY rid, tweet_id, bucket
