-- Confusion counts of the held-out fifth (tweet_id % 5 = 0) under a model of the rest.
-- DuckDB lower-cases 'İ' differently from Java, so it is mapped to 'i' + U+0307 first.
-- Buckets are MurmurHash3 x86 32-bit (seed 42) of each distinct term's UTF-8 bytes, modulo 262144.
WITH t AS (SELECT label, CASE WHEN lower(replace(text, 'İ', 'i' || chr(775))) IS NULL THEN NULL WHEN lower(replace(text, 'İ', 'i' || chr(775))) = '' THEN [''] WHEN regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens FROM labeled_tweets WHERE text IS NOT NULL AND label >= 0 AND tweet_id % 5 <> 0),
docs AS (SELECT label, count(*) AS docs, CAST(sum(len(tokens)) AS BIGINT) AS tokens FROM t GROUP BY label),
k AS (SELECT label, unnest(tokens) AS term FROM t),
req AS (SELECT row_number() OVER () AS rid, label, text, CASE WHEN lower(replace(text, 'İ', 'i' || chr(775))) IS NULL THEN NULL WHEN lower(replace(text, 'İ', 'i' || chr(775))) = '' THEN [''] WHEN regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens FROM labeled_tweets WHERE text IS NOT NULL AND label >= 0 AND tweet_id % 5 = 0),
rk AS (SELECT rid, unnest(tokens) AS term FROM req),
terms AS (SELECT DISTINCT term FROM k UNION SELECT DISTINCT term FROM rk),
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
,
priors AS (SELECT label, ln((docs + 1) / (n.total + n.classes)) AS log_prior, tokens FROM docs, n),
rh AS (SELECT rid, bucket, count(*) AS x FROM rk JOIN h USING (term) GROUP BY rid, bucket),
raw AS (
  SELECT r.rid, p.label,
         p.log_prior + coalesce(sum(rh.x * coalesce(m.log_likelihood, ln(1.0 / (p.tokens + 262144)))), 0) AS raw
  FROM req r CROSS JOIN priors p
  LEFT JOIN rh ON rh.rid = r.rid
  LEFT JOIN model m ON m.label = p.label AND m.bucket = rh.bucket
  WHERE r.text IS NOT NULL
  GROUP BY r.rid, p.label, p.log_prior),
scored AS (
  SELECT rid, list(raw ORDER BY label) AS raws, list(label ORDER BY label) AS labels FROM raw GROUP BY rid),
ranked AS (
  SELECT rid, raws, labels, list_position(raws, list_max(raws)) - 1 AS prediction,
         list_transform(raws, lambda v: exp(v - list_max(raws))) AS e FROM scored)
SELECT CAST(r.label AS INT) AS label, CAST(s.labels[s.prediction + 1] AS INT) AS predicted_label, count(*) AS "rows"
FROM req r JOIN ranked s ON s.rid = r.rid GROUP BY 1, 2
