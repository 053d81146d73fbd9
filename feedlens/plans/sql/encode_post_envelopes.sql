-- Posts with a text as 'post' envelopes; the author under 'user', left out when null.
SELECT post_id AS id, 'post' AS topic, encode(text) AS data,
       map_from_entries(list_filter([{'k': 'user', 'v': from_user}], lambda e: e.v IS NOT NULL)) AS attributes
FROM posts
WHERE text IS NOT NULL
